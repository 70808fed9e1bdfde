-- Trips, durations and tips by split, pickup borough and rush hour.
SELECT split, pu_borough, is_rush_hour, count(*) AS trip_count,
       avg(trip_duration_min) AS mean_duration_min, avg(tip_amount) AS mean_tip
FROM split_trips
GROUP BY ALL
