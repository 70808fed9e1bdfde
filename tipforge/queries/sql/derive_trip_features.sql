-- Duration, calendar parts and flags of every trip.
SELECT record_no,
       (epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime)) / 1e6 / 60
           AS trip_duration_min,
       hour(lpep_pickup_datetime)::INTEGER AS pickup_hour,
       (isodow(lpep_pickup_datetime) - 1)::INTEGER AS pickup_dayofweek,
       month(lpep_pickup_datetime)::INTEGER AS pickup_month,
       if(pickup_dayofweek >= 5, 1, 0) AS is_weekend,
       if(pickup_dayofweek < 5 AND pickup_hour IN (7, 8, 9, 17, 18, 19), 1, 0) AS is_rush_hour,
       if(pickup_hour >= 22 OR pickup_hour <= 5, 1, 0) AS is_night,
       if(pulocationid IN (1, 132, 138) OR dolocationid IN (1, 132, 138), 1, 0) AS is_airport
FROM trips
