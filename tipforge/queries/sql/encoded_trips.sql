-- All clean trips, encoded with the medians, moments and boroughs of the training rows.
WITH filled AS (
    SELECT record_no, split, column_name,
           coalesce(x, median(x) FILTER (split = 'train') OVER (PARTITION BY column_name)) AS x
    FROM numeric_inputs
), scales AS (
    SELECT column_name, favg(x) AS center, if(min(x) = max(x), 1, stddev_pop(x)) AS spread
    FROM filled
    WHERE split = 'train'
    GROUP BY ALL
), scaled AS (
    SELECT * FROM (
        SELECT record_no, column_name, (x - center) / spread AS z
        FROM filled JOIN scales USING (column_name)
    ) PIVOT (max(z) FOR column_name IN (
        ratecodeid, pulocationid, dolocationid, passenger_count, trip_distance, fare_amount, extra,
        mta_tax, tolls_amount, improvement_surcharge, trip_type, congestion_surcharge, source_year,
        trip_duration_min, pickup_hour, pickup_dayofweek, pickup_month,
        is_weekend, is_rush_hour, is_night, is_airport
    ))
), known AS (
    SELECT list_sort(list(DISTINCT pu_borough)) AS pickups,
           list_sort(list(DISTINCT do_borough)) AS dropoffs
    FROM split_trips
    WHERE split = 'train'
)
SELECT record_no, split, tip_amount, scaled.* EXCLUDE (record_no),
       [(name = pu_borough)::DOUBLE FOR name IN pickups] AS pu_borough_onehot,
       [(name = do_borough)::DOUBLE FOR name IN dropoffs] AS do_borough_onehot
FROM (
    SELECT *, (SELECT pickups FROM known) AS pickups, (SELECT dropoffs FROM known) AS dropoffs
    FROM split_trips
)
JOIN scaled USING (record_no)
