-- One row per trip and standard check. violated is null where the check does not test the trip.
WITH outcomes AS (
    SELECT origin, file_path, unnest([
        ('null', 'lpep_pickup_datetime', 1, lpep_pickup_datetime IS NULL),
        ('null', 'lpep_dropoff_datetime', 1, lpep_dropoff_datetime IS NULL),
        ('null', 'pulocationid', 1, pulocationid IS NULL),
        ('null', 'dolocationid', 1, dolocationid IS NULL),
        ('null', 'trip_distance', 1, trip_distance IS NULL),
        ('null', 'fare_amount', 1, fare_amount IS NULL),
        ('null', 'total_amount', 1, total_amount IS NULL),
        ('null', 'ratecodeid', 0.9, ratecodeid IS NULL),
        ('null', 'payment_type', 0.9, payment_type IS NULL),
        ('null', 'trip_type', 0.9, trip_type IS NULL),
        ('null', 'store_and_fwd_flag', 0.9, store_and_fwd_flag IS NULL),
        ('null', 'passenger_count', 0.9, passenger_count IS NULL),
        ('null', 'congestion_surcharge', 0.9, congestion_surcharge IS NULL),
        ('range', 'pulocationid', 1, pulocationid NOT BETWEEN 1 AND 265),
        ('range', 'dolocationid', 1, dolocationid NOT BETWEEN 1 AND 265),
        ('range', 'trip_distance', 1, trip_distance < 0),
        ('range', 'fare_amount', 0.99, fare_amount < 0),
        ('range', 'total_amount', 0.99, total_amount < 0),
        ('set', 'ratecodeid', 0.9, ratecodeid NOT IN (1, 2, 3, 4, 5, 6, 99)),
        ('set', 'payment_type', 0.9, payment_type NOT IN (1, 2, 3, 4, 5, 6)),
        ('set', 'trip_type', 0.9, trip_type NOT IN (1, 2)),
        ('set', 'store_and_fwd_flag', 0.9, store_and_fwd_flag NOT IN ('Y', 'N')),
        ('pair', 'lpep_dropoff_datetime > lpep_pickup_datetime', 0.99,
         if(coalesce(lpep_dropoff_datetime, lpep_pickup_datetime) IS NULL, NULL,
            (lpep_dropoff_datetime > lpep_pickup_datetime) IS NOT TRUE))
    ]) AS outcome
    FROM union_mixed_layouts
)
SELECT origin, file_path,
       CASE outcome[1] WHEN 'null' THEN 'expect_column_values_to_not_be_null'
                       WHEN 'range' THEN 'expect_column_values_to_be_between'
                       WHEN 'set' THEN 'expect_column_values_to_be_in_set'
                       ELSE 'expect_column_pair_values_a_to_be_greater_than_b'
       END AS expectation_type,
       outcome[2] AS column_name, outcome[3] AS mostly, outcome[4] AS violated
FROM outcomes
