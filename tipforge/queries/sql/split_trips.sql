-- The clean trips with their chronological split.
SELECT *, CASE WHEN dataset = 'holdout' THEN 'holdout'
               WHEN lpep_pickup_datetime < '2025-01-01' THEN 'train'
               WHEN lpep_pickup_datetime < '2025-07-01' THEN 'validation'
               ELSE 'test' END AS split
FROM clean_trips
