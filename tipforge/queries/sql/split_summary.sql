-- Size and pickup range of each split.
SELECT split, count(*) AS row_count,
       min(lpep_pickup_datetime) AS first_pickup, max(lpep_pickup_datetime) AS last_pickup
FROM split_trips
GROUP BY ALL
