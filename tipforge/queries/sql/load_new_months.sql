-- The clean trips per file, and which of the two deliveries brought the file.
SELECT source_partition, if(source_partition < '2025/trips_2025-07', 1, 2) AS load_no,
       count(*) AS row_count, min(lpep_pickup_datetime) AS first_pickup,
       max(lpep_pickup_datetime) AS last_pickup, sum(tip_amount) AS tip_sum
FROM clean_trips
GROUP BY ALL
