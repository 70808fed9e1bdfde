-- Fill values and scales of the raw trip fields.
WITH training AS (
    SELECT * EXCLUDE (record_no, file_path, lpep_pickup_datetime, lpep_dropoff_datetime, tip_amount)
    FROM delivered_trips
    WHERE lpep_pickup_datetime < '2025-01-01'
), numbers AS (
    SELECT column_name, x, median(x) OVER (PARTITION BY column_name) AS fill, coalesce(x, fill) AS y
    FROM training
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (store_and_fwd_flag))))
)
SELECT column_name, 'numeric' AS feature_role, count(*) - count(x) AS null_count,
       count(x) = 0 AS dropped, max(fill) AS fill_number, avg(y) AS center,
       if(min(y) = max(y), 1, stddev_pop(y)) AS spread, NULL AS fill_text
FROM numbers
GROUP BY column_name
UNION ALL
SELECT 'store_and_fwd_flag', 'categorical', count(*) - count(store_and_fwd_flag),
       count(store_and_fwd_flag) = 0, NULL, NULL, NULL,
       (SELECT flag FROM training_flags ORDER BY occurrences DESC, flag LIMIT 1)
FROM training
