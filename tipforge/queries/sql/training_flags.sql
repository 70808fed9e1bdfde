-- How often each store-and-forward flag occurs among the uncleaned trips of the training period.
SELECT store_and_fwd_flag AS flag, count(*) AS occurrences
FROM trips
WHERE lpep_pickup_datetime < '2025-01-01' AND flag IS NOT NULL
GROUP BY ALL
