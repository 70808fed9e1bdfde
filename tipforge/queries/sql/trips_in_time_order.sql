-- The trips that have a pickup, numbered from 0 in time order.
SELECT record_no, lpep_pickup_datetime AS pickup, count(*) OVER () AS trip_count,
       row_number() OVER (ORDER BY lpep_pickup_datetime, record_no) - 1 AS place
FROM trips
WHERE lpep_pickup_datetime IS NOT NULL
