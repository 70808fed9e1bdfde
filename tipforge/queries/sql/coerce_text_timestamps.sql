-- A text is a time only if that time, written out again, gives the same text.
WITH texts AS (
    SELECT lpep_pickup_datetime AS written FROM text_trips
    UNION SELECT lpep_dropoff_datetime FROM text_trips
), readable AS (
    SELECT written, try_strptime(written, '%Y-%m-%d %H:%M:%S') AS instant
    FROM texts
    WHERE length(written) = 19 AND year(instant) >= 1
      AND strftime(instant, '%Y-%m-%d %H:%M:%S') = written
)
SELECT record_no, pickup.instant AS lpep_pickup_datetime, dropoff.instant AS lpep_dropoff_datetime,
       (trip.lpep_pickup_datetime IS NOT NULL AND pickup.instant IS NULL)::INTEGER
       + (trip.lpep_dropoff_datetime IS NOT NULL AND dropoff.instant IS NULL)::INTEGER
           AS unreadable_count
FROM text_trips AS trip
LEFT JOIN readable AS pickup ON pickup.written = trip.lpep_pickup_datetime
LEFT JOIN readable AS dropoff ON dropoff.written = trip.lpep_dropoff_datetime
