-- Valid trips of any zone, with copies merged across files.
WITH firsts AS (
    SELECT * EXCLUDE (record_no, file_path, ehail_fee), min(record_no) AS first_no
    FROM delivered_trips
    JOIN broken_rules USING (record_no)
    WHERE file_path[:4] IN ('2024', '2025') AND (broken = [] OR broken = ['zone'])
    GROUP BY ALL
)
SELECT record_no, row_number() OVER (ORDER BY file_path, record_no) - 1 AS trip_id,
       lpep_pickup_datetime, ratecodeid, pulocationid, dolocationid, passenger_count,
       trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, trip_type, congestion_surcharge, derived.* EXCLUDE (record_no)
FROM delivered_trips
JOIN derive_trip_features AS derived USING (record_no)
WHERE record_no IN (SELECT first_no FROM firsts)
