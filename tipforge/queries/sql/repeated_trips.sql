-- Groups of rows that agree in all base fields.
SELECT first_record_no, last_record_no, copies, file_count
FROM (
    SELECT * EXCLUDE (record_no, file_path, ehail_fee, cbd_congestion_fee),
           min(record_no) AS first_record_no, max(record_no) AS last_record_no,
           count(*) AS copies, count(DISTINCT file_path) AS file_count
    FROM delivered_trips
    GROUP BY ALL
)
WHERE copies > 1
