-- The first broken rule of each dropped trip, or the kept copy that it repeats.
WITH copies AS (
    SELECT * EXCLUDE (record_no, ehail_fee, cbd_congestion_fee), list(record_no) AS records
    FROM delivered_trips
    GROUP BY ALL
), firsts AS (
    SELECT file_path, unnest(records) AS record_no, list_min(records) AS first_no FROM copies
)
SELECT record_no, file_path, coalesce(broken[1], 'repeat') AS reason,
       if(broken = [], first_no, NULL) AS kept_record_no
FROM firsts
JOIN broken_rules USING (record_no)
WHERE broken <> [] OR record_no > first_no
