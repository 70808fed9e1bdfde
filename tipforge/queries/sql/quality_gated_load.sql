-- Each loaded file's fate when the completeness checks are gates, and its rows on either side.
SELECT file_path, if(blocking_columns IS NULL, 'accepted', 'quarantined') AS status,
       blocking_columns, warning_count, row_count,
       if(blocking_columns IS NULL, coalesce(kept, 0), 0) AS clean_rows,
       if(blocking_columns IS NULL, 0, row_count) AS quarantined_rows
FROM (
    SELECT file_path, count(*) FILTER (NOT success AND NOT is_gate) AS warning_count,
           string_agg(column_name, ',' ORDER BY column_name) FILTER (NOT success AND is_gate)
               AS blocking_columns
    FROM (
        SELECT *, expectation_type = 'expect_column_values_to_not_be_null'
                  AND column_name IN ('ratecodeid', 'payment_type', 'trip_type', 'passenger_count',
                                      'store_and_fwd_flag', 'congestion_surcharge') AS is_gate
        FROM quality_checks_by_file
    )
    GROUP BY file_path
)
JOIN (SELECT file_path, count(*) AS row_count FROM trips GROUP BY 1) USING (file_path)
LEFT JOIN (
    SELECT source_partition || '.parquet' AS file_path, count(*) AS kept FROM clean_trips GROUP BY 1
) USING (file_path)
WHERE left(file_path, 4) IN ('2024', '2025', '2026')
