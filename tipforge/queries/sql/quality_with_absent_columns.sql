-- The standard checks on the export, which has no congestion surcharge.
SELECT expectation_type, column_name,
       count(*) FILTER (NOT violated) >= mostly * count(violated) AS success,
       if(success, 'pass', 'warning') AS severity, count(*) FILTER (violated) AS unexpected_count,
       100 * avg(violated::INTEGER) AS unexpected_percent, NULL AS missing_columns
FROM check_outcomes
WHERE origin = 'text_trips' AND column_name <> 'congestion_surcharge'
GROUP BY expectation_type, column_name, mostly
UNION ALL
SELECT 'expect_table_columns_to_match_set', '', false, 'warning', NULL, NULL, 'congestion_surcharge'
