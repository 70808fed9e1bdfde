-- The standard checks per monthly file.
SELECT file_path, expectation_type, column_name,
       count(violated) AS tested_count, count(*) FILTER (violated) AS unexpected_count,
       100 * avg(violated::INTEGER) AS unexpected_percent,
       tested_count - unexpected_count >= mostly * tested_count AS success
FROM check_outcomes
WHERE origin = 'trips'
GROUP BY file_path, expectation_type, column_name, mostly
