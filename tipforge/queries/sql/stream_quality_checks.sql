-- The standard checks per dataset.
SELECT if(file_path LIKE '2026%', 'holdout', 'modeling') AS dataset, expectation_type, column_name,
       count(violated) AS tested_count, count(*) FILTER (violated) AS unexpected_count,
       100 * avg(violated::INTEGER) AS unexpected_percent,
       tested_count - unexpected_count >= mostly * tested_count AS success
FROM check_outcomes
WHERE origin = 'trips' AND file_path[:4] IN ('2024', '2025', '2026')
GROUP BY dataset, expectation_type, column_name, mostly
