-- Exact statistics per table and feature.
SELECT feature_group, group_version, column_name, count(*) - count(x) AS null_count,
       count(x) AS value_count, count(DISTINCT x) AS distinct_count, avg(x) AS mean_value,
       stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM feature_values
GROUP BY ALL
