-- Pearson's r of every ordered pair of features, per table.
SELECT feature_group, group_version, a.column_name AS column_a, b.column_name AS column_b,
       count(a.x + b.x) AS pair_count,
       if(isfinite(corr(a.x, b.x)), corr(a.x, b.x), NULL) AS correlation
FROM feature_values AS a
JOIN feature_values AS b USING (feature_group, group_version, trip_id)
GROUP BY ALL
