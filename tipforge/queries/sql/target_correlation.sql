-- Pearson's r of eleven features with the tip.
SELECT column_name AS feature, count(x) AS pair_count,
       if(isfinite(corr(x, tip_amount)), corr(x, tip_amount), NULL) AS correlation,
       row_number() OVER (ORDER BY correlation NULLS LAST, feature)::INTEGER AS place
FROM numeric_inputs
WHERE split <> 'holdout' AND regexp_matches(column_name, '^(pickup_|is_|trip_d|fare_|passenger_)')
GROUP BY column_name
