-- Pearson's r of every ordered pair of nine columns.
WITH chosen AS (
    SELECT record_no, column_name, x
    FROM numeric_inputs
    WHERE split <> 'holdout' AND regexp_matches(column_name, '^(is_|trip_d|fare_|passenger_)')
    UNION ALL
    SELECT record_no, 'tip_amount', tip_amount FROM split_train_test
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS pair_count,
       if(isfinite(corr(a.x, b.x)), corr(a.x, b.x), NULL) AS correlation
FROM chosen AS a
JOIN chosen AS b USING (record_no)
GROUP BY ALL
