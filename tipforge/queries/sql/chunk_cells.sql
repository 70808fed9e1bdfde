-- Each input value's bin or category, once in its month and once in its chunk of 500 rows.
WITH moments AS (
    SELECT column_name, count(x) AS n, min(x) AS low, max(x) AS high,
           avg((x - center) ** 3) / avg((x - center) ** 2) ** 1.5 AS skew
    FROM (
        SELECT *, avg(x) OVER (PARTITION BY column_name) AS center
        FROM numeric_inputs WHERE split = 'train'
    )
    GROUP BY ALL
), bins AS (
    SELECT column_name, low, high, if(n < 3 OR low = high, 1,
        ceil(1 + log2(n) + log2(1 + abs(skew) / sqrt(6 * (n - 2) / ((n + 1) * (n + 3)))))) AS k
    FROM moments
), cells AS (
    SELECT split, column_name, instant,
           row_number() OVER (PARTITION BY split, column_name ORDER BY instant, id) - 1 AS place,
           CASE WHEN x IS NULL THEN category
                WHEN (x BETWEEN low AND high) IS NOT TRUE THEN 'outside'
                WHEN k = 1 THEN 'inside'
                ELSE least(k - 1, floor((x - low) * k / (high - low)))::INTEGER::VARCHAR END AS cell
    FROM model_inputs
    LEFT JOIN bins USING (column_name)
    WHERE split IN ('train', 'holdout', 'request')
)
SELECT split, column_name, cell, unnest(['month', 'size']) AS chunking,
       unnest([strftime(instant, '%Y-%m'), (place // 500)::VARCHAR]) AS chunk_key
FROM cells
