-- Each holdout month against the training split, on the merged grid of both sides' values.
WITH months AS (
    SELECT chunk_key, column_name, hellinger
    FROM chunk_distances
    WHERE chunking = 'month' AND split = 'holdout' AND column_name NOT LIKE '%borough'
), grid AS (
    SELECT chunk_key, column_name, x,
           count(*) FILTER (split = 'train') AS a, count(*) FILTER (split = 'holdout') AS b
    FROM months
    JOIN numeric_inputs USING (column_name)
    WHERE x IS NOT NULL AND hellinger IS NOT NULL
      AND (split = 'train'
           OR split = 'holdout' AND strftime(lpep_pickup_datetime, '%Y-%m') = chunk_key)
    GROUP BY ALL
), gaps AS (
    SELECT chunk_key, column_name, coalesce(lead(x) OVER rising - x, 0) AS width,
           abs(sum(a) OVER rising / sum(a) OVER whole - sum(b) OVER rising / sum(b) OVER whole)
               AS gap
    FROM grid
    WINDOW whole AS (PARTITION BY chunk_key, column_name),
           rising AS (PARTITION BY chunk_key, column_name ORDER BY x)
)
SELECT chunk_key, column_name, max(gap) AS kolmogorov_smirnov, sum(gap * width) AS wasserstein,
       hellinger
FROM months
LEFT JOIN gaps USING (chunk_key, column_name)
GROUP BY ALL
