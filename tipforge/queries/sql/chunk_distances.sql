-- Distances of every chunk from the whole training split, over all cells of either side.
WITH counts AS (
    SELECT *, count(*) AS n FROM chunk_cells GROUP BY ALL
), chunks AS (
    SELECT split, chunking, chunk_key, column_name, sum(n)::BIGINT AS row_count,
           sum(if(cell IS NULL, 0, n))::BIGINT AS value_count
    FROM counts
    GROUP BY ALL
), baseline AS (
    SELECT column_name, cell, sum(if(split = 'train' AND chunking = 'month', n, 0)) AS a,
           sum(a) OVER (PARTITION BY column_name) AS base_count
    FROM counts
    WHERE cell IS NOT NULL
    GROUP BY column_name, cell
), shares AS (
    SELECT split, chunking, chunk_key, column_name, a, coalesce(n, 0) AS b,
           a / base_count AS p, b / value_count AS q, (p + q) / 2 AS m,
           (a + b) * base_count / (base_count + value_count) AS expected_a,
           (a + b) * value_count / (base_count + value_count) AS expected_b
    FROM chunks
    JOIN baseline USING (column_name)
    LEFT JOIN counts USING (split, chunking, chunk_key, column_name, cell)
    WHERE base_count > 0 AND value_count > 0 AND a + b > 0
), distances AS (
    SELECT split, chunking, chunk_key, column_name,
           sqrt(abs(sum(p * log2(if(p > 0, p / m, 1)) + q * log2(if(q > 0, q / m, 1)))) / 2)
               AS value,
           sqrt(sum((sqrt(p) - sqrt(q)) ** 2) / 2) AS hellinger, max(abs(p - q)) AS l_infinity,
           sum((a - expected_a) ** 2 / expected_a + (b - expected_b) ** 2 / expected_b)
               AS chi_squared
    FROM shares
    GROUP BY ALL
)
SELECT *, if(split = 'train', 'reference', 'analysis') AS period,
       avg(value) FILTER (split = 'train') OVER series
       + 3 * stddev_pop(value) FILTER (split = 'train') OVER series AS upper_threshold,
       (value > upper_threshold) IS TRUE AS alert
FROM chunks
LEFT JOIN distances USING (split, chunking, chunk_key, column_name)
WINDOW series AS (PARTITION BY chunking, column_name)
