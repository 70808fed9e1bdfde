-- Missing shares and distances of each month's valid requests.
SELECT chunk_key, column_name, row_count AS request_count,
       1 - value_count / row_count AS missing_share, value
FROM chunk_distances
WHERE chunking = 'month' AND split = 'request'
