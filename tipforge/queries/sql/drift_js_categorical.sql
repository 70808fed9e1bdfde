-- Monthly Jensen-Shannon distances of the boroughs.
SELECT period, chunk_key, column_name, value_count, value
FROM chunk_distances
WHERE chunking = 'month' AND split <> 'request' AND column_name LIKE '%borough'
