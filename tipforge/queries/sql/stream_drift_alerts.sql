-- Distances and alerts of the holdout's months.
SELECT chunk_key, column_name, row_count, value, upper_threshold, alert
FROM chunk_distances
WHERE chunking = 'month' AND split = 'holdout'
