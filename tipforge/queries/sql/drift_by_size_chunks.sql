-- Distances and alerts of the holdout's chunks of 500 trips.
SELECT chunk_key::BIGINT AS chunk_index, column_name, row_count, value, upper_threshold, alert
FROM chunk_distances
WHERE chunking = 'size' AND split = 'holdout'
