-- Three more monthly distances of the holdout's boroughs.
SELECT chunk_key, column_name, chi_squared, l_infinity, hellinger
FROM chunk_distances
WHERE chunking = 'month' AND split = 'holdout' AND column_name LIKE '%borough'
