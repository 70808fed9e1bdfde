-- The clean modelling trips under their feature table's name.
SELECT 'trip_features' AS feature_group, 2 AS group_version, trip_id, * EXCLUDE (dataset, trip_id)
FROM clean_trips
WHERE dataset = 'modeling'
