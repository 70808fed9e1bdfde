-- The number of clean modelling trips is reported whether or not they are published.
SELECT unnest(['skipped', 'uploaded']) AS status, count(*) AS "rows",
       'trip_features' AS feature_group, 2 AS version,
       unnest(['Publishing is switched off.', concat('Published ', count(*), ' rows.')]) AS message
FROM publish_feature_table
