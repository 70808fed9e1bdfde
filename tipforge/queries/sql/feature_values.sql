-- One row per current feature row and feature, missing values included.
SELECT feature_group, group_version, trip_id, column_name, x
FROM feature_table_upsert
UNPIVOT INCLUDE NULLS (x FOR column_name IN (
    pulocationid, dolocationid, passenger_count, trip_distance, fare_amount, tip_amount
))
