-- Per table and key, the winning row among those that no later overwrite removed.
SELECT * FROM sent_feature_rows AS sent
WHERE NOT EXISTS (
    SELECT 1 FROM feature_commits AS later
    WHERE later.is_overwrite AND later.commit_no > sent.commit_no
      AND later.feature_group = sent.feature_group AND later.group_version = sent.group_version
)
QUALIFY row_number() OVER (
    PARTITION BY feature_group, group_version, trip_id
    ORDER BY lpep_pickup_datetime DESC NULLS LAST, commit_no DESC, entry_no DESC
) = 1
