-- The winning rows when only the commits up to 1 March 2026 count.
WITH made AS (SELECT * FROM feature_commits WHERE committed_at <= '2026-03-01')
SELECT * FROM sent_feature_rows AS sent
WHERE commit_no IN (SELECT commit_no FROM made) AND NOT EXISTS (
    SELECT 1 FROM made AS later
    WHERE later.is_overwrite AND later.commit_no > sent.commit_no
      AND later.feature_group = sent.feature_group AND later.group_version = sent.group_version
)
QUALIFY row_number() OVER (
    PARTITION BY feature_group, group_version, trip_id
    ORDER BY lpep_pickup_datetime DESC NULLS LAST, commit_no DESC, entry_no DESC
) = 1
