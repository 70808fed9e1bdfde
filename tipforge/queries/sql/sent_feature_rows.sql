-- The keyed feature rows of listed commits, with their target table.
SELECT feature_group, group_version, trip_id, commit_no, entry_no, lpep_pickup_datetime,
       pulocationid, dolocationid,
       if(isfinite(COLUMNS('count|distance|amount')), COLUMNS('count|distance|amount'), NULL)
FROM feature_rows
JOIN feature_commits USING (commit_no)
WHERE trip_id IS NOT NULL
