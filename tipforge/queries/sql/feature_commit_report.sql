-- Each commit's table is rebuilt from scratch and compared with what the commit sent.
WITH spans AS (
    SELECT *, max(if(is_overwrite, commit_no, NULL))
                  OVER (PARTITION BY feature_group, group_version ORDER BY commit_no) AS emptied_at
    FROM feature_commits
), held AS (
    SELECT spans.commit_no, trip_id,
           bool_or(sent.commit_no = spans.commit_no) AS is_sent,
           bool_or(sent.commit_no < spans.commit_no) AS was_held,
           first(sent.commit_no ORDER BY lpep_pickup_datetime DESC NULLS LAST, sent.commit_no DESC)
               AS winner
    FROM spans
    JOIN sent_feature_rows AS sent USING (feature_group, group_version)
    WHERE sent.commit_no BETWEEN coalesce(emptied_at, sent.commit_no) AND spans.commit_no
    GROUP BY spans.commit_no, trip_id
), volumes AS (
    SELECT commit_no, count(*) AS all_rows, count(*) - count(trip_id) AS keyless
    FROM feature_rows
    GROUP BY ALL
)
SELECT commit_no, feature_group, group_version,
       coalesce(all_rows, 0) AS rows_sent, coalesce(keyless, 0) AS null_key_rows,
       count(*) FILTER (NOT was_held) AS inserted_keys,
       count(*) FILTER (was_held AND winner = commit_no) AS updated_keys,
       count(*) FILTER (is_sent AND winner <> commit_no) AS stale_keys,
       count(trip_id) AS table_rows
FROM feature_commits
LEFT JOIN volumes USING (commit_no)
LEFT JOIN held USING (commit_no)
GROUP BY ALL
