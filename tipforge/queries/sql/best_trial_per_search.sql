-- The trials of each search, and the best of those that completed.
WITH trials AS (
    SELECT *, (trial_state = 'COMPLETE' AND mae IS NOT NULL) IS TRUE AS can_win,
           can_win AND row_number() OVER (
               PARTITION BY parent_run_id, can_win ORDER BY mae, started_at, run_id
           ) = 1 AS wins
    FROM run_log_table
    WHERE parent_run_id IS NOT NULL
)
SELECT parent_run_id, count(*) AS trial_count, count(*) FILTER (can_win) AS complete_count,
       max(run_id) FILTER (wins) AS best_run_id, max(model_name) FILTER (wins) AS best_model_name,
       max(mae) FILTER (wins) AS best_mae
FROM trials
GROUP BY ALL
