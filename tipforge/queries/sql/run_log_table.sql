-- The current tags and metrics of each run.
WITH ranked AS (
    SELECT *, row_number() OVER (
                  PARTITION BY run_id, kind, entry_name ORDER BY logged_at DESC, event_no DESC
              ) = 1 AS is_current,
           if(is_current AND kind = 'tag', text_value, NULL) AS tag,
           if(is_current AND kind = 'metric' AND isfinite(metric_value), metric_value, NULL)
               AS metric
    FROM run_events
)
SELECT run_id,
       max(tag) FILTER (entry_name = 'stage') AS stage,
       max(tag) FILTER (entry_name = 'parent_run_id') AS parent_run_id,
       max(tag) FILTER (entry_name = 'model_name') AS model_name,
       max(tag) FILTER (entry_name = 'trial_state') AS trial_state,
       max(metric) FILTER (entry_name = 'mae') AS mae,
       max(metric) FILTER (entry_name = 'rmse') AS rmse,
       max(metric) FILTER (entry_name = 'r2') AS r2,
       count(*) FILTER (is_current AND kind = 'param') AS param_count,
       min(logged_at) AS started_at, max(logged_at) AS ended_at
FROM ranked
GROUP BY run_id
