-- Baseline and tuned runs by ascending error.
SELECT run_id, row_number() OVER (ORDER BY rmse, run_id) AS place, stage, model_name, mae, rmse, r2
FROM run_log_table
WHERE stage IN ('baseline', 'tuned') AND rmse IS NOT NULL
