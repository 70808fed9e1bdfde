-- The distribution of tips in the training and validation rows.
SELECT split, count(*) AS row_count, avg(tip_amount) AS mean_tip,
       stddev_samp(tip_amount) AS std_tip, min(tip_amount) AS min_tip,
       quantile_cont(tip_amount, 0.25) AS p25, quantile_cont(tip_amount, 0.5) AS p50,
       quantile_cont(tip_amount, 0.75) AS p75, max(tip_amount) AS max_tip,
       avg((tip_amount = 0)::INTEGER) AS zero_tip_share
FROM split_train_validation
GROUP BY ALL
