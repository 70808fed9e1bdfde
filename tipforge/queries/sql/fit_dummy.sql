-- The errors of always predicting the mean or the median training tip.
WITH errors AS (
    SELECT split, unnest(['mean', 'median']) AS strategy,
           unnest((SELECT [avg(tip_amount), median(tip_amount)]
                   FROM split_train_validation WHERE split = 'train')) AS prediction,
           tip_amount
    FROM split_train_validation
)
SELECT strategy, prediction,
       avg(abs(tip_amount - prediction)) FILTER (split = 'train') AS train_mae,
       sqrt(avg((tip_amount - prediction) ** 2) FILTER (split = 'train')) AS train_rmse,
       avg(abs(tip_amount - prediction)) FILTER (split = 'validation') AS mae,
       sqrt(avg((tip_amount - prediction) ** 2) FILTER (split = 'validation')) AS rmse
FROM errors
GROUP BY ALL
