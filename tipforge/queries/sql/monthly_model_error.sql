-- The deployed forest's errors per pickup month and borough.
SELECT strftime(lpep_pickup_datetime, '%Y-%m') AS chunk_key, pu_borough, count(*) AS row_count,
       avg(tip_amount) AS mean_tip, avg(prediction) AS mean_prediction,
       avg(abs(residual)) AS mae, sqrt(avg(residual ** 2)) AS rmse
FROM scored_trips
GROUP BY ALL
