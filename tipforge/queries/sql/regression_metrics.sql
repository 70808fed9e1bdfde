-- The deployed forest's errors per split.
SELECT split, count(*) AS row_count, avg(abs(residual)) AS mae, sqrt(avg(residual ** 2)) AS rmse,
       median(abs(residual)) AS median_ae,
       if(min(tip_amount) = max(tip_amount), (mae = 0)::DOUBLE, 1 - rmse ** 2 / var_pop(tip_amount))
           AS r2
FROM scored_trips
GROUP BY split
