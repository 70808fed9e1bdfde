-- Requests and predictions per day.
SELECT received_at::DATE AS request_date, count(*) AS request_count,
       count(*) FILTER (status = 'invalid') AS invalid_count,
       avg(predicted_tip_amount) AS prediction_mean,
       min(predicted_tip_amount) AS prediction_min, max(predicted_tip_amount) AS prediction_max
FROM score_request_stream
GROUP BY ALL
