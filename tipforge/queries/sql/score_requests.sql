-- The rounded prediction for each valid request.
SELECT request_id, status, round(prediction, 4) AS predicted_tip_amount
FROM parse_requests
LEFT JOIN forest_predictions ON split = 'request' AND id = request_id
