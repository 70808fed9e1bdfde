-- One answer per request, with the time it was received.
SELECT DISTINCT request_id, received_at, status, predicted_tip_amount
FROM score_requests
JOIN tip_requests USING (request_id)
