-- The predictions for the test trips.
SELECT record_no, lpep_pickup_datetime, prediction AS predicted_tip_amount
FROM scored_trips
WHERE split = 'test'
