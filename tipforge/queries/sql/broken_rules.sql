-- For every trip, the names of the cleaning rules that it breaks, in order.
SELECT record_no, list_filter([
    if(payment_type = 1, NULL, 'card'),
    if(trip_duration_min + pulocationid + dolocationid + trip_distance + fare_amount
       + tip_amount + trip_type IS NOT NULL, NULL, 'required'),
    if(pulocationid BETWEEN 1 AND 263 AND dolocationid BETWEEN 1 AND 263, NULL, 'zone'),
    if(trip_distance > 0 AND trip_distance < 100, NULL, 'distance'),
    if(fare_amount > 0 AND fare_amount < 500, NULL, 'fare'),
    if(lpep_pickup_datetime >= '2024-01-01', NULL, 'start'),
    if(lpep_dropoff_datetime > lpep_pickup_datetime, NULL, 'order'),
    if(trip_duration_min BETWEEN 1 AND 180, NULL, 'duration'),
    if(tip_amount >= 0 AND tip_amount < 200, NULL, 'tip')
], lambda name: name IS NOT NULL) AS broken
FROM delivered_trips
JOIN derive_trip_features USING (record_no)
