-- The hand-made production features of every trip.
SELECT record_no, ln(miles) AS log_distance, fare / miles AS fare_per_mile,
       sin(2 * pi() * hour(lpep_pickup_datetime) / 24) AS hour_sine,
       coalesce(store_and_fwd_flag = 'Y', false)::DOUBLE AS was_stored
FROM (
    SELECT *, if(isnan(fare_amount), NULL, fare_amount) AS fare,
           if(isnan(trip_distance) OR trip_distance <= 0, NULL, trip_distance) AS miles
    FROM trips
)
