-- One row per clean trip and numeric model input, missing values included.
SELECT record_no, split, lpep_pickup_datetime, tip_amount, column_name, x::DOUBLE AS x
FROM split_trips
UNPIVOT INCLUDE NULLS (x FOR column_name IN (
    ratecodeid, pulocationid, dolocationid, passenger_count, trip_distance, fare_amount, extra,
    mta_tax, tolls_amount, improvement_surcharge, trip_type, congestion_surcharge, source_year,
    trip_duration_min, pickup_hour, pickup_dayofweek, pickup_month,
    is_weekend, is_rush_hour, is_night, is_airport
))
