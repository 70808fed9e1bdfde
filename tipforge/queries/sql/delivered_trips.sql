-- All trips, with NaN turned into null. DuckDB would fold isnan away using Parquet's min and max.
SELECT record_no, file_path, vendorid, lpep_pickup_datetime, lpep_dropoff_datetime,
       store_and_fwd_flag,
       if(isfinite(ratecodeid), ratecodeid, NULL) AS ratecodeid,
       pulocationid, dolocationid,
       if(isfinite(passenger_count), passenger_count, NULL) AS passenger_count,
       if(isfinite(trip_distance), trip_distance, NULL) AS trip_distance,
       if(isfinite(fare_amount), fare_amount, NULL) AS fare_amount,
       if(isfinite(extra), extra, NULL) AS extra,
       if(isfinite(mta_tax), mta_tax, NULL) AS mta_tax,
       if(isfinite(tip_amount), tip_amount, NULL) AS tip_amount,
       if(isfinite(tolls_amount), tolls_amount, NULL) AS tolls_amount,
       if(isfinite(improvement_surcharge), improvement_surcharge, NULL) AS improvement_surcharge,
       if(isfinite(total_amount), total_amount, NULL) AS total_amount,
       if(isfinite(payment_type), payment_type, NULL) AS payment_type,
       if(isfinite(trip_type), trip_type, NULL) AS trip_type,
       if(isfinite(congestion_surcharge), congestion_surcharge, NULL) AS congestion_surcharge,
       if(isfinite(ehail_fee), ehail_fee, NULL) AS ehail_fee,
       if(isfinite(cbd_congestion_fee), cbd_congestion_fee, NULL) AS cbd_congestion_fee
FROM trips
