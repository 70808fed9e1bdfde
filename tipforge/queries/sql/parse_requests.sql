-- Each request once, with its typed inputs if all of them fit.
WITH judged AS (
    SELECT DISTINCT request_id,
           if(json_type(if(json_valid(body), body, '0')) = 'OBJECT'
              AND request_id NOT IN (SELECT request_id FROM request_fields WHERE NOT fits),
              'ok', 'invalid') AS status
    FROM tip_requests
), inputs AS (
    SELECT request_id, 'ok' AS status, map(list(column_name), list(x)) AS number,
           map(list(column_name), list(content)) AS content
    FROM request_fields
    GROUP BY ALL
)
SELECT request_id, status, number['ratecodeid'] AS ratecodeid,
       number['pulocationid']::BIGINT AS pulocationid,
       number['dolocationid']::BIGINT AS dolocationid,
       number['passenger_count'] AS passenger_count, number['trip_distance'] AS trip_distance,
       number['fare_amount'] AS fare_amount, number['extra'] AS extra,
       number['mta_tax'] AS mta_tax, number['tolls_amount'] AS tolls_amount,
       number['improvement_surcharge'] AS improvement_surcharge, number['trip_type'] AS trip_type,
       number['congestion_surcharge'] AS congestion_surcharge,
       number['source_year']::BIGINT AS source_year,
       number['trip_duration_min'] AS trip_duration_min,
       number['pickup_hour']::BIGINT AS pickup_hour,
       number['pickup_dayofweek']::BIGINT AS pickup_dayofweek,
       number['pickup_month']::BIGINT AS pickup_month, number['is_weekend']::BIGINT AS is_weekend,
       number['is_rush_hour']::BIGINT AS is_rush_hour, number['is_night']::BIGINT AS is_night,
       number['is_airport']::BIGINT AS is_airport,
       content['pu_borough'] AS pu_borough, content['do_borough'] AS do_borough
FROM judged
LEFT JOIN inputs USING (request_id, status)
