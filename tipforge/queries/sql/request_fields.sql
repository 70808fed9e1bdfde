-- The last value of each known key in each request body that is a JSON object, and if it fits.
WITH known AS (
    SELECT 'decimal' AS kind, unnest([
        'RatecodeID', 'passenger_count', 'trip_distance', 'fare_amount', 'extra', 'mta_tax',
        'tolls_amount', 'improvement_surcharge', 'trip_type', 'congestion_surcharge',
        'trip_duration_min'
    ]) AS key
    UNION ALL SELECT 'whole', unnest([
        'PULocationID', 'DOLocationID', 'source_year', 'pickup_hour', 'pickup_dayofweek',
        'pickup_month', 'is_weekend', 'is_rush_hour', 'is_night', 'is_airport'
    ])
    UNION ALL SELECT 'text', unnest(['PU_borough', 'DO_borough'])
), sent AS (
    SELECT request_id, field.key, field.type AS sent_as, field.value ->> '$' AS content
    FROM tip_requests, json_each(if(json_valid(body), body, '{}')) AS field
    QUALIFY row_number() OVER (PARTITION BY request_id, field.key ORDER BY field.id DESC) = 1
)
SELECT request_id, lower(key) AS column_name, content,
       CASE WHEN sent_as = 'BOOLEAN' THEN (content = 'true')::DOUBLE
            WHEN sent_as IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR regexp_full_match(content, '-?[0-9]+(\.[0-9]+)?') THEN try_cast(content AS DOUBLE)
       END AS x,
       sent_as = 'NULL' OR (CASE kind WHEN 'text' THEN sent_as = 'VARCHAR'
                                      WHEN 'decimal' THEN isfinite(x)
                                      ELSE x = try_cast(x AS BIGINT) END) IS TRUE AS fits
FROM sent
JOIN known USING (key)
