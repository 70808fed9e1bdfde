-- The trips and the export, matched by column name.
SELECT 'trips' AS origin, * FROM delivered_trips
UNION ALL BY NAME
SELECT 'text_trips' AS origin, record_no, file_path, vendorid, store_and_fwd_flag,
       parsed.lpep_pickup_datetime, parsed.lpep_dropoff_datetime,
       ratecodeid, pulocationid, dolocationid, passenger_count, payment_type, trip_type,
       if(isfinite(COLUMNS('distance|amount|extra|tax|surcharge')),
          COLUMNS('distance|amount|extra|tax|surcharge'), NULL)
FROM text_trips
JOIN coerce_text_timestamps AS parsed USING (record_no)
