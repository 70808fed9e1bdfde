-- The last line of each zone, with placeholders as null.
SELECT locationid,
       nullif(nullif(borough, ''), 'N/A') AS borough,
       nullif(nullif(zone_name, ''), 'N/A') AS zone_name,
       nullif(nullif(service_zone, ''), 'N/A') AS service_zone
FROM zones
WHERE locationid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY locationid ORDER BY line_no DESC) = 1
