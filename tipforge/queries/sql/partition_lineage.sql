-- Size and pickup range of each monthly file.
SELECT source_partition, source_year, count(*) AS row_count,
       min(lpep_pickup_datetime) AS first_pickup, max(lpep_pickup_datetime) AS last_pickup,
       count(*) FILTER (year(lpep_pickup_datetime) <> source_year) AS other_year_rows,
       count(*) FILTER (lpep_pickup_datetime IS NULL) AS no_pickup_rows
FROM trips_with_lineage
GROUP BY ALL
