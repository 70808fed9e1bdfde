-- Ten equal chunks, and the trips left over.
SELECT place // greatest(1, trip_count // 10) AS chunk_index, count(*) AS row_count,
       arg_min(record_no, place) AS first_record_no, arg_max(record_no, place) AS last_record_no,
       min(pickup) AS start_date, max(pickup) AS end_date
FROM trips_in_time_order
GROUP BY ALL
