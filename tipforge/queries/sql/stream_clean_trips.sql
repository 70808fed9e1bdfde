-- The clean trips without the columns that depend on arrival order.
SELECT * EXCLUDE (record_no, trip_id) FROM clean_trips
