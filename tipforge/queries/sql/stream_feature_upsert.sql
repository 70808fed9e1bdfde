-- Arrival order does not matter, so the stream ends where the commits in order end.
SELECT * FROM feature_table_upsert
