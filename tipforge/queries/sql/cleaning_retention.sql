-- Rows per dataset after each cleaning step.
SELECT dataset, count(record_no) AS rows_before,
       count(*) FILTER (payment_type = 1) AS card_rows,
       count(record_no) FILTER (reason IS NULL OR reason = 'repeat') AS valid_rows,
       count(record_no) FILTER (reason IS NULL) AS rows_after,
       if(rows_before = 0, 0, 100 * rows_after / rows_before) AS percent_kept
FROM (VALUES ('modeling'), ('holdout')) AS datasets (dataset)
LEFT JOIN ingest_trips USING (dataset)
LEFT JOIN rejected_trips USING (record_no)
GROUP BY dataset
