-- All trips with their file's name, year and dataset.
SELECT *,
       regexp_replace(file_path, '\.parquet$', '') AS source_partition,
       regexp_extract(file_path, '20[0-9]{2}')::INTEGER AS source_year,
       CASE WHEN source_year IN (2024, 2025) THEN 'modeling'
            WHEN source_year = 2026 THEN 'holdout' END AS dataset
FROM delivered_trips
