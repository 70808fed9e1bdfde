-- Trips per day, week, month, quarter and year.
WITH placed AS (
    SELECT unnest(['day', 'week', 'month', 'quarter', 'year']) AS unit, lpep_pickup_datetime
    FROM trips
    WHERE lpep_pickup_datetime IS NOT NULL
), periods AS (
    SELECT unit, date_trunc(unit, lpep_pickup_datetime) AS start_date,
           start_date + ('1 ' || unit)::INTERVAL - INTERVAL 1 MICROSECOND AS end_date,
           count(*) AS row_count
    FROM placed
    GROUP BY unit, start_date
)
SELECT upper(unit[1]) AS chunk_period,
       CASE unit WHEN 'day' THEN strftime(start_date, '%Y-%m-%d')
                 WHEN 'week' THEN concat(start_date::DATE, '/', end_date::DATE)
                 WHEN 'month' THEN strftime(start_date, '%Y-%m')
                 WHEN 'quarter' THEN concat(year(start_date), 'Q', quarter(start_date))
                 ELSE strftime(start_date, '%Y') END AS chunk_key,
       (row_number() OVER (PARTITION BY unit ORDER BY start_date) - 1)::INTEGER AS chunk_index,
       start_date, end_date, row_count
FROM periods
