-- One row per model input of each clean trip and each valid request; requests are a split here.
WITH valid AS (
    SELECT DISTINCT parse_requests.* EXCLUDE (status), received_at
    FROM parse_requests
    JOIN tip_requests USING (request_id)
    WHERE status = 'ok'
)
SELECT split, record_no AS id, lpep_pickup_datetime AS instant, column_name, x, NULL AS category
FROM numeric_inputs
UNION ALL
SELECT split, record_no, lpep_pickup_datetime, column_name, NULL, category
FROM split_trips UNPIVOT (category FOR column_name IN (pu_borough, do_borough))
UNION ALL
SELECT 'request', request_id, received_at, column_name, x, NULL
FROM valid UNPIVOT INCLUDE NULLS (
    x FOR column_name IN (COLUMNS(* EXCLUDE (request_id, received_at, pu_borough, do_borough)))
)
UNION ALL
SELECT 'request', request_id, received_at, column_name, NULL, category
FROM valid UNPIVOT INCLUDE NULLS (category FOR column_name IN (pu_borough, do_borough))
