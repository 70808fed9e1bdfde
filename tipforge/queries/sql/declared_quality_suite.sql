-- Every stored rule applied to the trips, which are laid out as one row per trip and column.
WITH kinds AS (
    SELECT column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'text' WHEN 'TIMESTAMP' THEN 'time'
                            ELSE 'number' END AS family
    FROM (DESCRIBE trips)
), cells AS (
    SELECT * FROM (SELECT record_no AS trip, COLUMNS(*)::VARCHAR FROM delivered_trips)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (trip))))
), sorted_rules AS (
    SELECT quality_rules.*, own.family,
           CASE expectation_type
               WHEN 'expect_column_values_to_not_be_null' THEN 'null'
               WHEN 'expect_column_values_to_be_between' THEN 'range'
               WHEN 'expect_column_values_to_be_in_set' THEN 'set'
               WHEN 'expect_column_pair_values_a_to_be_greater_than_b' THEN 'pair' END AS kind,
           if(isfinite(min_value), min_value, NULL) AS low,
           if(isfinite(max_value), max_value, NULL) AS high,
           CASE WHEN kind IS NULL OR quality_rules.column_name IS NULL THEN 'invalid'
                WHEN own.family IS NULL OR (other_column IS NOT NULL AND other.family IS NULL)
                    THEN 'skipped'
                WHEN kind = 'null'
                  OR kind = 'range' AND own.family = 'number' AND coalesce(low, high) IS NOT NULL
                  OR kind = 'set' AND own.family = 'number' AND number_set IS NOT NULL
                  OR kind = 'set' AND own.family = 'text' AND text_set IS NOT NULL
                  OR kind = 'pair' AND own.family <> 'text' AND own.family = other.family THEN NULL
                ELSE 'invalid' END AS set_aside
    FROM quality_rules
    LEFT JOIN kinds AS own ON own.column_name = quality_rules.column_name
    LEFT JOIN kinds AS other ON other.column_name = other_column
), verdicts AS (
    SELECT rule_no, try_cast(a.content AS DOUBLE) AS x,
           CASE WHEN kind = 'null' THEN a.content IS NOT NULL
                WHEN a.content IS NULL AND (kind <> 'pair' OR b.content IS NULL) THEN NULL
                WHEN kind = 'range' THEN x >= coalesce(low, x) AND x <= coalesce(high, x)
                WHEN kind = 'set' AND family = 'number' THEN list_contains(number_set, x)
                WHEN kind = 'set' THEN list_contains(text_set, a.content)
                WHEN family = 'number' THEN (x > try_cast(b.content AS DOUBLE)) IS TRUE
                ELSE (a.content > b.content) IS TRUE END AS conforms
    FROM sorted_rules
    JOIN cells AS a ON a.column_name = sorted_rules.column_name
    LEFT JOIN cells AS b ON b.column_name = other_column AND b.trip = a.trip
    WHERE set_aside IS NULL
)
SELECT rule_no, severity,
       coalesce(set_aside, if(avg(conforms::INTEGER) < if(isfinite(mostly), mostly, 1),
                              'failed', 'passed')) AS status,
       if(set_aside IS NULL, count(conforms), NULL) AS tested_count,
       if(set_aside IS NULL, count(*) FILTER (NOT conforms), NULL) AS unexpected_count,
       100 * avg((NOT conforms)::INTEGER) AS unexpected_percent
FROM sorted_rules
LEFT JOIN verdicts USING (rule_no)
GROUP BY rule_no, severity, set_aside, mostly
