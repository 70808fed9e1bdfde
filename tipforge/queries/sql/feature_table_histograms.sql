-- Twenty equal bins per table and feature; one for a constant feature.
WITH binned AS (
    SELECT *, min(x) OVER feature AS low, max(x) OVER feature AS high,
           if(low = high, 0, least(19, floor((x - low) * 20 / (high - low)))) AS bin_no
    FROM feature_values
    WHERE x IS NOT NULL
    WINDOW feature AS (PARTITION BY feature_group, group_version, column_name)
), bins AS (
    SELECT *, unnest(range(if(low = high, 1, 20)))::INTEGER AS bin_no
    FROM (SELECT DISTINCT * EXCLUDE (trip_id, x, bin_no) FROM binned)
)
SELECT feature_group, group_version, column_name, bins.bin_no,
       low + bins.bin_no * (high - low) / 20 AS bin_low,
       low + (bins.bin_no + 1) * (high - low) / 20 AS bin_high, count(x) AS row_count
FROM bins
LEFT JOIN binned USING (feature_group, group_version, column_name, low, high, bin_no)
GROUP BY ALL
