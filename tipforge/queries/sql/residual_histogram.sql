-- Forty equal bins over the validation residuals.
WITH binned AS (
    SELECT min(residual) OVER () AS least_seen, max(residual) OVER () AS most_seen,
           if(least_seen = most_seen, 0.5, 0) AS margin,
           least_seen - margin AS low, most_seen + margin AS high,
           least(39, floor((residual - low) * 40 / (high - low))) AS bin_no
    FROM scored_trips
    WHERE split = 'validation'
), bins AS (
    SELECT *, unnest(range(40))::INTEGER AS bin_no FROM (SELECT DISTINCT low, high FROM binned)
)
SELECT bins.bin_no, low + bins.bin_no * (high - low) / 40 AS bin_low,
       low + (bins.bin_no + 1) * (high - low) / 40 AS bin_high, count(margin) AS row_count
FROM bins
LEFT JOIN binned USING (low, high, bin_no)
GROUP BY ALL
