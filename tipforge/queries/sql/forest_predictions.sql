-- The deployed forest's prediction for each clean trip and valid request, walking every tree.
WITH RECURSIVE features AS (
    SELECT split, id, feature,
           (coalesce(if(is_indicator, (given.category = saved_encoder.category)::DOUBLE, x),
                     fill_value) - center) / spread AS z
    FROM model_inputs AS given
    JOIN saved_encoder ON input_name = column_name
), walk AS (
    SELECT split, id,
           unnest((SELECT list(node_id) FROM saved_forest WHERE node_depth = 0)) AS node_id
    FROM (SELECT DISTINCT split, id FROM features)
    UNION ALL
    SELECT split, id, if(z <= threshold, left_id, right_id)
    FROM walk
    JOIN saved_forest USING (node_id)
    JOIN features USING (split, id, feature)
    WHERE NOT is_leaf
)
SELECT split, id, avg(node_value) AS prediction
FROM walk
JOIN saved_forest USING (node_id)
WHERE is_leaf
GROUP BY ALL
