-- The twenty features with the largest mean share of a tree's impurity decrease.
WITH gains AS (
    SELECT node.tree_no, node.feature,
           node.n_rows * node.impurity - low.n_rows * low.impurity - high.n_rows * high.impurity
               AS gain,
           sum(gain) OVER (PARTITION BY node.tree_no) AS tree_gain
    FROM saved_forest AS node
    JOIN saved_forest AS low ON low.node_id = node.left_id
    JOIN saved_forest AS high ON high.node_id = node.right_id
    WHERE NOT node.is_leaf
    QUALIFY tree_gain > 0
)
SELECT feature,
       coalesce(sum(gain / tree_gain) / (SELECT count(DISTINCT tree_no) FROM gains), 0)
           AS importance,
       row_number() OVER (ORDER BY coalesce(sum(gain / tree_gain), 0) DESC, feature)::INTEGER
           AS place
FROM saved_encoder
LEFT JOIN gains USING (feature)
GROUP BY feature
QUALIFY place <= 20
