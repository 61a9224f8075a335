-- The current model after pruning: a split stays if it or one below it lowers the errors.
-- uses: node_ranges, history_at_nodes
WITH RECURSIVE nodes AS (
    SELECT
        node_no, prediction,
        count(line_id) AS row_count,
        count(*) FILTER (maintenance <> prediction) AS own_errors
    FROM node_ranges
    LEFT JOIN history_at_nodes USING (model_id, node_no, prediction)
    WHERE node_ranges.is_current
    GROUP BY ALL
), paying_splits AS (
    SELECT parent.node_no
    FROM nodes parent
    JOIN nodes child ON child.node_no // 2 = parent.node_no
    GROUP BY parent.node_no, parent.own_errors
    HAVING parent.own_errors > sum(child.own_errors)
), kept_splits AS (
    SELECT node_no FROM paying_splits
    UNION
    SELECT node_no // 2 FROM kept_splits WHERE node_no > 1
)
SELECT node_no, node_no NOT IN (FROM kept_splits) AS is_leaf, prediction, row_count, own_errors
FROM nodes
WHERE node_no = 1 OR node_no // 2 IN (FROM kept_splits)
