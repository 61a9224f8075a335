-- For every two models, the lines on which each is right.
-- uses: history_at_nodes
WITH verdicts AS (
    SELECT model_id, line_id, prediction = maintenance AS is_right
    FROM (SELECT DISTINCT model_id FROM model_nodes)
    LEFT JOIN (FROM history_at_nodes WHERE is_leaf) USING (model_id)
)
SELECT
    a.model_id AS model_a,
    b.model_id AS model_b,
    count(*) FILTER (a.is_right AND b.is_right) AS both_right,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
    count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
    count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
    avg((a.is_right <> b.is_right)::INTEGER) AS disagreement
FROM verdicts a
JOIN verdicts b ON a.line_id IS NOT DISTINCT FROM b.line_id AND a.model_id < b.model_id
GROUP BY ALL
