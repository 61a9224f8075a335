-- The current model's score for each usable line.
-- uses: history_at_nodes
SELECT line_id, maintenance, node_no AS leaf_no, probability, prediction
FROM history_at_nodes
WHERE is_current AND is_leaf
