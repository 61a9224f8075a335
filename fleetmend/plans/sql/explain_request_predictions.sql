-- The tests behind every answer.
-- uses: requests_at_nodes
SELECT
    n.request_id, n.step_no, n.node_no, n.feature, n.threshold,
    CASE n.feature
        WHEN 'flighthours' THEN n.flighthours
        WHEN 'flightcycles' THEN n.flightcycles
        WHEN 'delayedminutes' THEN n.delayedminutes
        WHEN 'sensorvalue' THEN n.sensorvalue
    END AS feature_value,
    feature_value <= n.threshold AS went_left,
    n.probability AS probability_before,
    child.probability AS probability_after
FROM requests_at_nodes n
JOIN requests_at_nodes child ON child.request_id = n.request_id AND child.step_no = n.step_no + 1
