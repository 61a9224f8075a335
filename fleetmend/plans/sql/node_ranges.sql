-- Every reachable node of every model, with the range of each feature that leads to it.
WITH RECURSIVE ways AS (
    SELECT
        model_id, node_no, 1 AS step_no,
        [struct_pack(tested := '', bound := 0::DOUBLE, above := false)] AS tests
    FROM model_nodes
    WHERE node_no = 1
    UNION ALL
    SELECT
        model_id, 2 * node_no + branch, step_no + 1,
        list_append(tests, struct_pack(tested := feature, bound := threshold, above := branch = 1))
    FROM ways
    JOIN (SELECT *, unnest([0, 1]) AS branch FROM model_nodes) USING (model_id, node_no)
    WHERE feature IS NOT NULL AND threshold IS NOT NULL
)
SELECT
    model_id, node_no, step_no, feature, threshold,
    model_id = current_id AS is_current,
    feature IS NULL OR threshold IS NULL AS is_leaf,
    positives / (positives + negatives) AS probability,
    (positives > negatives)::INTEGER AS prediction,
    coalesce(max(bound) FILTER (tested = 'flighthours' AND above), '-inf') AS hours_above,
    coalesce(min(bound) FILTER (tested = 'flighthours' AND NOT above), 'inf') AS hours_up_to,
    coalesce(max(bound) FILTER (tested = 'flightcycles' AND above), '-inf') AS cycles_above,
    coalesce(min(bound) FILTER (tested = 'flightcycles' AND NOT above), 'inf') AS cycles_up_to,
    coalesce(max(bound) FILTER (tested = 'delayedminutes' AND above), '-inf') AS delay_above,
    coalesce(min(bound) FILTER (tested = 'delayedminutes' AND NOT above), 'inf') AS delay_up_to,
    coalesce(max(bound) FILTER (tested = 'sensorvalue' AND above), '-inf') AS sensor_above,
    coalesce(min(bound) FILTER (tested = 'sensorvalue' AND NOT above), 'inf') AS sensor_up_to
FROM (SELECT model_id, node_no, step_no, unnest(tests, recursive := true) FROM ways)
JOIN (SELECT *, max(model_id) OVER () AS current_id FROM model_nodes) USING (model_id, node_no)
GROUP BY ALL
