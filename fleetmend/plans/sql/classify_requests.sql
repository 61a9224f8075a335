-- The answer to every request.
-- uses: request_features, requests_at_nodes
SELECT
    request_id, aircraftid, timeid, status, prediction,
    CASE prediction WHEN 0 THEN 'no_maintenance' WHEN 1 THEN 'unscheduled_maintenance' END AS answer
FROM request_features
LEFT JOIN (SELECT request_id, prediction FROM requests_at_nodes WHERE is_leaf) USING (request_id)
