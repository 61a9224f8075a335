-- The KPI rows of the aircraft-days that requests ask for.
-- uses: extract_utilization, typed_requests
SELECT
    k.*, requests,
    record_id = max(record_id) OVER (PARTITION BY aircraftid, timeid) AS newest
FROM extract_utilization k
JOIN (SELECT aircraftid, timeid, count(*) AS requests FROM typed_requests GROUP BY ALL)
    USING (aircraftid, timeid)
