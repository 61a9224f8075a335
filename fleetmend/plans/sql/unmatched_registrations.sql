-- The registrations of other sources that have no sensor data.
-- uses: file_headers
WITH known AS (SELECT aircraftid FROM sensor_readings UNION SELECT aircraftid FROM file_headers)
SELECT
    source, aircraftid,
    count(*) AS row_count,
    (FROM known WHERE known.aircraftid = upper(trim(named.aircraftid, ' '))) AS meant
FROM (
    SELECT 'aircraft_utilization' AS source, aircraftid FROM aircraft_utilization
    UNION ALL
    SELECT 'operation_interruptions', aircraftregistration FROM operation_interruptions
    UNION ALL
    SELECT 'prediction_requests', aircraftid FROM prediction_requests
) named
WHERE aircraftid IS NOT NULL AND aircraftid NOT IN (FROM known)
GROUP BY source, aircraftid
