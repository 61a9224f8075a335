-- The daily mean over training lines and run-time files together.
-- uses: typed_readings, file_readings
SELECT
    aircraftid, timeid,
    count(reading) FILTER (training) AS training_readings,
    count(reading) FILTER (NOT training) AS runtime_readings,
    avg(reading) AS sensorvalue
FROM (
    SELECT aircraftid, timeid, reading, true AS training FROM typed_readings
    UNION ALL
    SELECT aircraftid, timeid, reading, false FROM file_readings
)
WHERE timeid IS NOT NULL
GROUP BY ALL
