-- The mean reading per aircraft and day.
-- uses: typed_readings
SELECT aircraftid, timeid, count(reading) AS readings, avg(reading) AS sensorvalue
FROM typed_readings
WHERE timeid IS NOT NULL
GROUP BY ALL
