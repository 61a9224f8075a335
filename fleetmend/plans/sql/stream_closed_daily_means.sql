-- The means of the closed days, from the lines that landed in time.
-- uses: typed_readings
SELECT aircraftid, timeid, count(reading) AS readings, avg(reading) AS sensorvalue
FROM typed_readings
WHERE landed_at < timeid + 3 AND timeid + 3 <= (SELECT max(landed_at) FROM sensor_readings)
GROUP BY ALL
