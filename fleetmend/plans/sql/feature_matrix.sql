-- Every KPI row with the sensor mean of its aircraft and day.
-- uses: extract_utilization, daily_sensor_mean
SELECT k.*, sensorvalue
FROM extract_utilization k
JOIN daily_sensor_mean USING (aircraftid, timeid)
