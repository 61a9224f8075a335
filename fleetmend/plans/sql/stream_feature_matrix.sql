-- The newest KPIs and the sensor mean of each aircraft-day that has both.
-- uses: upsert_utilization, daily_sensor_mean
SELECT aircraftid, timeid, record_id, flighthours, flightcycles, delayedminutes, sensorvalue
FROM upsert_utilization
JOIN daily_sensor_mean USING (aircraftid, timeid)
