-- Each aircraft-day with its next interruption.
-- uses: daily_sensor_mean, extract_unscheduled_interruptions
SELECT
    d.aircraftid, timeid, sensorvalue,
    min(start_day) AS next_day,
    (min(start_day) - timeid)::INTEGER AS days_ahead
FROM daily_sensor_mean d
LEFT JOIN extract_unscheduled_interruptions i ON i.aircraftid = d.aircraftid AND start_day >= timeid
GROUP BY d.aircraftid, timeid, sensorvalue
