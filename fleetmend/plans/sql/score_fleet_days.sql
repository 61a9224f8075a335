-- The current model's score for each aircraft-day with all four features.
-- uses: upsert_utilization, daily_sensor_mean, node_ranges
SELECT
    aircraftid, timeid, flighthours, flightcycles, delayedminutes, sensorvalue,
    probability, prediction
FROM upsert_utilization
JOIN daily_sensor_mean USING (aircraftid, timeid)
JOIN node_ranges
    ON flighthours > hours_above AND flighthours <= hours_up_to
    AND flightcycles > cycles_above AND flightcycles <= cycles_up_to
    AND delayedminutes > delay_above AND delayedminutes <= delay_up_to
    AND sensorvalue > sensor_above AND sensorvalue <= sensor_up_to
WHERE is_current AND is_leaf
