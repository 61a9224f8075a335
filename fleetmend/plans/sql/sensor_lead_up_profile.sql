-- The daily mean by distance from an interruption.
-- uses: daily_sensor_mean, extract_unscheduled_interruptions
SELECT
    (timeid - start_day)::INTEGER AS day_offset,
    count(*) AS pairs,
    count(DISTINCT aircraftid) AS aircraft,
    avg(sensorvalue) AS mean_value, min(sensorvalue) AS min_value, max(sensorvalue) AS max_value
FROM (SELECT DISTINCT aircraftid, start_day FROM extract_unscheduled_interruptions)
JOIN daily_sensor_mean USING (aircraftid)
WHERE sensorvalue IS NOT NULL AND timeid - start_day BETWEEN -14 AND 7
GROUP BY ALL
