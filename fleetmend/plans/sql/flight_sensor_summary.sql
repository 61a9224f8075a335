-- Each flight's readings next to the mean of its first day.
-- uses: typed_readings, daily_sensor_mean
SELECT f.*, d.sensorvalue AS day_mean
FROM (
    SELECT
        file_id, aircraftid, min(timeid) AS first_day, max(timeid) AS last_day,
        count(*) AS readings,
        avg(reading) AS mean_value, min(reading) AS min_value, max(reading) AS max_value
    FROM typed_readings
    WHERE timeid IS NOT NULL AND reading IS NOT NULL
    GROUP BY ALL
) f
JOIN daily_sensor_mean d ON d.aircraftid = f.aircraftid AND d.timeid = f.first_day
