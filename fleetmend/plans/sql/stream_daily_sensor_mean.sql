-- The stream ends with the same means as the scheduled job.
-- uses: daily_sensor_mean
SELECT * FROM daily_sensor_mean
