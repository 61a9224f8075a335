-- The stream ends with the same rows as the scheduled job.
-- uses: ingest_sensor_files
SELECT * FROM ingest_sensor_files
