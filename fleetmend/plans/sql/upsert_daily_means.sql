-- The daily means, with the months in which their lines landed.
-- uses: typed_readings
SELECT
    aircraftid, timeid, count(reading) AS readings, avg(reading) AS sensorvalue,
    count(DISTINCT date_trunc('month', landed_at))::INTEGER AS batches,
    max(date_trunc('month', landed_at))::DATE AS last_batch
FROM typed_readings
WHERE timeid IS NOT NULL
GROUP BY ALL
