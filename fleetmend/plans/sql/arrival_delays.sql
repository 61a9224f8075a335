-- Each source's rows by the days between what they tell of and their arrival.
-- uses: typed_readings, file_readings, extract_unscheduled_interruptions
SELECT
    source,
    CASE WHEN timeid BETWEEN '2000-01-01' AND arrived_at::DATE + 1
         THEN (arrived_at::DATE - timeid)::INTEGER END AS delay_days,
    count(*) AS row_count,
    CASE WHEN delay_days IS NOT NULL THEN
        sum(count(*)) OVER (PARTITION BY source ORDER BY delay_days NULLS LAST)
        / sum(count(*)) OVER (PARTITION BY source, delay_days IS NULL)
    END AS arrived_share
FROM (
    SELECT 'sensor_readings' AS source, timeid, landed_at AS arrived_at FROM typed_readings
    UNION ALL
    SELECT 'sensor_files', timeid, landed_at FROM file_readings
    UNION ALL
    SELECT 'aircraft_utilization', timeid, loaded_at FROM aircraft_utilization
    UNION ALL
    SELECT 'operation_interruptions', start_day, logged_at
    FROM extract_unscheduled_interruptions
    JOIN operation_interruptions USING (interruption_id)
)
WHERE timeid IS NOT NULL
GROUP BY source, delay_days
