-- The labelled matrix from the rows that arrived before 2024-03-01.
-- uses: typed_readings, extract_utilization, extract_unscheduled_interruptions
SELECT
    aircraftid, timeid, flighthours, flightcycles, delayedminutes, sensorvalue,
    max(CASE WHEN start_day BETWEEN timeid AND timeid + 7 THEN 1 ELSE 0 END) AS maintenance
FROM (
    SELECT aircraftid, timeid, avg(reading) AS sensorvalue
    FROM typed_readings
    WHERE landed_at < '2024-03-01'
    GROUP BY ALL
)
JOIN extract_utilization USING (aircraftid, timeid)
JOIN extract_unscheduled_interruptions USING (aircraftid)
WHERE record_id IN (SELECT record_id FROM aircraft_utilization WHERE loaded_at < '2024-03-01')
    AND interruption_id IN (
        SELECT interruption_id FROM operation_interruptions WHERE logged_at < '2024-03-01'
    )
GROUP BY ALL
