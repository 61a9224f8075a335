-- The exported matrix that the sensor folder gives.
-- uses: file_readings, extract_utilization, extract_unscheduled_interruptions
SELECT
    max(CASE WHEN start_day BETWEEN timeid AND timeid + 7 THEN 1 ELSE 0 END) AS maintenance,
    flighthours, flightcycles, delayedminutes, sensorvalue
FROM (SELECT aircraftid, timeid, avg(reading) AS sensorvalue FROM file_readings GROUP BY ALL)
JOIN extract_utilization USING (aircraftid, timeid)
JOIN extract_unscheduled_interruptions USING (aircraftid)
GROUP BY aircraftid, timeid, flighthours, flightcycles, delayedminutes, sensorvalue
