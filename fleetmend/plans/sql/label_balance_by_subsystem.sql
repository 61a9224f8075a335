-- A summary of the matrix that each subsystem would give.
-- uses: feature_matrix
SELECT
    subsystem,
    count(DISTINCT aircraftid) AS aircraft,
    count(*) AS matrix_rows,
    count(*) FILTER (maintenance = 1) AS positives,
    avg(sensorvalue) FILTER (maintenance = 1) AS positive_sensor_mean,
    avg(sensorvalue) FILTER (maintenance = 0) AS negative_sensor_mean
FROM (
    SELECT
        subsystem, aircraftid, timeid, flighthours, flightcycles, delayedminutes, sensorvalue,
        max(CASE WHEN starttime::DATE BETWEEN timeid AND timeid + 7 THEN 1 ELSE 0 END)
            AS maintenance
    FROM feature_matrix
    JOIN operation_interruptions ON aircraftregistration = aircraftid
    WHERE kind IN ('Delay', 'AircraftOnGround', 'Safety') AND subsystem IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
