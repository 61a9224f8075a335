-- What each source and the matrix hold per aircraft.
-- uses: daily_sensor_mean, extract_unscheduled_interruptions, feature_matrix, labelled_matrix
SELECT
    id AS aircraftid,
    (SELECT count(*) FROM daily_sensor_mean WHERE aircraftid = id) AS sensor_days,
    (SELECT count(DISTINCT timeid) FROM aircraft_utilization WHERE aircraftid = id) AS kpi_days,
    (SELECT count(DISTINCT timeid) FROM feature_matrix WHERE aircraftid = id) AS matched_days,
    (SELECT count(*) FROM extract_unscheduled_interruptions WHERE aircraftid = id) AS interruptions,
    (SELECT count(*) FROM labelled_matrix WHERE aircraftid = id) AS matrix_rows,
    (
        SELECT count(flighthours + flightcycles + delayedminutes + sensorvalue)
        FROM labelled_matrix
        WHERE aircraftid = id
    ) AS complete_rows,
    (SELECT count(*) FROM labelled_matrix WHERE aircraftid = id AND maintenance = 1) AS positives
FROM (
    SELECT aircraftid AS id FROM daily_sensor_mean
    UNION SELECT aircraftid FROM aircraft_utilization
    UNION SELECT aircraftid FROM extract_unscheduled_interruptions
)
WHERE id IS NOT NULL
