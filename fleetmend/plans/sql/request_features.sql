-- Every request with its status and features.
-- uses: typed_requests, file_readings, upsert_utilization
SELECT
    request_id, aircraftid, timeid,
    CASE
        WHEN timeid IS NULL THEN 'bad_request'
        WHEN coalesce(line_count, 0) = 0 THEN 'no_sensor'
        WHEN record_id IS NULL THEN 'no_kpi'
        WHEN flighthours + flightcycles + delayedminutes + sensorvalue IS NULL THEN 'incomplete'
        ELSE 'ok'
    END AS status,
    flighthours, flightcycles, delayedminutes, sensorvalue
FROM typed_requests
LEFT JOIN (
    SELECT aircraftid, timeid, count(*) AS line_count, avg(reading) AS sensorvalue
    FROM file_readings
    GROUP BY ALL
) USING (aircraftid, timeid)
LEFT JOIN upsert_utilization USING (aircraftid, timeid)
