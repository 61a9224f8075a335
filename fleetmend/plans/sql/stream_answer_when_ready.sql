-- Every request's answer at the first moment at which all its features were there.
-- uses: typed_requests, file_readings, extract_utilization, node_ranges, request_features
WITH moments AS (
    SELECT DISTINCT
        request_id, requested_at, aircraftid, timeid, greatest(landed_at, requested_at) AS moment
    FROM typed_requests
    JOIN (
        SELECT aircraftid, timeid, landed_at FROM file_readings
        UNION
        SELECT aircraftid, timeid, loaded_at FROM aircraft_utilization
    ) USING (aircraftid, timeid)
), states AS (
    SELECT
        request_id, requested_at, moment,
        (
            SELECT avg(reading) FROM file_readings f
            WHERE f.aircraftid = m.aircraftid AND f.timeid = m.timeid AND landed_at <= moment
        ) AS sensorvalue,
        (
            SELECT max(record_id) FROM aircraft_utilization k
            WHERE k.aircraftid = m.aircraftid AND k.timeid = m.timeid AND loaded_at <= moment
        ) AS record_id
    FROM moments m
), answers AS (
    SELECT *, (epoch_us(moment) - epoch_us(requested_at)) // 1000000 AS waited_seconds
    FROM states
    JOIN extract_utilization USING (record_id)
    JOIN (FROM node_ranges WHERE is_current AND is_leaf)
        ON flighthours > hours_above AND flighthours <= hours_up_to
        AND flightcycles > cycles_above AND flightcycles <= cycles_up_to
        AND delayedminutes > delay_above AND delayedminutes <= delay_up_to
        AND sensorvalue > sensor_above AND sensorvalue <= sensor_up_to
    QUALIFY moment = min(moment) OVER (PARTITION BY request_id)
)
SELECT
    request_id, if(moment IS NULL, status, 'ok') AS status,
    waited_seconds, record_id, answers.sensorvalue, prediction
FROM request_features
LEFT JOIN answers USING (request_id)
