-- Every request's answer from the data of its time and from all data.
-- uses: typed_requests, file_readings, extract_utilization, node_ranges, classify_requests
WITH sensor_then AS (
    SELECT request_id, count(*) AS line_count, avg(reading) AS sensorvalue
    FROM typed_requests
    JOIN file_readings USING (aircraftid, timeid)
    WHERE landed_at <= requested_at
    GROUP BY ALL
), record_then AS (
    SELECT request_id, max(record_id) AS record_id
    FROM typed_requests
    JOIN aircraft_utilization USING (aircraftid, timeid)
    WHERE loaded_at <= requested_at
    GROUP BY ALL
), features_then AS (
    SELECT
        request_id, flighthours, flightcycles, delayedminutes, sensorvalue,
        CASE
            WHEN timeid IS NULL THEN 'bad_request'
            WHEN coalesce(line_count, 0) = 0 THEN 'no_sensor'
            WHEN record_id IS NULL THEN 'no_kpi'
            WHEN flighthours + flightcycles + delayedminutes + sensorvalue IS NULL THEN 'incomplete'
            ELSE 'ok'
        END AS status
    FROM typed_requests
    LEFT JOIN sensor_then USING (request_id)
    LEFT JOIN record_then USING (request_id)
    LEFT JOIN (SELECT * EXCLUDE (aircraftid, timeid) FROM extract_utilization) USING (record_id)
)
SELECT
    request_id,
    t.status AS status_then, sensorvalue AS sensorvalue_then, leaf.prediction AS prediction_then,
    c.status AS status_now, c.prediction AS prediction_now
FROM features_then t
JOIN classify_requests c USING (request_id)
LEFT JOIN (FROM node_ranges WHERE is_current AND is_leaf) leaf
    ON flighthours > hours_above AND flighthours <= hours_up_to
    AND flightcycles > cycles_above AND flightcycles <= cycles_up_to
    AND delayedminutes > delay_above AND delayedminutes <= delay_up_to
    AND sensorvalue > sensor_above AND sensorvalue <= sensor_up_to
