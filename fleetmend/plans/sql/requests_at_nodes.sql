-- Each answerable request with every node of the current model that it reaches.
-- uses: request_features, node_ranges
SELECT r.*, step_no, node_no, feature, threshold, is_leaf, probability, prediction
FROM request_features r
JOIN node_ranges
    ON flighthours > hours_above AND flighthours <= hours_up_to
    AND flightcycles > cycles_above AND flightcycles <= cycles_up_to
    AND delayedminutes > delay_above AND delayedminutes <= delay_up_to
    AND sensorvalue > sensor_above AND sensorvalue <= sensor_up_to
WHERE is_current
