-- Each usable line with every node of every model that it reaches.
-- uses: load_history_matrix, node_ranges
SELECT line_id, maintenance, model_id, is_current, node_no, is_leaf, probability, prediction
FROM load_history_matrix
JOIN node_ranges
    ON flighthours > hours_above AND flighthours <= hours_up_to
    AND flightcycles > cycles_above AND flightcycles <= cycles_up_to
    AND delayedminutes > delay_above AND delayedminutes <= delay_up_to
    AND sensorvalue > sensor_above AND sensorvalue <= sensor_up_to
