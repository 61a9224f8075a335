-- Each complete row of the whole fleet's matrix with its leaf in every model.
-- uses: labelled_matrix_whole_fleet, node_ranges
SELECT m.*, model_id, is_current, node_no AS leaf_no, probability, prediction
FROM labelled_matrix_whole_fleet m
JOIN node_ranges
    ON flighthours > hours_above AND flighthours <= hours_up_to
    AND flightcycles > cycles_above AND flightcycles <= cycles_up_to
    AND delayedminutes > delay_above AND delayedminutes <= delay_up_to
    AND sensorvalue > sensor_above AND sensorvalue <= sensor_up_to
WHERE is_leaf
