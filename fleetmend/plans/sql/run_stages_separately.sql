-- The rows that go into and come out of each stage.
-- uses: labelled_matrix, request_features
SELECT 'matrix' AS stage, (SELECT count(*) FROM sensor_readings) AS rows_in, count(*) AS rows_out
FROM labelled_matrix
UNION ALL
SELECT 'train', count(*), count(flighthours + flightcycles + delayedminutes + sensorvalue)
FROM labelled_matrix
UNION ALL
SELECT 'score', count(*), count(*) FILTER (status = 'ok')
FROM request_features
