-- Statistics of each feature of the labelled matrix per label.
-- uses: labelled_matrix
SELECT
    feature, maintenance,
    count(value) AS present_rows, count(*) - count(value) AS missing_rows,
    avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
    stddev_samp(value) AS std_value
FROM labelled_matrix
UNPIVOT INCLUDE NULLS
    (value FOR feature IN (flighthours, flightcycles, delayedminutes, sensorvalue))
GROUP BY ALL
