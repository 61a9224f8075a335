-- One row per usable line and feature.
-- uses: load_history_matrix
SELECT line_id, maintenance, feature, value
FROM load_history_matrix
UNPIVOT (value FOR feature IN (flighthours, flightcycles, delayedminutes, sensorvalue))
