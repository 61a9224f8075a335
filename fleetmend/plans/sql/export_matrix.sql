-- The labelled matrix without aircraft and day.
-- uses: labelled_matrix
SELECT maintenance, flighthours, flightcycles, delayedminutes, sensorvalue FROM labelled_matrix
