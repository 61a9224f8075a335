-- The labelled matrix next to the labels of the earlier one.
-- uses: labelled_matrix, matrix_before_cutoff
SELECT m.*, p.maintenance AS previous_maintenance
FROM labelled_matrix m
LEFT JOIN matrix_before_cutoff p
    ON p.aircraftid = m.aircraftid AND p.timeid = m.timeid
    AND p.flighthours IS NOT DISTINCT FROM m.flighthours
    AND p.flightcycles IS NOT DISTINCT FROM m.flightcycles
    AND p.delayedminutes IS NOT DISTINCT FROM m.delayedminutes
