-- The labelled days of the aircraft that have had an interruption.
-- uses: labelled_matrix_whole_fleet
SELECT * EXCLUDE (ever_interrupted) FROM labelled_matrix_whole_fleet WHERE ever_interrupted
