-- The whole fleet's labels, with the day on which each positive one was logged.
-- uses: labelled_matrix_whole_fleet
SELECT
    * EXCLUDE (ever_interrupted),
    (
        SELECT min(logged_at)::DATE
        FROM operation_interruptions
        WHERE kind IN ('Delay', 'AircraftOnGround', 'Safety') AND subsystem = '3453'
            AND aircraftregistration = aircraftid AND starttime::DATE BETWEEN timeid AND timeid + 7
    ) AS known_on
FROM labelled_matrix_whole_fleet
