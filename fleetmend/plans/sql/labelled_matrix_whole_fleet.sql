-- The labelled days of all aircraft.
-- uses: feature_matrix, extract_unscheduled_interruptions
SELECT
    m.*,
    EXISTS (
        FROM extract_unscheduled_interruptions i
        WHERE i.aircraftid = m.aircraftid AND start_day BETWEEN m.timeid AND m.timeid + 7
    )::INTEGER AS maintenance,
    EXISTS (FROM extract_unscheduled_interruptions i WHERE i.aircraftid = m.aircraftid)
        AS ever_interrupted
FROM (SELECT DISTINCT * EXCLUDE (record_id) FROM feature_matrix) m
