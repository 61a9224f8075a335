-- The positive rows of the matrix for each of six horizons.
-- uses: labelled_matrix, days_to_next_interruption
SELECT
    horizon_days,
    (SELECT count(*) FROM labelled_matrix) AS matrix_rows,
    count(aircraftid) AS positives,
    count(DISTINCT aircraftid) AS positive_aircraft,
    count(aircraftid) / (SELECT nullif(count(*), 0) FROM labelled_matrix) AS positive_share
FROM (VALUES (0), (1), (3), (7), (14), (30)) horizons (horizon_days)
LEFT JOIN (labelled_matrix JOIN days_to_next_interruption USING (aircraftid, timeid))
    ON days_ahead <= horizon_days
GROUP BY horizon_days
