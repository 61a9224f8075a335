-- Per aircraft, the lines that are stored and those that are quarantined.
-- uses: typed_readings
SELECT
    aircraftid,
    count(timeid) FILTER (reading IS NOT NULL) AS stored_rows,
    count(*) FILTER (timeid IS NULL) AS no_day,
    count(timeid) FILTER (reading IS NULL) AS no_number,
    count(DISTINCT timeid) FILTER (reading IS NOT NULL) AS stored_days,
    min(timeid) FILTER (reading IS NOT NULL) AS first_day,
    max(timeid) FILTER (reading IS NOT NULL) AS last_day
FROM typed_readings
GROUP BY ALL
