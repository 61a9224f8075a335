-- The state of every sensor file.
-- uses: file_headers, file_readings
SELECT
    file_name, aircraftid, header_line,
    CASE
        WHEN header_line IS NULL THEN 'empty'
        WHEN NOT readable THEN 'bad_header'
        WHEN len(data_lines) = 0 THEN 'header_only'
        ELSE 'ok'
    END AS status,
    len(data_lines) AS data_lines,
    bad_dates, bad_values
FROM file_headers
LEFT JOIN (
    SELECT file_name, count(*) - count(timeid) AS bad_dates, count(*) - count(reading) AS bad_values
    FROM file_readings
    GROUP BY ALL
) USING (file_name)
