-- The files that repeat an earlier file of their aircraft.
-- uses: file_headers
SELECT
    file_name, aircraftid,
    first(file_name) OVER (alike ORDER BY landed_at, file_name) AS copy_of,
    count(*) OVER alike AS copies,
    row_number() OVER (PARTITION BY aircraftid, file_text ORDER BY landed_at, file_name) > 1
        AS counts_twice
FROM sensor_files
JOIN file_headers USING (file_name, landed_at)
WINDOW alike AS (
    PARTITION BY file_text, upper(regexp_replace(file_name, '_\d+(\.\w{3})$', '\1')[-10:-5])
)
QUALIFY file_name <> copy_of
