-- Every data line of the readable sensor files with its day and number.
-- uses: file_headers
SELECT
    file_name, landed_at, aircraftid,
    CASE WHEN regexp_matches(trim(date_text, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}($|[ T])')
              AND NOT starts_with(trim(date_text, ' '), '0000')
         THEN try_cast(left(trim(date_text, ' '), 10) AS DATE) END AS timeid,
    CASE WHEN regexp_full_match(value_text, ' *[+-]?(\d+[.]?\d*|[.]\d+)([eE][+-]?\d+)? *')
              AND isfinite(try_cast(value_text AS DOUBLE))
         THEN try_cast(value_text AS DOUBLE) END AS reading
FROM (
    SELECT
        *,
        regexp_replace(split(line, ';')[list_position(names, 'date')], '^"(.*)"$', '\1')
            AS date_text,
        regexp_replace(split(line, ';')[list_position(names, 'value')], '^"(.*)"$', '\1')
            AS value_text
    FROM (
        SELECT file_name, landed_at, aircraftid, names, unnest(data_lines) AS line
        FROM file_headers
        WHERE readable
    )
)
