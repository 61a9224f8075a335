-- Every training line with its day and number, null where there is none.
SELECT
    file_id, line_no, aircraftid, landed_at,
    CASE WHEN regexp_matches(trim(date_text, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}($|[ T])')
              AND NOT starts_with(trim(date_text, ' '), '0000')
         THEN try_cast(left(trim(date_text, ' '), 10) AS DATE) END AS timeid,
    CASE WHEN regexp_full_match(value_text, ' *[+-]?(\d+[.]?\d*|[.]\d+)([eE][+-]?\d+)? *')
              AND isfinite(try_cast(value_text AS DOUBLE))
         THEN try_cast(value_text AS DOUBLE) END AS reading
FROM sensor_readings
