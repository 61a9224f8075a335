-- The usable lines of the exported matrix, typed.
SELECT
    line_id,
    try_cast(maintenance AS INTEGER) AS maintenance,
    try_cast(COLUMNS('flight|delayed|sensor') AS DOUBLE)
FROM history_matrix
WHERE maintenance IN ('0', '1')
    AND regexp_full_match(
        COLUMNS('flight|delayed|sensor'), ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'
    )
    AND isfinite(try_cast(COLUMNS('flight|delayed|sensor') AS DOUBLE))
