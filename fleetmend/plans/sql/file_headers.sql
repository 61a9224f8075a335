-- Every sensor file with its header, the names in it, and its data lines.
SELECT
    file_name, landed_at,
    right(left(file_name, greatest(length(file_name) - 4, 0)), 6) AS aircraftid,
    lines[1] AS header_line,
    lines[2:] AS data_lines,
    names,
    len([n FOR n IN names IF n = 'date']) = 1 AND len([n FOR n IN names IF n = 'value']) = 1
        AS readable
FROM (
    SELECT *, [lower(regexp_replace(f, '^"(.*)"$', '\1')) FOR f IN split(lines[1], ';')] AS names
    FROM (
        SELECT
            *,
            [l FOR l IN regexp_split_to_array(file_text, '\r?\n') IF trim(l, ' ') <> ''] AS lines
        FROM sensor_files
    )
)
