-- Earlier and current values per decile of the earlier ones.
-- uses: history_values, feature_matrix
WITH cut_points AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM history_values GROUP BY ALL)
), all_values AS (
    SELECT feature, value, true AS earlier FROM history_values
    UNION ALL
    SELECT feature, value, false
    FROM feature_matrix
    UNPIVOT (value FOR feature IN (flighthours, flightcycles, delayedminutes, sensorvalue))
)
SELECT
    *,
    history_rows / nullif(sum(history_rows) OVER (PARTITION BY feature), 0) AS history_share,
    current_rows / nullif(sum(current_rows) OVER (PARTITION BY feature), 0) AS current_share
FROM (
    SELECT
        feature,
        coalesce(len([cut FOR cut IN cuts IF cut < value]), 0)::INTEGER AS bin_no,
        count(*) FILTER (earlier) AS history_rows,
        count(*) FILTER (NOT earlier) AS current_rows
    FROM all_values
    LEFT JOIN cut_points USING (feature)
    GROUP BY ALL
)
