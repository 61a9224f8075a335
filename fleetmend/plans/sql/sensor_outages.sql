-- Flying days without a sensor value, grouped by the last day that had one.
-- uses: upsert_utilization, daily_mean_both_folders
SELECT
    aircraftid, min(timeid) AS first_day, max(timeid) AS last_day,
    count(*) AS silent_days, sum(flightcycles)::BIGINT AS silent_flights
FROM (
    SELECT
        *,
        (
            SELECT max(timeid)
            FROM daily_mean_both_folders d
            WHERE d.aircraftid = k.aircraftid AND d.timeid <= k.timeid AND sensorvalue IS NOT NULL
        ) AS last_measured
    FROM upsert_utilization k
    WHERE flightcycles > 0 AND aircraftid = upper(trim(aircraftid, ' ')) AND aircraftid <> ''
)
WHERE last_measured IS DISTINCT FROM timeid
GROUP BY aircraftid, last_measured
