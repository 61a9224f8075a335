-- The scores of the week up to each interruption.
-- uses: score_fleet_days, extract_unscheduled_interruptions
SELECT
    e.aircraftid, start_day, entries,
    count(timeid)::INTEGER AS scored_days,
    (count(*) FILTER (prediction = 1))::INTEGER AS alert_days,
    (start_day - min(timeid) FILTER (prediction = 1))::INTEGER AS lead_days
FROM (
    SELECT aircraftid, start_day, count(*) AS entries
    FROM extract_unscheduled_interruptions
    WHERE aircraftid IS NOT NULL AND start_day IS NOT NULL
    GROUP BY ALL
) e
LEFT JOIN score_fleet_days s
    ON s.aircraftid = e.aircraftid AND timeid BETWEEN start_day - 7 AND start_day
GROUP BY e.aircraftid, start_day, entries
