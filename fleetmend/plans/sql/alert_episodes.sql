-- Runs of alerts on consecutive days.
-- uses: score_fleet_days, extract_unscheduled_interruptions
SELECT
    *,
    EXISTS (
        FROM extract_unscheduled_interruptions i
        WHERE i.aircraftid = e.aircraftid AND start_day BETWEEN first_day AND last_day + 7
    ) AS confirmed
FROM (
    SELECT
        aircraftid, min(timeid) AS first_day, max(timeid) AS last_day,
        count(*)::INTEGER AS alert_days, max(probability) AS peak_probability
    FROM (
        SELECT *, timeid - (row_number() OVER (PARTITION BY aircraftid ORDER BY timeid))::INT AS run
        FROM score_fleet_days
        WHERE prediction = 1
    )
    GROUP BY aircraftid, run
) e
