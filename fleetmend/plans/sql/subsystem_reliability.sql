-- Each subsystem's unscheduled interruptions per 1,000 flight hours, by month.
-- uses: upsert_utilization
WITH events AS (
    SELECT DISTINCT
        aircraftregistration, subsystem, starttime,
        date_trunc('month', starttime)::DATE AS month_start
    FROM operation_interruptions
    WHERE kind IN ('Delay', 'AircraftOnGround', 'Safety')
        AND aircraftregistration IS NOT NULL AND subsystem IS NOT NULL AND starttime IS NOT NULL
), months AS (
    SELECT date_trunc('month', timeid)::DATE AS month_start, sum(flighthours) AS fleet_hours
    FROM upsert_utilization
    GROUP BY ALL
    HAVING fleet_hours > 0
), counted AS (
    SELECT
        subsystem, month_start, fleet_hours,
        count(starttime) AS interruptions, count(DISTINCT aircraftregistration) AS aircraft
    FROM (SELECT *, unnest((SELECT list(DISTINCT subsystem) FROM events)) AS subsystem FROM months)
    LEFT JOIN events USING (subsystem, month_start)
    GROUP BY ALL
)
SELECT
    *,
    1000 * interruptions / fleet_hours AS rate,
    (
        SELECT 1000 * sum(interruptions) / sum(fleet_hours) FROM counted e
        WHERE e.subsystem = c.subsystem
            AND datediff('month', e.month_start, c.month_start) BETWEEN 1 AND 3
    ) AS earlier_rate
FROM counted c
