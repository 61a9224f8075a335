-- Each day with sensor lines, and what the aircraft's own past says about it.
-- uses: daily_sensor_mean, upsert_utilization, extract_unscheduled_interruptions
SELECT
    aircraftid, timeid, sensorvalue,
    (
        SELECT avg(sensorvalue) FROM daily_sensor_mean p
        WHERE p.aircraftid = d.aircraftid AND d.timeid - p.timeid BETWEEN 0 AND 6
    ) AS week_mean,
    (
        SELECT avg(sensorvalue) FROM daily_sensor_mean p
        WHERE p.aircraftid = d.aircraftid AND d.timeid - p.timeid BETWEEN 7 AND 34
    ) AS baseline_mean,
    (timeid - last_start)::INTEGER AS days_since,
    CASE WHEN last_start IS NOT NULL THEN coalesce((
        SELECT sum(flighthours) FROM upsert_utilization k
        WHERE k.aircraftid = d.aircraftid AND k.timeid > last_start AND k.timeid <= d.timeid
    ), 0) END AS hours_since,
    (EXISTS (
        FROM extract_unscheduled_interruptions i
        WHERE i.aircraftid = d.aircraftid AND start_day - d.timeid BETWEEN 0 AND 7
    ))::INTEGER AS maintenance
FROM (
    SELECT *, (
        SELECT max(start_day) FROM extract_unscheduled_interruptions i
        WHERE i.aircraftid = m.aircraftid AND start_day < timeid
    ) AS last_start
    FROM daily_sensor_mean m
) d
