-- The newest KPI row of each aircraft-day.
-- uses: extract_utilization
SELECT
    aircraftid, timeid, record_id, flighthours, flightcycles, delayedminutes,
    count(*) OVER (PARTITION BY aircraftid, timeid) AS source_rows
FROM extract_utilization
WHERE aircraftid IS NOT NULL AND timeid IS NOT NULL
QUALIFY record_id = max(record_id) OVER (PARTITION BY aircraftid, timeid)
