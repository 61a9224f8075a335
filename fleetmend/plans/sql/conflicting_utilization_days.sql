-- The aircraft-days with several versions of their KPIs.
SELECT
    aircraftid, timeid,
    count(*) AS source_rows,
    count(DISTINCT (flighthours, flightcycles, delayedminutes)) AS versions,
    max(record_id) AS newest_record_id,
    (max(flighthours) - min(flighthours))::DOUBLE AS hours_spread,
    max(flightcycles)::BIGINT - min(flightcycles) AS cycles_spread,
    max(delayedminutes)::BIGINT - min(delayedminutes) AS delay_spread
FROM aircraft_utilization
WHERE aircraftid IS NOT NULL AND timeid IS NOT NULL
GROUP BY aircraftid, timeid
HAVING versions > 1
