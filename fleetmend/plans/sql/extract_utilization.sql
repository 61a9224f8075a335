-- Every KPI row, with its numbers as doubles.
SELECT
    record_id, aircraftid, timeid,
    flighthours::DOUBLE AS flighthours,
    flightcycles::DOUBLE AS flightcycles,
    delayedminutes::DOUBLE AS delayedminutes
FROM aircraft_utilization
