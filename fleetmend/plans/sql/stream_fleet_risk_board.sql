-- Each aircraft's latest score.
-- uses: score_fleet_days
SELECT aircraftid, timeid, sensorvalue, probability, prediction
FROM score_fleet_days
QUALIFY timeid = max(timeid) OVER (PARTITION BY aircraftid)
