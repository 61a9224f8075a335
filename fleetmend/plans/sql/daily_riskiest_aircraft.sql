-- Each day's ten highest scores.
-- uses: score_fleet_days
SELECT
    timeid,
    (row_number() OVER (PARTITION BY timeid ORDER BY probability DESC, aircraftid))::INTEGER
        AS place,
    aircraftid, probability, prediction,
    (sum(prediction) OVER (PARTITION BY timeid))::BIGINT AS fleet_alerts
FROM score_fleet_days
QUALIFY place <= 10
