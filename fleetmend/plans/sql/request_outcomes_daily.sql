-- The outcomes of the requests per day of asking.
-- uses: classify_requests
SELECT
    requested_at::DATE AS asked_on,
    count(*) AS requests,
    count(*) FILTER (status = 'bad_request') AS bad_request,
    count(*) FILTER (status = 'no_sensor') AS no_sensor,
    count(*) FILTER (status = 'no_kpi') AS no_kpi,
    count(*) FILTER (status = 'incomplete') AS incomplete,
    count(*) FILTER (status = 'ok') AS answered,
    count(*) FILTER (prediction = 1) AS alerts,
    count(DISTINCT c.aircraftid) FILTER (prediction = 1) AS alerted_aircraft
FROM classify_requests c
JOIN prediction_requests USING (request_id)
GROUP BY ALL
