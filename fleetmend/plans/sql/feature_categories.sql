-- Each feature's number of values, and its categories if they are few.
-- uses: history_values
SELECT
    feature, feature_no,
    count(value) AS distinct_values,
    count(value) <= 4 AS categorical,
    CASE WHEN count(value) <= 4
         THEN coalesce(list(value ORDER BY value <> 0, value) FILTER (value IS NOT NULL), [])
    END AS categories
FROM (VALUES ('flighthours', 0), ('flightcycles', 1), ('delayedminutes', 2), ('sensorvalue', 3))
    features (feature, feature_no)
LEFT JOIN (SELECT DISTINCT feature, value FROM history_values) USING (feature)
GROUP BY feature, feature_no
