-- Every request with the day it asks for, null if that is not a real date.
SELECT
    request_id, requested_at, aircraftid,
    CASE WHEN regexp_full_match(day_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              AND NOT starts_with(day_text, '0000')
         THEN try_cast(day_text AS DATE) END AS timeid
FROM prediction_requests
