-- The lines of each file's latest delivery.
-- uses: typed_readings
SELECT DISTINCT file_id, line_no, aircraftid, timeid, reading
FROM typed_readings
QUALIFY landed_at = max(landed_at) OVER (PARTITION BY file_id)
