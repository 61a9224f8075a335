-- The typed lines of the sensor folder.
-- uses: file_readings
SELECT file_name, aircraftid, timeid, reading FROM file_readings
