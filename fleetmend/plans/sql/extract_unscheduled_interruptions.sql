-- The unscheduled interruptions of the watched subsystem.
SELECT interruption_id, aircraftregistration AS aircraftid, kind, starttime::DATE AS start_day
FROM operation_interruptions
WHERE kind IN ('Delay', 'AircraftOnGround', 'Safety') AND subsystem = '3453'
