"""Column names shared by all jobs."""

AIRCRAFT_DAY = ["aircraftid", "timeid"]
KPIS = ["flighthours", "flightcycles", "delayedminutes"]
FEATURES = [*KPIS, "sensorvalue"]
LABEL = "maintenance"

MATRIX_COLUMNS = [*AIRCRAFT_DAY, *FEATURES, LABEL]
EXPORT_COLUMNS = [LABEL, *FEATURES]

LINE_COLUMNS = ["aircraftid", "date_text", "value_text"]
LOG_COLUMNS = ["aircraftregistration", "starttime", "kind", "subsystem"]
REQUEST_COLUMNS = ["request_id", "aircraftid", "day_text"]
