"""Input table schemas, limited to the columns that jobs use, and their arrival time columns."""

SCHEMAS = {
    "sensor_readings": {
        "file_id": "bigint",
        "line_no": "int",
        "aircraftid": "string",
        "date_text": "string",
        "value_text": "string",
        "landed_at": "timestamp_ntz",
    },
    "sensor_files": {
        "file_name": "string",
        "landed_at": "timestamp_ntz",
        "file_text": "string",
    },
    "aircraft_utilization": {
        "record_id": "bigint",
        "aircraftid": "string",
        "timeid": "date",
        "flighthours": "decimal(6,2)",
        "flightcycles": "int",
        "delayedminutes": "int",
        "loaded_at": "timestamp_ntz",
    },
    "operation_interruptions": {
        "interruption_id": "bigint",
        "aircraftregistration": "string",
        "starttime": "timestamp_ntz",
        "kind": "string",
        "subsystem": "string",
        "logged_at": "timestamp_ntz",
    },
    "prediction_requests": {
        "request_id": "bigint",
        "aircraftid": "string",
        "day_text": "string",
        "requested_at": "timestamp_ntz",
    },
    "history_matrix": {
        "line_id": "bigint",
        "maintenance": "string",
        "flighthours": "string",
        "flightcycles": "string",
        "delayedminutes": "string",
        "sensorvalue": "string",
    },
    "model_nodes": {
        "model_id": "bigint",
        "node_no": "int",
        "feature": "string",
        "threshold": "double",
        "negatives": "bigint",
        "positives": "bigint",
    },
}

ID_COLUMNS = ("file_id", "record_id", "interruption_id", "request_id", "line_id")

ARRIVAL_COLUMNS = {
    "sensor_readings": "landed_at",
    "sensor_files": "landed_at",
    "aircraft_utilization": "loaded_at",
    "operation_interruptions": "logged_at",
    "prediction_requests": "requested_at",
}


def declared_schema(table: str, *columns: str) -> str:
    """Return the DDL schema for the given columns of an input table (all columns by default)."""
    column_types = SCHEMAS[table]
    return ", ".join(
        f"{column} {column_types[column]}" for column in columns or column_types
    )
