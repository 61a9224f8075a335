"""Data sources and sinks."""

from fleetmend.sources.readers import (
    CatalogTable,
    CsvTable,
    JdbcTable,
    MissingInputError,
    ParquetTable,
    SensorFolder,
    Source,
    tables_in,
)

__all__ = [
    "CatalogTable",
    "CsvTable",
    "JdbcTable",
    "MissingInputError",
    "ParquetTable",
    "SensorFolder",
    "Source",
    "tables_in",
]
