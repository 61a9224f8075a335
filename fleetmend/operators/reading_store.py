"""Storage for typed readings, optimized for lookups by aircraft and day.

Data is partitioned by ``week`` and each file is sorted by aircraft and day, so a lookup opens one
partition and reads only a few pages of each file.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmend.columns import AIRCRAFT_DAY
from fleetmend.functions.dates import (
    MIN_PARTITION_DATE,
    MAX_PARTITION_DATE,
    partition_date_column,
    truncate_to_week,
)
from fleetmend.operators.readings import TYPED_LINE_SCHEMA, typed_readings
from fleetmend.sources.folders import Folder
from fleetmend.sources.writers import read_folders, write_with_quarantine

_RAW_COLUMNS = ("date_text", "value_text")


def store_readings(lines: DataFrame, path: str) -> DataFrame:
    """Parse and write all lines, quarantining invalid ones with a ``reason`` and their raw text."""
    reason = F.when(F.isnull("timeid"), "no_day").when(F.isnull("reading"), "no_number")
    raw_columns = {
        name: F.when(reason.isNotNull(), F.col(name)) for name in _RAW_COLUMNS
    }
    week = F.when(reason.isNull(), truncate_to_week(partition_date_column("timeid")))
    parsed = typed_readings(lines).withColumns(
        {"reason": reason, "week": week, **raw_columns}
    )
    # Unlike repartition, the rebalance hint splits a week that is too large for one task.
    rebalanced = parsed.hint("rebalance", "week")
    return write_with_quarantine(
        rebalanced, path, partition_by=["week"], sort_by=AIRCRAFT_DAY
    )


def load_readings(
    spark: SparkSession, path: str, aircraft_id: str, day: date
) -> DataFrame:
    """Load the stored readings for one aircraft and day."""
    partition_date = min(max(day, MIN_PARTITION_DATE), MAX_PARTITION_DATE)
    partition_dir = f"section=accepted/week={partition_date - timedelta(days=partition_date.weekday())}"
    folders = (
        [f"{path}/{partition_dir}"] if Folder(spark, path).has(partition_dir) else []
    )
    readings = read_folders(spark, folders, TYPED_LINE_SCHEMA)
    return readings.filter(F.col("aircraftid") == aircraft_id).filter(
        f"timeid = date'{day}'"
    )


def summarize_stored_lines(stored_lines: DataFrame) -> DataFrame:
    """Summarize accepted lines, their date coverage and rejections by reason for each aircraft."""
    accepted_day = F.when(F.isnull("reason"), F.col("timeid"))
    return stored_lines.groupBy("aircraftid").agg(
        F.count(accepted_day).alias("stored_rows"),
        F.count_if(F.col("reason") == "no_day").alias("no_day"),
        F.count_if(F.col("reason") == "no_number").alias("no_number"),
        F.count_distinct(accepted_day).alias("stored_days"),
        F.min(accepted_day).alias("first_day"),
        F.max(accepted_day).alias("last_day"),
    )
