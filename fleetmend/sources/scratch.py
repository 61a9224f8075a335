"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fleetmend.sources.folders import Folder
from fleetmend.sources.writers import write_table

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession) -> str:
    """Create a folder accessible to all executors that is deleted when the application exits."""
    shared_dir = Folder(spark, _shared_folder(spark))
    return f"{shared_dir.path}/{shared_dir.new_subfolder('fleetmend', temporary=True)}"


def output_folder(spark: SparkSession, out: str | None) -> str:
    """Return a job's output path: ``out`` if given, otherwise a new scratch folder."""
    return str(out) if out else scratch_folder(spark)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to scratch storage to truncate its lineage and avoid recomputing it."""
    return write_table(rows, f"{scratch_folder(rows.sparkSession)}/rows", partition_by)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the data on context exit, as long-running jobs require."""
    shared_dir = Folder(rows.sparkSession, _shared_folder(rows.sparkSession))
    subfolder = shared_dir.new_subfolder("fleetmend")
    try:
        yield write_table(rows, f"{shared_dir.path}/{subfolder}/rows")
    finally:
        shared_dir.discard(subfolder)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_path = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if shared_path:
        return shared_path
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
        )
    return _local_folder()


@cache
def _local_folder() -> str:
    """Return the temporary folder used as a fallback for shared storage in local mode."""
    return Path(tempfile.mkdtemp(prefix="fleetmend-")).as_uri()
