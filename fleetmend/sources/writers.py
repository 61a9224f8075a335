"""Data sinks. Writes run on the executors, and written tables are returned by reading them back."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from fleetmend.sources.folders import SUCCESS_MARKER, Folder

# Set on every write because recovery after a restart relies on both options.
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites the entire target and adds a success marker on commit."""
    return df.write.mode("overwrite").options(**_WRITE_OPTIONS)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a success marker."""
    return Folder(spark, path).has(SUCCESS_MARKER)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any existing table, and read it back."""
    overwrite_writer(df).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_section(df: DataFrame) -> DataFrame:
    """Add ``section``: ``quarantine`` for rows that have a ``reason``, else ``accepted``."""
    return df.withColumn(
        "section", F.expr("if(reason IS NULL, 'accepted', 'quarantine')")
    )


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the accepted rows, without the ``section`` and ``reason`` columns."""
    return df.filter("section = 'accepted'").drop("section", "reason")


def write_with_quarantine(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Store the rows in one pass in the folders ``section=accepted`` and ``section=quarantine``."""
    partition_cols = ["section", *partition_by]
    return write_table(
        with_section(df).sortWithinPartitions(*partition_cols, *sort_by),
        path,
        partition_cols,
    )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with a header, overwriting any existing export, and read it back."""
    overwrite_writer(df).csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return df.sparkSession.read.csv(path, schema=df.schema, header=True, escape='"')


def append_batch_once(df: DataFrame, path: str, batch_id: int | str) -> None:
    """Idempotently append a batch as its own partition, skipping it if already committed."""
    batch_path = f"{path}/batch={batch_id}"
    if not is_write_complete(df.sparkSession, batch_path):
        overwrite_writer(df).parquet(batch_path)


def read_committed_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all committed batches of a table, ignoring partial writes."""
    batches = Folder(spark, path).finished_writes("batch=*")
    return read_folders(spark, [f"{path}/{batch}" for batch in batches], schema)


def read_folders(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else literal_table(spark, [], schema)
    )


def literal_table(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Build a DataFrame from a few records, such as model nodes, without using Python workers."""
    parsed = F.from_json(
        F.lit(json.dumps(records, default=str)), f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
