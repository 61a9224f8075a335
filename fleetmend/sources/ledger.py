"""Tracks which arrival times have been ingested into a table, to avoid missed or duplicate rows."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmend.functions.dates import timestamp_literal
from fleetmend.sources.writers import read_committed_batches, write_table

_ENTRY_SCHEMA = "at timestamp_ntz, count bigint, merged_in string"


@dataclass(frozen=True)
class IngestionLedger:
    """A table at ``path`` recording each arrival time, its row count and its assigned batch.

    This lets rows arrive out of order, even with timestamps between those already merged. Entries
    are written before their batch is merged and take effect only once the caller lists it as such.
    """

    path: str
    times: DataFrame  # one row per source row, with its arrival time in ``at``
    column: str  # name of the arrival time column in the source

    def assign(self, merged_batches: Collection[str], batch_key: Column) -> list[str]:
        """Assign unmerged arrival times to new batches and return the batch names.

        ``batch_key`` derives the batch from ``at``; arrivals with a null key are deferred.
        """
        batch_name = F.concat(
            F.lit(f"{len(merged_batches)}_"), batch_key.cast("string")
        )
        pending_df = self._offered().withColumn("merged_in", batch_name).dropna()
        if merged_batches:
            pending_df = pending_df.join(
                self._entries(merged_batches), "at", "left_anti"
            )
        entries_df = write_table(pending_df, f"{self.path}/batch={len(merged_batches)}")
        return sorted(
            batch for (batch,) in entries_df.select("merged_in").distinct().collect()
        )

    def rows_of(self, df: DataFrame, batches: Collection[str]) -> DataFrame:
        """Return the source rows in these batches. In-order arrivals need only a range filter."""
        entries_df = self._entries(batches)
        start, end = entries_df.agg(F.min("at"), F.max("at")).first()
        bounds = timestamp_literal(start or datetime.max), timestamp_literal(
            end or datetime.min
        )
        df = df.filter(F.col(self.column).between(*bounds))
        excluded_df = (
            self._offered()
            .filter(F.col("at").between(*bounds))
            .join(entries_df, "at", "left_anti")
        )
        return (
            df if excluded_df.isEmpty() else self._joined(df, excluded_df, "left_anti")
        )

    def disputed(self, df: DataFrame, merged_batches: Collection[str]) -> DataFrame:
        """Return all rows for merged arrival times whose row count has since increased.

        The late rows cannot be distinguished from those already merged.
        """
        entries_df = self._entries(merged_batches).withColumnRenamed("count", "taken")
        increased_df = self._offered().join(entries_df, "at").filter("count > taken")
        return self._joined(df, increased_df, "left_semi")

    def _offered(self) -> DataFrame:
        null_time_error = F.raise_error(f"a row without {self.column} cannot be merged")
        return (
            self.times.groupBy("at")
            .count()
            .withColumn("at", F.coalesce("at", null_time_error))
        )

    def _entries(self, batches: Collection[str]) -> DataFrame:
        entries_df = read_committed_batches(
            self.times.sparkSession, self.path, _ENTRY_SCHEMA
        )
        return entries_df.filter(F.col("merged_in").isin(list(batches)))

    def _joined(self, df: DataFrame, arrivals_df: DataFrame, how: str) -> DataFrame:
        return df.join(
            arrivals_df.select(F.col("at").alias(self.column)), self.column, how
        )
