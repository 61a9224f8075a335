"""Incrementally updated tables, shared by scheduled and streaming jobs.

A merge rewrites only the partitions affected by its batch. Merges are idempotent: a batch ID that
the table has already committed is skipped.
"""

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmend.columns import AIRCRAFT_DAY, FEATURES, KPIS, LABEL
from fleetmend.concurrency import run_concurrently
from fleetmend.functions.dates import (
    MIN_PARTITION_DATE,
    MAX_PARTITION_DATE,
    truncate_to_day,
    partition_date_column,
    truncate_to_month,
)
from fleetmend.operators.interruptions import (
    get_distinct_start_days,
    explode_warning_days,
)
from fleetmend.operators.joins import join_lookup
from fleetmend.operators.matrix import current_features, training_matrix
from fleetmend.operators.readings import TYPED_LINE_SCHEMA, add_totals, daily_totals
from fleetmend.operators.utilization import (
    HAS_KEY,
    kpi_versions,
    latest_record_aggregates,
)
from fleetmend.sources.merged_table import MergedTable
from fleetmend.sources.scratch import materialize

# Each task sorts the lines it writes, which take many times their on-disk size in memory.
LINES_PER_TASK = 1_000_000

_DAY_KEY_SCHEMA = "aircraftid string, timeid date"
_TOTALS_SCHEMA = "readings bigint, total double, sensorvalue double"
_KPI_SCHEMA = ", ".join(f"{kpi} double" for kpi in KPIS)
_CHUNK_KEYS = ["file_id", "landed_at", "piece"]
_MATRIX_SCHEMA = f"{_DAY_KEY_SCHEMA}, {_KPI_SCHEMA}, sensorvalue double, {LABEL} int"


def month_partition() -> Column:
    """Return the monthly partition expression for an aircraft-day."""
    return truncate_to_month(partition_date_column("timeid"))


class DayPartitionedTable(MergedTable):
    """A frequently updated table, partitioned by day so a batch rewrites only its own days."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(
            spark, path, schema, partition_date_column("timeid"), gather=True
        )


def day_partition_filter(partitions: Collection[str]) -> Column:
    """Build a pushdown filter on ``timeid`` for the given ``DayPartitionedTable`` partitions."""
    boundary_ops = {str(MIN_PARTITION_DATE): "<", str(MAX_PARTITION_DATE): ">"}
    date_literals = ", ".join(f"date'{day}'" for day in partitions)
    range_clauses = (
        f" OR timeid {boundary_ops[day]} date'{day}'"
        for day in partitions
        if day in boundary_ops
    )
    return F.expr(f"timeid IN ({date_literals or 'NULL'}){''.join(range_clauses)}")


class DailyMeansTable(DayPartitionedTable):
    """The number of ``readings``, their ``total`` and their mean per aircraft-day."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, f"{_DAY_KEY_SCHEMA}, {_TOTALS_SCHEMA}")

    def merge(self, batch_id: str | int, lines: DataFrame) -> None:
        """Aggregate sensor lines and upsert their daily totals."""
        self.upsert(batch_id, daily_totals(lines), add_totals)


class TrackedMeansTable(MergedTable):
    """Daily means that also track the arrival ``months`` of their source lines."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            f"{_DAY_KEY_SCHEMA}, {_TOTALS_SCHEMA}, months array<date>",
            month_partition(),
        )

    def merge(self, batch_id: str | int, totals: DataFrame) -> None:
        """Upsert the daily totals of the lines that arrived in one ``month``."""
        updates = totals.selectExpr(
            *AIRCRAFT_DAY, "readings", "total", "sensorvalue", "array(month) AS months"
        )
        months = F.array_distinct(F.flatten(F.collect_list("months"))).alias("months")
        self.upsert(batch_id, updates, lambda rows: add_totals(rows, months))


class CurrentKpisTable(MergedTable):
    """The latest KPI row per aircraft-day, with the number of ``source_rows`` received for it."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"{_DAY_KEY_SCHEMA}, record_id bigint, {_KPI_SCHEMA}, source_rows bigint"
        )
        super().__init__(spark, path, schema, month_partition())

    def merge(self, batch_id: str | int, utilization: DataFrame) -> None:
        """Upsert typed KPI rows in any order, dropping those with a null aircraft or date."""
        updates = utilization.filter(HAS_KEY).withColumn("source_rows", F.lit(1))
        self.upsert(batch_id, self._combine(updates), self._combine)

    @staticmethod
    def _combine(rows: DataFrame) -> DataFrame:
        source_row_count = F.sum("source_rows").alias("source_rows")
        return rows.groupBy(*AIRCRAFT_DAY).agg(
            *latest_record_aggregates(), source_row_count
        )


class FeaturesTable(DayPartitionedTable):
    """The sensor mean and latest KPIs per aircraft-day. Each is null until its data arrives."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            f"{_DAY_KEY_SCHEMA}, {_TOTALS_SCHEMA}, record_id bigint, {_KPI_SCHEMA}",
        )

    def merge(self, batch_id: str | int, updates: DataFrame) -> None:
        """Upsert rows that contain either ``readings`` and their ``total``, or a KPI record."""
        self.upsert(batch_id, current_features(updates), current_features)


class CurrentLinesTable(MergedTable):
    """Deduplicated, typed lines from the latest delivery of each file.

    Deliveries are split into chunks (``piece``) of consecutive lines so large files cause no skew.
    Each batch hashes its chunks into partitions (``part``) of about ``lines_per_part`` lines.
    A chunk index identifies the few partitions to rewrite for a resent file without scanning lines.
    Each task handles only about ``LINES_PER_TASK`` lines, regardless of partition size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lines_per_part: int = 20_000_000,
        lines_per_piece: int = 100_000,
    ):
        location_schema = "piece bigint, part string"
        super().__init__(
            spark, path, f"{TYPED_LINE_SCHEMA}, {location_schema}", F.col("part")
        )
        schema = (
            f"file_id bigint, landed_at timestamp_ntz, {location_schema}, batch_no int"
        )
        self._pieces = MergedTable(spark, f"{path}/pieces", schema, F.col("batch_no"))
        self._lines_per_part = lines_per_part
        self._piece = F.floor(F.col("line_no") / lines_per_piece)

    def spread(self, lines: DataFrame, count: int) -> DataFrame:
        """Repartition about ``count`` lines by chunk so that each task has few enough to sort."""
        return lines.repartition(
            self._tasks(count), "file_id", "landed_at", self._piece
        )

    def merge(self, batch_id: str | int, lines: DataFrame) -> None:
        """Upsert complete file deliveries, ignoring any that are not newer than the stored one."""
        if self.has_batch(batch_id):
            return
        batch_no, count = len(self.batches), lines.count()
        num_partitions = max(1, math.ceil(count / self._lines_per_part))
        num_tasks = num_partitions * self._tasks(count / num_partitions)
        # Use the same hash as the repartition below, so each task writes to one table partition.
        part = F.concat(
            F.lit(f"{batch_no}_"), F.pmod(F.hash(*_CHUNK_KEYS), F.lit(num_partitions))
        )
        lines = lines.withColumn("piece", self._piece).withColumn("part", part)
        # Write the index under a new batch ID each time, so a retry overwrites a failed attempt.
        chunks = lines.select(*_CHUNK_KEYS).distinct().withColumn("part", part)
        chunks = chunks.withColumn("batch_no", F.lit(batch_no))
        self._pieces.replace(len(self._pieces.batches), chunks, cleared=[str(batch_no)])

        stale_chunks = materialize(self._outdated_pieces(batch_no))
        is_new = F.col("batch_no") == batch_no
        superseded = stale_chunks.filter(~is_new)
        ignored = stale_chunks.filter(is_new)
        affected_partitions = self.partitions_of(superseded) if batch_no else set()
        new_lines = (
            lines.repartition(num_tasks, *_CHUNK_KEYS)
            .join(ignored, _CHUNK_KEYS, "left_anti")
            .distinct()
        )
        self.replace(
            batch_id,
            self._staying(affected_partitions, superseded).unionByName(new_lines),
            affected_partitions,
        )

    @staticmethod
    def _tasks(line_count: float) -> int:
        return max(1, math.ceil(line_count / LINES_PER_TASK))

    def _staying(self, partitions: Collection[str], superseded: DataFrame) -> DataFrame:
        """Return the lines to retain in these partitions, range-partitioned to limit file count."""
        stored = self.read(partitions)
        retained = stored.join(superseded, _CHUNK_KEYS, "left_anti")
        return retained.repartitionByRange(
            self._tasks(stored.count()), "part", "file_id", "piece"
        )

    def _outdated_pieces(self, batch_no: int) -> DataFrame:
        """Find new or stored chunks of this batch's files that another delivery supersedes."""
        chunks = self._pieces.read().withColumn(
            "delivery", F.expr("struct(landed_at, -batch_no)")
        )
        redelivered_files = (
            chunks.groupBy("file_id")
            .agg(
                F.max("delivery").alias("winner"),
                F.min("delivery").alias("loser"),
                F.max("batch_no").alias("latest"),
            )
            .filter(f"winner != loser AND latest = {batch_no}")
        )
        stale_chunks = join_lookup(chunks, redelivered_files, ["file_id"]).filter(
            "delivery != winner"
        )
        return stale_chunks.select(*_CHUNK_KEYS, "part", "batch_no")


class LabelsTable(DayPartitionedTable):
    """Matrix rows labelled from the log. ``known_on`` is the date a positive was first logged."""

    def __init__(self, spark: SparkSession, path: str, horizon_days: int):
        super().__init__(spark, path, f"{_MATRIX_SCHEMA}, known_on date")
        self._horizon_days = horizon_days

    def start_with(self, unlabelled: DataFrame) -> None:
        """Initialize the table with these rows labelled 0, unless it is already initialized."""
        defaults = f"0 AS {LABEL}", "date(NULL) AS known_on"
        self.replace(
            "start", unlabelled.selectExpr(*AIRCRAFT_DAY, *FEATURES, *defaults)
        )

    def merge(self, batch_id: str | int, interruptions: DataFrame) -> None:
        """Label stored days positive if one of these interruptions starts within the horizon."""
        warning_days = (
            explode_warning_days(interruptions, self._horizon_days)
            .filter(HAS_KEY)
            .groupBy(*AIRCRAFT_DAY)
            .agg(F.min(truncate_to_day("logged_at")).alias("logged_on"))
        )
        self.rewrite(batch_id, warning_days, self._relabelled)

    @staticmethod
    def _relabelled(stored: DataFrame, warning_days: DataFrame) -> DataFrame:
        return join_lookup(stored, warning_days, AIRCRAFT_DAY, "left").selectExpr(
            *AIRCRAFT_DAY,
            *FEATURES,
            f"if(logged_on IS NULL, {LABEL}, 1) AS {LABEL}",
            "least(known_on, logged_on) AS known_on",
        )


class IncrementalMatrix:
    """A training matrix that is refreshed incrementally from its three sources.

    Fleet-wide daily means, KPI versions and interruption start days are stored with the matrix.
    They are much smaller than the readings and sufficient to rebuild any matrix partition,
    including backfills for an aircraft that has just entered the matrix.
    """

    def __init__(self, spark: SparkSession, path: str, horizon_days: int):
        month = month_partition()
        self.matrix = MergedTable(spark, f"{path}/matrix", _MATRIX_SCHEMA, month)
        self._horizon_days = horizon_days
        self._means = MergedTable(
            spark, f"{path}/daily_means", f"{_DAY_KEY_SCHEMA}, {_TOTALS_SCHEMA}", month
        )
        self._kpis = MergedTable(
            spark, f"{path}/kpi_versions", f"{_DAY_KEY_SCHEMA}, {_KPI_SCHEMA}", month
        )
        starts_schema = "aircraftid string, start_day date, refresh_no int"
        self._starts = MergedTable(
            spark, f"{path}/start_days", starts_schema, F.col("refresh_no")
        )

    def unfinished_batches(self) -> list[str]:
        """Return batches left partially merged by an interrupted run. Retry these first."""
        started_batches = {
            *self._means.batches,
            *self._kpis.batches,
            *self._starts.batches,
        }
        return sorted(started_batches.difference(self.matrix.batches))

    def refresh(
        self,
        batch_id: str,
        lines: DataFrame,
        utilization: DataFrame,
        interruptions: DataFrame,
    ) -> None:
        """Merge newly arrived rows and rebuild the affected monthly partitions of the matrix."""
        if self.matrix.has_batch(batch_id):
            return
        refresh_no = len(self.matrix.batches)
        starts = get_distinct_start_days(interruptions).withColumn(
            "refresh_no", F.lit(refresh_no)
        )
        run_concurrently(
            self.matrix.spark,
            [
                lambda: self._means.upsert(batch_id, daily_totals(lines), add_totals),
                lambda: self._kpis.upsert(
                    batch_id, kpi_versions(utilization), kpi_versions
                ),
                lambda: self._starts.replace(batch_id, starts),
            ],
        )
        affected_months = {*self._means.changed, *self._kpis.changed}
        if not affected_months.issuperset(self._means.partitions):
            affected_months |= self._relabelled_months(refresh_no)
        sources = (
            self._means.read(affected_months),
            self._kpis.read(affected_months),
            self._starts.read(),
        )
        self.matrix.replace(batch_id, training_matrix(*sources, self._horizon_days))

    def with_previous_label(self) -> DataFrame:
        """Return the matrix with each row's label from before the latest refresh, if any."""
        # Join on a struct so that the KPI comparison is null-safe.
        kpis = F.struct(*KPIS).alias("kpis")
        previous = self.matrix.read(batches_ago=1).select(
            *AIRCRAFT_DAY, kpis, F.col(LABEL).alias(f"previous_{LABEL}")
        )
        current = self.matrix.read().select("*", kpis)
        return current.join(previous, [*AIRCRAFT_DAY, "kpis"], "left").drop("kpis")

    def _relabelled_months(self, refresh_no: int) -> set[str]:
        """Return the months where new interruptions set labels or require an aircraft backfill."""
        is_new = F.col("refresh_no") == refresh_no
        starts = self._starts.read()
        first_seen = starts.groupBy("aircraftid").agg(
            F.min("refresh_no").alias("refresh_no")
        )
        backfill_days = self._means.read().join(
            first_seen.filter(is_new), "aircraftid", "left_semi"
        )
        warning_days = explode_warning_days(starts.filter(is_new), self._horizon_days)
        return self.matrix.partitions_of(
            backfill_days.select("timeid").union(warning_days.select("timeid"))
        )
