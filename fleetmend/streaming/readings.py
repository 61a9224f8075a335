"""Streaming jobs that consume the sensor feed."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetmend.columns import AIRCRAFT_DAY, FEATURES, KPIS, LINE_COLUMNS
from fleetmend.functions.dates import date_literal, truncate_to_day, get_partition_date
from fleetmend.models.tree import Tree
from fleetmend.operators.matrix import get_scorable_days
from fleetmend.operators.merges import (
    DailyMeansTable,
    FeaturesTable,
    day_partition_filter,
)
from fleetmend.operators.readings import add_totals, typed_readings
from fleetmend.operators.sensor_files import readings_and_rejects
from fleetmend.operators.utilization import cast_kpis
from fleetmend.sources.folders import Folder
from fleetmend.sources.merged_table import MergedTable
from fleetmend.sources.scratch import staged
from fleetmend.sources.writers import (
    filter_accepted,
    append_batch_once,
    read_committed_batches,
    with_section,
)
from fleetmend.streaming.job import ForeachBatchJob, DeferredDecisionJob, StreamingJob

# A daily mean becomes final at 00:00, this many days after the start of its day.
DAYS_UNTIL_CLOSED = 3

_MEAN_SCHEMA = "aircraftid string, timeid date, readings bigint, sensorvalue double"
_BOARD_SCHEMA = "aircraftid string, timeid date, sensorvalue double, probability double, prediction int"


class FileIngestion(StreamingJob):
    """Appends each new file's parsed lines to ``readings`` and quarantines unreadable files."""

    def __init__(self, files_df: DataFrame, output_dir: str):
        super().__init__(with_section(readings_and_rejects(files_df)), output_dir)

    def writers(self) -> dict[str, DataStreamWriter]:
        sink = self.stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/readings"
        )
        return {"readings": sink.partitionBy("section")}

    def result(self) -> DataFrame:
        stored_df = self.spark.read.schema(self.stream.schema).parquet(
            f"{self.folder}/readings"
        )
        return filter_accepted(stored_df).drop("file_text")


class DailyMeans(ForeachBatchJob):
    """Maintains a running mean per aircraft-day, with no cutoff for late data."""

    def __init__(self, lines_df: DataFrame, output_dir: str):
        super().__init__(lines_df.select(LINE_COLUMNS), output_dir)
        self._means = DailyMeansTable(self.spark, f"{output_dir}/daily_means")

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        self._means.merge(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._means.read().drop("total")


class ClosedDailyMeans(DeferredDecisionJob):
    """Appends the mean of each closed aircraft-day to ``published`` and late lines to ``late``.

    The latest ``landed_at`` determines which days are closed, so a sensor clock that runs ahead
    cannot close a day early. A line is late if it landed after its day closed, or is delivered
    after that day was published. For out-of-order feeds, use ``grace_days`` to delay publishing.
    """

    def __init__(self, lines_df: DataFrame, output_dir: str, grace_days: int = 0):
        super().__init__(typed_readings(lines_df), output_dir)
        self._wait = timedelta(days=DAYS_UNTIL_CLOSED + grace_days)
        self._on_time = DailyMeansTable(self.spark, f"{output_dir}/on_time")
        self._clock = MergedTable(
            self.spark, f"{output_dir}/clock", "landed_on date", F.lit("feed")
        )
        self._published = f"{output_dir}/published"
        self._late = f"{output_dir}/late"

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._clock.has_batch(batch_id):
            return
        is_late = (
            F.datediff(truncate_to_day("landed_at"), "timeid") >= DAYS_UNTIL_CLOSED
        )
        if last_published := self._last_published_day():
            is_late |= F.col("timeid") <= date_literal(last_published)
        # Aggregate in a single pass: on-time lines are summed, late lines keep all their columns.
        flagged_df = batch_df.withColumn(
            "late", F.when(is_late, F.struct(*batch_df.columns))
        )
        aggregated_df = flagged_df.groupBy(*AIRCRAFT_DAY, "late").agg(
            F.count("*").alias("copies"),
            F.count("reading").alias("readings"),
            F.sum("reading").alias("total"),
            F.max(truncate_to_day("landed_at")).alias("landed_on"),
        )
        with staged(aggregated_df) as summary_df:
            late_lines = F.inline(F.array_repeat("late", F.col("copies").cast("int")))
            append_batch_once(
                summary_df.dropna(subset="late").select(late_lines),
                self._late,
                batch_id,
            )
            on_time_df = add_totals(
                summary_df.filter("late IS NULL AND timeid IS NOT NULL")
            )
            self._on_time.upsert(batch_id, on_time_df, add_totals)
            landed_on_df = summary_df.select("landed_on").union(self._clock.read())
            self._clock.replace(
                batch_id, landed_on_df.agg(F.max("landed_on").alias("landed_on"))
            )

    def settle(self) -> None:
        (landed_on,) = self._clock.read().first() or [None]
        last_published = self._last_published_day() or date.min
        if landed_on is None or (last_day := landed_on - self._wait) <= last_published:
            return
        first_day = last_published + timedelta(days=1)
        low = str(get_partition_date(first_day))
        high = str(get_partition_date(last_day))
        means_df = self._on_time.read(
            [day for day in self._on_time.partitions if low <= day <= high]
        )
        is_due = F.col("timeid").between(
            date_literal(first_day), date_literal(last_day)
        )
        append_batch_once(
            means_df.filter(is_due).drop("total"), self._published, last_day.isoformat()
        )

    def result(self) -> DataFrame:
        return read_committed_batches(self.spark, self._published, _MEAN_SCHEMA)

    def _last_published_day(self) -> date | None:
        batches = Folder(self.spark, self._published).finished_writes("batch=*")
        return (
            date.fromisoformat(batches[-1].removeprefix("batch=")) if batches else None
        )


class FeatureTable(ForeachBatchJob):
    """Joins the sensor line and KPI load streams into the current features per aircraft-day.

    Both streams upsert the same row, so either side can arrive first, with no limit on the delay.
    """

    def __init__(self, lines_df: DataFrame, kpi_loads_df: DataFrame, output_dir: str):
        readings_df = typed_readings(lines_df).selectExpr(
            *AIRCRAFT_DAY, "int(reading IS NOT NULL) AS readings", "reading AS total"
        )
        kpis_df = cast_kpis(kpi_loads_df).select(*AIRCRAFT_DAY, "record_id", *KPIS)
        super().__init__(
            readings_df.unionByName(kpis_df, allowMissingColumns=True), output_dir
        )
        self._days = FeaturesTable(self.spark, f"{output_dir}/features")

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days.merge(batch_id, batch_df)

    def result(self) -> DataFrame:
        matched_df = self._days.read().dropna(subset=["readings", "record_id"])
        return matched_df.select(*AIRCRAFT_DAY, "record_id", *FEATURES)


class RiskBoard(ForeachBatchJob):
    """Maintains the score for each aircraft's latest scorable day.

    ``get_utilization`` and ``get_model`` are called before each batch to fetch the typed KPI rows
    and the decision tree.
    """

    def __init__(
        self,
        lines_df: DataFrame,
        get_utilization: Callable[[], DataFrame],
        get_model: Callable[[], Tree],
        output_dir: str,
    ):
        super().__init__(lines_df.select(LINE_COLUMNS), output_dir)
        self._utilization = get_utilization
        self._model = get_model
        self._means = DailyMeansTable(self.spark, f"{output_dir}/daily_means")
        self._board = MergedTable(
            self.spark, f"{output_dir}/board", _BOARD_SCHEMA, F.lit("fleet")
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        self._means.merge(batch_id, batch_df)
        changed_partitions = self._means.changed
        kpis_df = self._utilization().filter(day_partition_filter(changed_partitions))
        rescored_df = self._model().score(
            get_scorable_days(self._means.read(changed_partitions), kpis_df)
        )
        current_df = self._board.read()
        # Keep the latest day, breaking ties in favour of the new score (only it has a leaf_no).
        recency = F.expr("2 * unix_date(timeid) + int(leaf_no IS NOT NULL)")
        updated_df = (
            rescored_df.unionByName(current_df, allowMissingColumns=True)
            .groupBy("aircraftid")
            .agg(
                *(
                    F.max_by(column, recency).alias(column)
                    for column in current_df.columns[1:]
                )
            )
        )
        self._board.replace(batch_id, updated_df)

    def result(self) -> DataFrame:
        return self._board.read()
