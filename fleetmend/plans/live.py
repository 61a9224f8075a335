"""Factory for long-running streaming jobs that watch folders for new files."""

from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmend.columns import (
    AIRCRAFT_DAY,
    KPIS,
    LINE_COLUMNS,
    LOG_COLUMNS,
    REQUEST_COLUMNS,
)
from fleetmend.concurrency import run_concurrently
from fleetmend.functions.dates import date_literal, truncate_to_day
from fleetmend.inputs import Data
from fleetmend.models.training import fit_tree
from fleetmend.models.tree import Tree
from fleetmend.operators import matrix
from fleetmend.operators.readings import add_totals, daily_totals
from fleetmend.plans.fleet import Fleet
from fleetmend.sources.folders import Folder
from fleetmend.sources.scratch import staged
from fleetmend.streaming.labels import LabelUpdates
from fleetmend.streaming.readings import (
    ClosedDailyMeans,
    DailyMeans,
    FeatureTable,
    FileIngestion,
    RiskBoard,
)
from fleetmend.streaming.requests import (
    Classifier,
    FeatureLookup,
    RetrainingClassifier,
    BufferedClassifier,
)

# Approximate number of micro-batches per backlog and soft size limit per micro-batch, so that a
# stopped job loses only part of its work. Results do not depend on batch boundaries.
CATCH_UP_BATCHES = 3
CATCH_UP_BYTES = 256 * 2**30


class StreamingJobFactory:
    """Creates streaming jobs, each with its own folder for checkpoints and outputs.

    Lookup tables and the model are reloaded for every micro-batch. With ``backlog``, existing
    files are split across several micro-batches even if they are small.
    """

    NAMES = (
        "file_ingestion",
        "daily_means",
        "closed_daily_means",
        "feature_table",
        "risk_board",
        "label_updates",
        "classifier",
        "retraining_classifier",
        "waiting_classifier",
    )

    def __init__(
        self, spark: SparkSession, data: Data, out: str, backlog: bool = False
    ):
        self._spark = spark
        self._data = data
        self._out = f"{out}/live"
        self._backlog = backlog

    def file_ingestion(self) -> FileIngestion:
        """Create the job that parses each sensor file on arrival."""
        return FileIngestion(self._files(), f"{self._out}/file_ingestion")

    def daily_means(self) -> DailyMeans:
        """Create the job that keeps the daily means up to date."""
        return DailyMeans(self._lines(), f"{self._out}/daily_means")

    def closed_daily_means(self, grace_days: int = 0) -> ClosedDailyMeans:
        """Create the job that publishes each day's final mean."""
        lines = self._lines("file_id", "line_no", "landed_at")
        return ClosedDailyMeans(lines, f"{self._out}/closed_daily_means", grace_days)

    def feature_table(self) -> FeatureTable:
        """Create the job that updates the feature table as readings and KPIs arrive."""
        return FeatureTable(self._lines(), self._loads(), f"{self._out}/feature_table")

    def risk_board(self) -> RiskBoard:
        """Create the job that maintains each aircraft's latest risk score."""
        folder = f"{self._out}/risk_board"
        return RiskBoard(
            self._lines(), lambda: self._fleet().kpi_records(), self._model(), folder
        )

    def label_updates(self) -> LabelUpdates:
        """Create the job that updates labels as interruptions are logged."""
        fleet = self._fleet()
        log_stream = self._feed("operation_interruptions", *LOG_COLUMNS, "logged_at")
        folder = f"{self._out}/label_updates"
        return LabelUpdates(log_stream, fleet.unlabelled_matrix(), fleet.label, folder)

    def classifier(self, feature_lookup: FeatureLookup | None = None) -> Classifier:
        """Create the job that scores incoming requests, by default from the latest source data."""
        folder = f"{self._out}/classifier"
        return Classifier(
            self._requests(), feature_lookup or self._days_for, self._model(), folder
        )

    def retraining_classifier(
        self, feature_lookup: FeatureLookup | None = None
    ) -> RetrainingClassifier:
        """Create the job that scores requests with a tree retrained for each week."""
        requests = self._requests("requested_at")
        folder = f"{self._out}/retraining_classifier"
        return RetrainingClassifier(
            requests, feature_lookup or self._days_for, self._trees_as_of, folder
        )

    def waiting_classifier(self) -> BufferedClassifier:
        """Create the job that buffers requests and scores them as soon as their data arrives."""
        streams = (
            self._requests("requested_at"),
            self._files("landed_at"),
            self._loads("loaded_at"),
        )
        return BufferedClassifier(
            *streams, self._model(), f"{self._out}/waiting_classifier"
        )

    def _fleet(self) -> Fleet:
        return Fleet(self._spark, self._data)

    def _days_for(self, requests: DataFrame) -> DataFrame:
        return self._fleet().days_for(requests)

    def _model(self) -> Callable[[], Tree]:
        """Return a loader for the serving tree, loading it once now to fail fast if missing."""
        self._fleet().current_tree()
        return lambda: self._fleet().current_tree()

    def _trees_as_of(self, days: Sequence[date]) -> list[Tree]:
        """Fit a tree per day on the labels finalized before it, scanning the sensor lines once."""
        fleet = self._fleet()
        lines = fleet.sensor_lines("landed_at").withColumn(
            "landed_on", truncate_to_day("landed_at")
        )

        def fit_tree_as_of(day: date, totals: DataFrame) -> Tree:
            snapshot = fleet.arrived(before=datetime.combine(day, time.min))
            means = add_totals(totals.filter(F.col("landed_on") < date_literal(day)))
            sources = means, snapshot.utilization(), snapshot.interruptions()
            complete_df = matrix.filter_complete_rows(
                matrix.training_matrix(*sources, fleet.horizon_days)
            )
            with staged(
                complete_df.filter(matrix.label_known_before(day, fleet.horizon_days))
            ) as train_df:
                return fit_tree(train_df)

        with staged(daily_totals(lines, "landed_on")) as totals:
            return run_concurrently(
                self._spark, [partial(fit_tree_as_of, day, totals) for day in days]
            )

    def _lines(self, *extra_columns: str) -> DataFrame:
        return self._feed("sensor_readings", *extra_columns, *LINE_COLUMNS)

    def _files(self, *extra_columns: str) -> DataFrame:
        return self._feed("sensor_files", "file_name", "file_text", *extra_columns)

    def _loads(self, *extra_columns: str) -> DataFrame:
        return self._feed(
            "aircraft_utilization", "record_id", *AIRCRAFT_DAY, *KPIS, *extra_columns
        )

    def _requests(self, *extra_columns: str) -> DataFrame:
        return self._feed("prediction_requests", *REQUEST_COLUMNS, *extra_columns)

    def _feed(self, table: str, *columns: str) -> DataFrame:
        fleet, batch_bytes = self._fleet(), CATCH_UP_BYTES
        if self._backlog:
            backlog_bytes = Folder(self._spark, fleet.watched_folder(table).path).size()
            batch_bytes = min(batch_bytes, backlog_bytes // CATCH_UP_BATCHES + 1)
        return fleet.watch(table, *columns, batch_bytes=batch_bytes)
