"""Validated, typed access to the fleet's input tables and the derived views shared by jobs."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from copy import copy
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmend.columns import (
    AIRCRAFT_DAY,
    EXPORT_COLUMNS,
    KPIS,
    LINE_COLUMNS,
    LOG_COLUMNS,
    REQUEST_COLUMNS,
)
from fleetmend.functions.dates import timestamp_literal
from fleetmend.inputs import Data, Inputs
from fleetmend.models import store
from fleetmend.models.tree import Tree
from fleetmend.operators import matrix
from fleetmend.operators.history import usable_rows, with_line_ids
from fleetmend.operators.interruptions import filter_qualifying
from fleetmend.operators.readings import daily_means, daily_totals
from fleetmend.operators.requests import RequestFilter, typed_requests
from fleetmend.operators.sensor_files import extract_data_lines
from fleetmend.operators.utilization import kpi_versions, get_latest_kpis, cast_kpis
from fleetmend.sources.readers import (
    MissingInputError,
    ParquetTable,
    SensorFolder,
    Source,
    conform_to_schema,
    select_required,
)
from fleetmend.sources.schemas import ARRIVAL_COLUMNS, declared_schema


class Fleet:
    """Data access layer for the input tables.

    Jobs select only the columns they need and fail fast if the source is missing one.
    ``extra_cols`` lists columns to select in addition to a table's base columns.
    """

    def __init__(self, spark: SparkSession, data: Data):
        inputs = Inputs.of(spark, data)
        self.spark = spark
        self.label = inputs.label
        self.horizon_days = inputs.label.horizon_days
        self._sources = inputs.tables
        self._opened: dict[str, DataFrame] = {}
        self._since: datetime | None = None
        self._before: datetime | None = None

    def arrived(
        self, since: datetime | None = None, before: datetime | None = None
    ) -> Fleet:
        """Return a view of the tables filtered to arrival times in ``[since, before)``."""
        view = copy(self)
        view._since, view._before = since, before
        return view

    def source(self, name: str) -> Source | DataFrame:
        """Return the configured source for a table."""
        if name not in self._sources:
            raise MissingInputError(f"no source was given for {name}")
        return self._sources[name]

    def table(self, name: str, *columns: str) -> DataFrame:
        """Select columns from an input table, applying any arrival time filter."""
        df = self._open(name)
        if self._since:
            df = df.filter(
                F.col(ARRIVAL_COLUMNS[name]) >= timestamp_literal(self._since)
            )
        if self._before:
            df = df.filter(
                F.col(ARRIVAL_COLUMNS[name]) < timestamp_literal(self._before)
            )
        return _select_input_columns(df, name, columns)

    def arrival_times(self, name: str) -> DataFrame:
        """Return the arrival time of each row or file in a source as the column ``at``."""
        return select_required(self._open(name), name, [ARRIVAL_COLUMNS[name]]).toDF(
            "at"
        )

    def watched_folder(self, name: str) -> ParquetTable | SensorFolder:
        """Return a table's source, checking that it supports streaming reads."""
        source = self.source(name)
        if not isinstance(source, ParquetTable | SensorFolder):
            raise MissingInputError(
                f"{name} is no folder of Parquet or sensor files to watch"
            )
        return source

    def watch(
        self, name: str, *columns: str, batch_bytes: int | None = None
    ) -> DataFrame:
        """Stream the given columns of an input table as files land in its directory.

        Parquet is read with the schema of the existing files, falling back to the declared
        schema, and is then cast like any other source.
        """
        source = self.watched_folder(name)
        if isinstance(source, SensorFolder):
            return _select_input_columns(
                source.watch(self.spark, batch_bytes), name, columns
            )
        schema = declared_schema(name)
        with suppress(MissingInputError):
            schema = source.read(self.spark).schema.toDDL()
        df = conform_to_schema(source.watch(self.spark, schema, batch_bytes), name)
        return _select_input_columns(df, name, columns)

    def sensor_lines(self, *extra_cols: str) -> DataFrame:
        """Return the unparsed training sensor lines."""
        return self.table("sensor_readings", *extra_cols, *LINE_COLUMNS)

    def daily_means(self) -> DataFrame:
        """Compute the mean of the training readings per aircraft-day."""
        return daily_means(self.sensor_lines())

    def sensor_files(self, *extra_cols: str) -> DataFrame:
        """Return the sensor files in the runtime directory."""
        return self.table("sensor_files", "file_name", "file_text", *extra_cols)

    def every_sensor_file(self) -> DataFrame:
        """Return all files in the runtime directory, including those Spark's reader skips."""
        source = self.source("sensor_files")
        files = self.sensor_files()
        if isinstance(source, SensorFolder):
            return files.union(source.skipped(self.spark))
        return files

    def utilization(self, *extra_cols: str) -> DataFrame:
        """Return all KPI rows."""
        return cast_kpis(
            self.table("aircraft_utilization", *extra_cols, *AIRCRAFT_DAY, *KPIS)
        )

    def kpi_records(self) -> DataFrame:
        """Return all KPI rows with the ``record_id`` that serving uses to deduplicate them.

        If the source lacks that column, a hash of the KPIs keeps deduplication deterministic.
        """
        if "record_id" in self._open("aircraft_utilization").columns:
            return self.utilization("record_id")
        return self.utilization().withColumn(
            "record_id", F.xxhash64(F.to_json(F.struct(*KPIS)))
        )

    def current_kpis(self) -> DataFrame:
        """Return the latest KPI record for each aircraft-day."""
        return get_latest_kpis(self.kpi_records())

    def log(self, *extra_cols: str) -> DataFrame:
        """Return all maintenance log entries."""
        return self.table("operation_interruptions", *extra_cols, *LOG_COLUMNS)

    def interruptions(self, *extra_cols: str) -> DataFrame:
        """Return the log entries that match the label rule."""
        return filter_qualifying(self.log(*extra_cols), self.label)

    def matrix_sources(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the training matrix inputs: daily means, KPI rows and interruptions."""
        return self.daily_means(), self.utilization(), self.interruptions()

    def matrix(self) -> DataFrame:
        """Build the labelled training matrix."""
        return matrix.training_matrix(*self.matrix_sources(), self.horizon_days)

    def whole_fleet_matrix(self) -> DataFrame:
        """Build the labelled matrix, including aircraft with no interruptions."""
        return matrix.whole_fleet_matrix(*self.matrix_sources(), self.horizon_days)

    def unlabelled_matrix(self) -> DataFrame:
        """Build the whole fleet's feature matrix without reading the maintenance log."""
        return matrix.with_sensor_mean(
            kpi_versions(self.utilization()), self.daily_means()
        )

    def scores(self) -> DataFrame:
        """Return the current model's probability and prediction for each scorable aircraft-day."""
        tree = self.current_tree()
        features = matrix.get_scorable_days(
            daily_totals(self.sensor_lines()), self.kpi_records()
        )
        return tree.score(features).drop("leaf_no")

    def requests(self, *extra_cols: str) -> DataFrame:
        """Return the prediction requests with the requested date parsed."""
        return typed_requests(
            self.table("prediction_requests", *REQUEST_COLUMNS, *extra_cols)
        )

    def days_for(self, requests: DataFrame) -> DataFrame:
        """Build runtime features covering at least the requested aircraft-days."""
        request_filter = RequestFilter(requests)
        totals = daily_totals(
            extract_data_lines(request_filter.files(self.sensor_files()))
        )
        return matrix.build_daily_features(
            totals, request_filter.days(self.kpi_records())
        )

    def history_lines(self) -> DataFrame:
        """Return the exported matrix as text, deriving ``line_id`` from the content if absent."""
        if "line_id" in self._open("history_matrix").columns:
            return self.table("history_matrix", "line_id", *EXPORT_COLUMNS)
        return with_line_ids(self.table("history_matrix", *EXPORT_COLUMNS))

    def history(self) -> DataFrame:
        """Return the valid rows of the exported matrix."""
        return usable_rows(self.history_lines())

    def current_tree(self) -> Tree:
        """Load the saved model currently used for serving."""
        return store.current_tree(self._open("model_nodes"))

    def saved_trees(self) -> list[Tree]:
        """Load all saved models."""
        return store.saved_trees(self._open("model_nodes"))

    def _open(self, name: str) -> DataFrame:
        if name not in self._opened:
            source = self.source(name)
            df = source if isinstance(source, DataFrame) else source.read(self.spark)
            self._opened[name] = conform_to_schema(df, name)
        return self._opened[name]


def _select_input_columns(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Select required columns, first extracting lines if training data was read as whole files."""
    if table_name == "sensor_readings" and "file_text" in df.columns:
        df = extract_data_lines(df)
    return select_required(df, table_name, columns)
