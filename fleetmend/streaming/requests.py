"""Streaming jobs that serve classification requests."""

from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmend.columns import KPIS
from fleetmend.concurrency import run_concurrently
from fleetmend.functions.dates import date_literal, truncate_to_day, truncate_to_week
from fleetmend.models.store import ModelStore
from fleetmend.models.tree import Tree
from fleetmend.operators.merges import DayPartitionedTable
from fleetmend.operators.readings import typed_readings
from fleetmend.operators.requests import (
    ANSWER_COLUMNS,
    ANSWER_SCHEMA,
    answer_when_ready,
    union_arrivals,
    aggregate_arrivals,
    typed_requests,
    with_answer,
    with_features,
)
from fleetmend.operators.sensor_files import extract_data_lines
from fleetmend.operators.utilization import cast_kpis
from fleetmend.sources.merged_table import MergedTable
from fleetmend.sources.scratch import staged
from fleetmend.sources.writers import append_batch_once, read_committed_batches
from fleetmend.streaming.job import ForeachBatchJob, DeferredDecisionJob

# Takes typed requests and returns the aircraft-day features they may need.
FeatureLookup = Callable[[DataFrame], DataFrame]

# Each weekly model is trained on data that had arrived this long before the start of the week.
RETRAINING_LEAD = timedelta(days=1)

_ARRIVAL_SCHEMA = "aircraftid string, timeid date, at timestamp_ntz"
_KPI_RECORD_SCHEMA = ", ".join(["record_id bigint", *(f"{kpi} double" for kpi in KPIS)])
_OUTCOME_SCHEMA = (
    "request_id bigint, status string, waited_seconds bigint, record_id bigint, "
    "sensorvalue double, prediction int"
)


class _BaseClassifier(ForeachBatchJob):
    """Appends one answer per request, tagged with the ID of the model that produced it."""

    def __init__(
        self, requests_df: DataFrame, feature_lookup: FeatureLookup, output_dir: str
    ):
        super().__init__(typed_requests(requests_df), output_dir)
        self._days_for = feature_lookup

    def result(self) -> DataFrame:
        schema = f"{ANSWER_SCHEMA}, model_id bigint"
        return read_committed_batches(self.spark, f"{self.folder}/answers", schema)

    def _answer(self, requests_df: DataFrame, tree: Tree, batch_id: int | str) -> None:
        answers_df = with_answer(
            with_features(requests_df, self._days_for(requests_df)), tree
        )
        if not tree.nodes:
            answers_df = answers_df.replace("ok", "no_model", "status")
        model_id = F.lit(tree.model_id).cast("bigint").alias("model_id")
        append_batch_once(
            answers_df.select(*ANSWER_COLUMNS, model_id),
            f"{self.folder}/answers",
            batch_id,
        )


class Classifier(_BaseClassifier):
    """Answers each request once, as it arrives.

    ``get_model`` is called before each batch, so a new model takes effect without a restart.
    """

    def __init__(
        self,
        requests_df: DataFrame,
        feature_lookup: FeatureLookup,
        get_model: Callable[[], Tree],
        output_dir: str,
    ):
        super().__init__(requests_df, feature_lookup, output_dir)
        self._model = get_model

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        self._answer(batch_df, self._model(), batch_id)


class RetrainingClassifier(_BaseClassifier):
    """Answers each request with the model for the week (starting Monday) in which it was made.

    ``fit_models`` returns one tree per date, trained on the data available at the start of that
    date. Once requests for a week's last day arrive, the next tree is trained in the background
    while serving continues. Answers therefore never depend on future data or on request order.
    A tree's ``model_id`` is its week start as yyyymmdd. For weeks before any label was finalized,
    the status is ``no_model`` instead of ``ok``.
    """

    def __init__(
        self,
        requests_df: DataFrame,
        feature_lookup: FeatureLookup,
        fit_models: Callable[[Sequence[date]], list[Tree]],
        output_dir: str,
    ):
        super().__init__(requests_df, feature_lookup, output_dir)
        self._fit = fit_models
        self._trainer = ThreadPoolExecutor(max_workers=1)
        self._fitting: dict[date, Future] = {}

    def run(self, every: str | None = None) -> None:
        super().run(every)
        for future in self._fitting.values():
            future.result()

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        def answer_requests(week: date) -> None:
            self._fitting[week].result()
            store = self._store(week)
            tree = store.current(self.spark) if store.current_id(self.spark) else Tree()
            week_df = batch_df.filter(
                truncate_to_week("requested_at") == date_literal(week)
            )
            self._answer(week_df, tree, f"{batch_id}_{week}")

        days = [
            day
            for (day,) in batch_df.select(truncate_to_day("requested_at"))
            .distinct()
            .collect()
        ]
        weeks = set(map(_week_start, days))
        self._start_fitting(weeks)
        self._start_fitting({_week_start(day + RETRAINING_LEAD) for day in days})
        run_concurrently(self.spark, [partial(answer_requests, week) for week in weeks])

    def _start_fitting(self, weeks: set[date]) -> None:
        if new_weeks := sorted(weeks.difference(self._fitting)):
            self._fitting |= dict.fromkeys(
                new_weeks, self._trainer.submit(self._fit_missing, new_weeks)
            )

    def _fit_missing(self, weeks: Sequence[date]) -> None:
        if missing := [
            week for week in weeks if not self._store(week).current_id(self.spark)
        ]:
            for week, tree in zip(
                missing, self._fit([week - RETRAINING_LEAD for week in missing])
            ):
                if tree.nodes:
                    versioned_tree = replace(tree, model_id=int(f"{week:%Y%m%d}"))
                    self._store(week).save(self.spark, versioned_tree)

    def _store(self, week: date) -> ModelStore:
        return ModelStore(f"{self.folder}/models/week={week}")


class BufferedClassifier(DeferredDecisionJob):
    """Buffers each request until its sensor file and KPIs have arrived, then answers it.

    Sensor and KPI data is partitioned by day. Pending requests and answers are partitions of the
    same table, so a single write moves a request between them and it is answered exactly once.
    """

    def __init__(
        self,
        requests_df: DataFrame,
        files_df: DataFrame,
        kpi_loads_df: DataFrame,
        get_model: Callable[[], Tree],
        output_dir: str,
    ):
        readings_df = typed_readings(extract_data_lines(files_df)).selectExpr(
            "*", "int(reading IS NOT NULL) AS readings", "reading AS total"
        )
        arrivals_df = union_arrivals(
            typed_requests(requests_df), readings_df, cast_kpis(kpi_loads_df)
        )
        super().__init__(arrivals_df, output_dir)
        self._model = get_model
        data_schema = f"{_ARRIVAL_SCHEMA}, readings bigint, total double, kpis struct<{_KPI_RECORD_SCHEMA}>"
        self._data = DayPartitionedTable(
            self.spark, f"{output_dir}/arrivals", data_schema
        )
        request_schema = f"{_ARRIVAL_SCHEMA}, {_OUTCOME_SCHEMA}, section string"
        self._requests = MergedTable(
            self.spark, f"{output_dir}/requests", request_schema, F.col("section")
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._requests.has_batch(batch_id):
            return
        with staged(aggregate_arrivals(batch_df, "at", "request_id")) as arrivals_df:
            data_df = arrivals_df.filter("request_id IS NULL").drop("request_id")
            self._data.upsert(
                batch_id, data_df, lambda df: aggregate_arrivals(df, "at")
            )
            requests_df = arrivals_df.filter("request_id IS NOT NULL").drop(
                "readings", "total", "kpis"
            )
            pending_df = self._requests.read(["waiting"]).unionByName(
                requests_df, allowMissingColumns=True
            )
            self._requests.replace(
                batch_id, pending_df.withColumn("section", F.lit("waiting"))
            )

    def settle(self) -> None:
        batches = self._requests.batches
        if not batches or batches[-1].startswith("answered"):
            return
        pending_df = self._requests.read(["waiting"])
        batch_id = f"answered_{batches[-1]}"
        data_df = self._data.read(self._data.partitions_of(pending_df))
        section = F.when(F.col("status").isin("ok", "bad_request"), batch_id).otherwise(
            "waiting"
        )
        outcomes_df = answer_when_ready(pending_df, data_df, self._model()).withColumn(
            "section", section
        )
        self._requests.replace(batch_id, outcomes_df, cleared=["waiting"])

    def result(self) -> DataFrame:
        return self._requests.read().drop("aircraftid", "timeid", "at", "section")


def _week_start(day: date) -> date:
    return day - timedelta(days=day.weekday())
