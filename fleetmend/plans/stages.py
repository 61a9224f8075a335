"""The main pipeline in three stages: build the matrix, train the tree, score the requests.

Stages communicate only through their outputs under ``out``, so each can run independently, in a
separate application or at a later time.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmend.columns import FEATURES
from fleetmend.inputs import Data, Inputs
from fleetmend.models.store import ModelStore
from fleetmend.plans.fleet import Fleet
from fleetmend.plans.labelling import MATRIX_EXPORT, export_matrix
from fleetmend.plans.preparation import TRAINING_ROWS
from fleetmend.plans.serving import ANSWERS, classify_requests
from fleetmend.plans.training import HOLDOUT_METRICS, MODELS, train_maintenance_tree
from fleetmend.sources.folders import Folder
from fleetmend.sources.readers import CsvTable, MissingInputError
from fleetmend.sources.scratch import output_folder
from fleetmend.sources.writers import is_write_complete


def _train(spark: SparkSession, data: Data, out: str) -> DataFrame:
    export = CsvTable(f"{out}/{MATRIX_EXPORT}")
    if not is_write_complete(spark, export.path):
        raise MissingInputError(
            f"there is no matrix in {export.path}; run the matrix stage first"
        )
    report = train_maintenance_tree(spark, {"history_matrix": export}, out)
    if not report.first().train_rows:
        raise MissingInputError(f"there are no usable training rows in {export.path}")
    return report


def _score(spark: SparkSession, data: Data, out: str) -> DataFrame:
    inputs = Inputs.of(spark, data).with_tables(
        model_nodes=ModelStore(f"{out}/{MODELS}")
    )
    return classify_requests(spark, inputs, out)


class Stage(NamedTuple):
    """A pipeline stage: its entry point and the last output it writes."""

    run: Callable[[SparkSession, Data, str], DataFrame]
    last_output: str


STAGES = {
    "matrix": Stage(export_matrix, MATRIX_EXPORT),
    "train": Stage(_train, HOLDOUT_METRICS),
    "score": Stage(_score, ANSWERS),
}


def run_stages(
    spark: SparkSession,
    data: Data,
    out: str,
    stage: str | None = None,
    *,
    resume: bool = False,
) -> dict[str, DataFrame]:
    """Run the named stage, or all three, and return their outputs by stage name.

    With ``resume``, stages whose stored output is up to date are skipped.
    """
    if stage is not None and stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; choose one of {', '.join(STAGES)}")
    skipped = list(_up_to_date_stages(spark, out)) if resume else []
    selected = [stage] if stage else STAGES
    return {
        name: STAGES[name].run(spark, data, str(out))
        for name in selected
        if name not in skipped
    }


def _up_to_date_stages(spark: SparkSession, out: str) -> Iterator[str]:
    """Yield stage names in order until a stage is incomplete or older than its upstream stage."""
    upstream_finished_at = 0
    for name, stage in STAGES.items():
        finished_at = Folder(spark, f"{out}/{stage.last_output}").finished_at()
        if finished_at is None or finished_at < upstream_finished_at:
            return
        upstream_finished_at = finished_at
        yield name


def run_all_stages(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Build the matrix, train and save the tree, then score all requests with that tree."""
    out = output_folder(spark, out)
    run_stages(spark, data, out)
    answers = spark.read.parquet(f"{out}/{ANSWERS}")
    return answers.select("request_id", "status", *FEATURES, "prediction")


def run_stages_separately(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Run each stage separately from upstream outputs, and count its input and output rows."""
    out = output_folder(spark, out)
    outputs = {stage: run_stages(spark, data, out, stage)[stage] for stage in STAGES}
    training_rows = spark.read.parquet(f"{out}/{TRAINING_ROWS}")
    # (stage, DataFrame, predicate for input rows, predicate for output rows)
    count_specs = [
        ("matrix", Fleet(spark, data).sensor_lines(), "true", "false"),
        ("matrix", outputs["matrix"], "false", "true"),
        ("train", training_rows, "true", "reason IS NULL"),
        ("score", outputs["score"], "true", "prediction IS NOT NULL"),
    ]
    counts = (
        df.selectExpr(
            f"'{stage}' AS stage",
            f"count_if({in_predicate}) AS rows_in",
            f"count_if({out_predicate}) AS rows_out",
        )
        for stage, df, in_predicate, out_predicate in count_specs
    )
    return (
        reduce(DataFrame.union, counts)
        .groupBy("stage")
        .agg(F.sum("rows_in").alias("rows_in"), F.sum("rows_out").alias("rows_out"))
    )
