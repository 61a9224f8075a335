"""Run the streaming jobs over stored tables until all available rows are processed.

Use these to backfill a streaming job or to test a change to one. Each job streams its source
tables in place and writes its checkpoints and outputs under ``out``. A rerun resumes from the
checkpoint and processes the files that have arrived since.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetmend.inputs import Data
from fleetmend.operators.matrix import build_daily_features
from fleetmend.operators.readings import daily_totals
from fleetmend.operators.requests import RequestFilter
from fleetmend.operators.sensor_files import extract_data_lines
from fleetmend.plans.fleet import Fleet
from fleetmend.plans.live import StreamingJobFactory
from fleetmend.sources.scratch import materialize, output_folder
from fleetmend.streaming.job import StreamingJob
from fleetmend.streaming.requests import FeatureLookup


def stream_ingest_sensor_files(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Append each incoming sensor file to the typed readings exactly once."""
    return _process_backlog(_create_job_factory(spark, data, out).file_ingestion())


def stream_daily_sensor_mean(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Keep each aircraft's daily sensor mean up to date, however late its readings arrive."""
    return _process_backlog(_create_job_factory(spark, data, out).daily_means())


def stream_closed_daily_means(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Finalize each day's mean two days after it ends; route late readings to a side output."""
    return _process_backlog(_create_job_factory(spark, data, out).closed_daily_means())


def stream_feature_matrix(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Join the sensor reading and KPI streams into an up-to-date feature table for serving."""
    return _process_backlog(_create_job_factory(spark, data, out).feature_table())


def stream_fleet_risk_board(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Maintain each aircraft's latest risk score, rescoring as its readings arrive."""
    return _process_backlog(_create_job_factory(spark, data, out).risk_board())


def stream_label_updates(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Set stored labels to 1 as interruptions are logged, and record when each became known."""
    return _process_backlog(_create_job_factory(spark, data, out).label_updates())


def stream_classify_requests(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Score each incoming request exactly once with the current model."""
    job = _create_job_factory(spark, data, out).classifier(
        _build_feature_lookup(Fleet(spark, data))
    )
    return _process_backlog(job).drop("model_id")


def stream_serve_while_retraining(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Serve requests while retraining the tree weekly, switching models without downtime.

    Returns the responses, each with the ``model_id`` for the week of its request.
    """
    job = _create_job_factory(spark, data, out).retraining_classifier(
        _build_feature_lookup(Fleet(spark, data))
    )
    return _process_backlog(job)


def stream_answer_when_ready(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Buffer requests that arrive before their data, and score each once its data is available."""
    return _process_backlog(_create_job_factory(spark, data, out).waiting_classifier())


def _create_job_factory(
    spark: SparkSession, data: Data, out: str | None
) -> StreamingJobFactory:
    return StreamingJobFactory(spark, data, output_folder(spark, out), backlog=True)


def _process_backlog(job: StreamingJob) -> DataFrame:
    job.run()
    return job.result()


def _build_feature_lookup(fleet: Fleet) -> FeatureLookup:
    """Parse the sensor files once per run, so each batch reads only its requested aircraft-days."""
    lines = extract_data_lines(fleet.sensor_files())
    totals = materialize(daily_totals(lines).sort("timeid", "aircraftid"))

    def lookup_features(requests: DataFrame) -> DataFrame:
        request_filter = RequestFilter(requests)
        return build_daily_features(
            request_filter.days(totals), request_filter.days(fleet.kpi_records())
        )

    return lookup_features
