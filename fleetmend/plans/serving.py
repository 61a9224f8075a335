"""Jobs that serve prediction requests and batch-score the fleet with the current model."""

from pyspark.sql import DataFrame, SparkSession

from fleetmend.columns import AIRCRAFT_DAY, FEATURES
from fleetmend.inputs import Data
from fleetmend.operators import alerts, requests
from fleetmend.operators.sensor_files import extract_data_lines
from fleetmend.plans.fleet import Fleet
from fleetmend.sources.scratch import output_folder
from fleetmend.sources.writers import write_table

ANSWERS = "answers"


def lookup_requested_kpis(spark: SparkSession, data: Data) -> DataFrame:
    """Read only the KPI rows for the requested aircraft and days from the source."""
    fleet = Fleet(spark, data)
    return requests.requested_kpis(fleet.requests(), fleet.utilization("record_id"))


def request_features(spark: SparkSession, data: Data) -> DataFrame:
    """Validate each request and look up its four features, reporting any missing data."""
    features_df = _requests_with_features(Fleet(spark, data))
    return features_df.select("request_id", *AIRCRAFT_DAY, "status", *FEATURES)


def classify_requests(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Classify each requested aircraft-day, or report which data is missing.

    Writes the responses and their input features to ``answers``.
    """
    tree = Fleet(spark, data).current_tree()
    answers = requests.with_answer(request_features(spark, data), tree)
    stored_df = write_table(answers, f"{output_folder(spark, out)}/{ANSWERS}")
    return stored_df.select(requests.ANSWER_COLUMNS)


def explain_request_predictions(spark: SparkSession, data: Data) -> DataFrame:
    """Explain each prediction by its decision path through the current tree."""
    tree = Fleet(spark, data).current_tree()
    return requests.explain_predictions(request_features(spark, data), tree)


def request_outcomes_daily(spark: SparkSession, data: Data) -> DataFrame:
    """Report per day how many requests were answered or raised an alert, and why others failed."""
    fleet = Fleet(spark, data)
    tree = fleet.current_tree()
    features_df = _requests_with_features(fleet, "requested_at")
    return requests.daily_outcomes(requests.with_answer(features_df, tree))


def replay_requests_as_asked(spark: SparkSession, data: Data) -> DataFrame:
    """Compare each request's point-in-time prediction with the one from complete data."""
    fleet = Fleet(spark, data)
    tree = fleet.current_tree()
    requests_df = fleet.requests("requested_at")
    request_filter = requests.RequestFilter(requests_df)
    files = request_filter.files(fleet.sensor_files("landed_at"))
    kpi_loads = request_filter.days(fleet.utilization("record_id", "loaded_at"))
    return requests.answer_as_of_and_latest(
        requests_df, extract_data_lines(files), kpi_loads, tree
    )


def score_fleet_days(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Score every aircraft-day of the fleet's history and write the result to ``fleet_scores``."""
    scores = Fleet(spark, data).scores()
    return write_table(scores, f"{output_folder(spark, out)}/fleet_scores")


def daily_riskiest_aircraft(spark: SparkSession, data: Data) -> DataFrame:
    """List each day's ten aircraft most likely to need maintenance, to prioritize work."""
    return alerts.rank_daily_risk(Fleet(spark, data).scores())


def alert_episodes(spark: SparkSession, data: Data) -> DataFrame:
    """Merge consecutive alert days into episodes, and tell which an interruption confirmed."""
    fleet = Fleet(spark, data)
    return alerts.find_alert_episodes(
        fleet.scores(), fleet.interruptions(), fleet.horizon_days
    )


def warning_lead_times(spark: SparkSession, data: Data) -> DataFrame:
    """Report whether the current model would have predicted each interruption, and how early."""
    fleet = Fleet(spark, data)
    return alerts.compute_lead_times(
        fleet.scores(), fleet.interruptions(), fleet.horizon_days
    )


def _requests_with_features(fleet: Fleet, *extra_columns: str) -> DataFrame:
    requests_df = fleet.requests(*extra_columns)
    return requests.with_features(requests_df, fleet.days_for(requests_df))
