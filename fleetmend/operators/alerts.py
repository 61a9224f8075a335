"""Fleet reports derived from daily scores: risk rankings, alert episodes and lead times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmend.columns import AIRCRAFT_DAY, LABEL
from fleetmend.operators.interruptions import explode_warning_days
from fleetmend.operators.matrix import with_label

WORK_LIST_LENGTH = 10


def rank_daily_risk(scores: DataFrame, top_n: int = WORK_LIST_LENGTH) -> DataFrame:
    """Return each day's ``top_n`` aircraft by probability, with the fleet-wide alert count."""
    # Spark applies the top-N limit within each task before shuffling rows by day.
    risk_window = Window.partitionBy("timeid").orderBy(
        F.desc("probability"), "aircraftid"
    )
    top_scores = scores.withColumn("place", F.row_number().over(risk_window)).filter(
        f"place <= {top_n}"
    )
    alert_counts = scores.groupBy("timeid").agg(
        F.sum("prediction").alias("fleet_alerts")
    )
    return top_scores.join(alert_counts, "timeid").select(
        "timeid", "place", "aircraftid", "probability", "prediction", "fleet_alerts"
    )


def find_alert_episodes(
    scores: DataFrame, interruptions: DataFrame, horizon_days: int
) -> DataFrame:
    """Group consecutive daily alerts into episodes, ``confirmed`` if any alert is a true positive.

    Each aircraft's window partition holds at most one row per calendar day.
    """
    alerts = with_label(scores.filter("prediction = 1"), interruptions, horizon_days)
    alert_no = F.row_number().over(Window.partitionBy("aircraftid").orderBy("timeid"))
    return (
        alerts.withColumn("run", F.unix_date("timeid") - alert_no)
        .groupBy("aircraftid", "run")
        .agg(
            F.min("timeid").alias("first_day"),
            F.max("timeid").alias("last_day"),
            F.count("*").cast("int").alias("alert_days"),
            F.max("probability").alias("peak_probability"),
            (F.max(LABEL) == 1).alias("confirmed"),
        )
        .drop("run")
    )


def compute_lead_times(
    scores: DataFrame, interruptions: DataFrame, horizon_days: int
) -> DataFrame:
    """Compute the alert count and lead time within the horizon per aircraft interruption day."""
    events = (
        interruptions.dropna(subset=["aircraftid", "start_day"])
        .groupBy("aircraftid", "start_day")
        .agg(F.count("*").alias("entries"))
    )
    is_alert = F.col("prediction") == 1
    return (
        explode_warning_days(events, horizon_days)
        .join(scores, AIRCRAFT_DAY, "left")
        .groupBy("aircraftid", "start_day", "entries")
        .agg(
            F.count("prediction").cast("int").alias("scored_days"),
            F.count_if(is_alert).cast("int").alias("alert_days"),
            F.max(F.when(is_alert, -F.col("day_offset"))).alias("lead_days"),
        )
    )
