"""Build the training matrix of daily sensor means, KPIs and labels per aircraft-day."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmend.columns import AIRCRAFT_DAY, FEATURES, LABEL, MATRIX_COLUMNS
from fleetmend.functions.dates import date_literal
from fleetmend.operators.interruptions import with_next_start
from fleetmend.operators.joins import join_lookup
from fleetmend.operators.readings import add_totals
from fleetmend.operators.utilization import (
    HAS_KEY,
    kpi_versions,
    latest_record_aggregates,
)


def with_sensor_mean(utilization: DataFrame, daily_means: DataFrame) -> DataFrame:
    """Join KPI rows to their daily ``sensorvalue``, dropping days without sensor lines."""
    return join_lookup(
        utilization, daily_means.select(*AIRCRAFT_DAY, "sensorvalue"), AIRCRAFT_DAY
    )


def with_label(
    aircraft_days: DataFrame, interruptions: DataFrame, horizon_days: int
) -> DataFrame:
    """Add the label and ``ever_interrupted`` to unique aircraft-day rows.

    The label is 1 if an interruption starts 0 to ``horizon_days`` days later, else 0.
    """
    label = F.when(F.col("days_ahead") <= horizon_days, 1).otherwise(0).alias(LABEL)
    return with_next_start(aircraft_days, interruptions).select(
        *aircraft_days.columns, label, "ever_interrupted"
    )


def whole_fleet_matrix(
    daily_means: DataFrame,
    utilization: DataFrame,
    interruptions: DataFrame,
    horizon_days: int,
) -> DataFrame:
    """Build one labelled row per aircraft-day and KPI version, including ``ever_interrupted``.

    Labels are computed before the KPI join, while there is still one row per aircraft-day.
    """
    labelled_days = with_label(
        daily_means.select(*AIRCRAFT_DAY, "sensorvalue"), interruptions, horizon_days
    )
    matrix = join_lookup(kpi_versions(utilization), labelled_days, AIRCRAFT_DAY)
    return matrix.select(*MATRIX_COLUMNS, "ever_interrupted")


def training_matrix(
    daily_means: DataFrame,
    utilization: DataFrame,
    interruptions: DataFrame,
    horizon_days: int,
) -> DataFrame:
    """Build labelled rows for aircraft with any interruption, even one with a null start time."""
    fleet_matrix = whole_fleet_matrix(
        daily_means, utilization, interruptions, horizon_days
    )
    return fleet_matrix.filter("ever_interrupted").select(*MATRIX_COLUMNS)


def label_known_before(cutoff_date: date, horizon_days: int) -> Column:
    """Check whether a row's label window ended before ``cutoff_date``."""
    return F.col("timeid") < F.date_sub(date_literal(cutoff_date), horizon_days)


def filter_complete_rows(df: DataFrame) -> DataFrame:
    """Drop rows that are missing any of the four features."""
    return df.dropna(subset=FEATURES)


def current_features(updates: DataFrame) -> DataFrame:
    """Aggregate daily totals and KPI records to a sensor mean and latest KPIs per aircraft-day."""
    return add_totals(updates.filter(HAS_KEY), *latest_record_aggregates())


def build_daily_features(totals: DataFrame, kpi_records: DataFrame) -> DataFrame:
    """Build features for every aircraft-day in either input, using one aggregation and no join."""
    return current_features(totals.unionByName(kpi_records, allowMissingColumns=True))


def get_scorable_days(totals: DataFrame, kpi_records: DataFrame) -> DataFrame:
    """Return the aircraft-days whose sensor mean and latest KPIs provide all four features."""
    return filter_complete_rows(
        build_daily_features(totals, kpi_records).select(*AIRCRAFT_DAY, *FEATURES)
    )
