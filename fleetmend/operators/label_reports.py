"""Reports for choosing the label's horizon and subsystem, and for checking data coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmend.columns import AIRCRAFT_DAY, KPIS, LABEL
from fleetmend.functions.metrics import sum_if
from fleetmend.operators.interruptions import (
    explode_days_around,
    get_distinct_start_days,
    explode_warning_days,
    with_next_start,
)
from fleetmend.operators.joins import join_lookup
from fleetmend.operators.matrix import with_label
from fleetmend.operators.utilization import kpi_versions
from fleetmend.sources.scratch import materialize

HORIZONS = (0, 1, 3, 7, 14, 30)
LEAD_UP_DAYS = (-14, 7)

# Additive metrics: matrix row count, count of rows with a sensor mean, and sum of those means.
_AMOUNT_COLUMNS = ("matrix_rows", "measured", "total")


def balance_by_horizon(
    daily_means: DataFrame,
    utilization: DataFrame,
    interruptions: DataFrame,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Count the training matrix rows and aircraft that each horizon would label positive."""
    aircraft_days = with_next_start(
        _matrix_days(daily_means, utilization), interruptions
    )
    aircraft_counts = (
        aircraft_days.filter("ever_interrupted")
        .groupBy("aircraftid")
        .agg(
            F.sum("matrix_rows").alias("matrix_rows"),
            *(
                sum_if(F.col("days_ahead") <= horizon, "matrix_rows").alias(
                    f"within_{horizon}"
                )
                for horizon in horizons
            ),
        )
    )
    balances = [
        F.struct(
            F.lit(horizon).alias("horizon_days"),
            F.expr("coalesce(sum(matrix_rows), 0)").alias("matrix_rows"),
            F.expr(f"coalesce(sum(within_{horizon}), 0)").alias("positives"),
            F.expr(f"count_if(within_{horizon} > 0)").alias("positive_aircraft"),
        )
        for horizon in horizons
    ]
    return (
        aircraft_counts.agg(F.array(*balances).alias("balances"))
        .select(F.inline("balances"))
        .withColumn("positive_share", F.try_divide("positives", "matrix_rows"))
    )


def balance_by_subsystem(
    daily_means: DataFrame,
    utilization: DataFrame,
    interruptions: DataFrame,
    horizon_days: int,
) -> DataFrame:
    """Compute the matrix size, positive count and per-class sensor means for each ``subsystem``.

    The matrices are never built. Positives come from a subsystem's warning days, and negatives
    are the totals for its aircraft minus those positives. Sums are bucketed by order of
    magnitude to avoid catastrophic cancellation when an outlier is subtracted.
    """
    aircraft_days = materialize(
        _matrix_days(daily_means, utilization).selectExpr(
            *AIRCRAFT_DAY,
            "floor(log10(abs(sensorvalue) + 1) / 3) AS magnitude",
            "matrix_rows",
            "if(sensorvalue IS NULL, 0, matrix_rows) AS measured",
            "coalesce(sensorvalue * matrix_rows, 0) AS total",
        )
    )
    combined = _aggregate_affected_aircraft(aircraft_days, interruptions).unionByName(
        _aggregate_positive_days(aircraft_days, interruptions, horizon_days),
        allowMissingColumns=True,
    )
    metrics = [
        column
        for column in combined.columns
        if column not in ("subsystem", "magnitude")
    ]
    return (
        combined.groupBy("subsystem", "magnitude")
        .agg(
            *(F.expr(f"coalesce(sum({column}), 0)").alias(column) for column in metrics)
        )
        .selectExpr(
            "*",
            "measured - positive_measured AS negative_measured",
            "if(measured > positive_measured, total - positive_total, 0) AS negative_total",
        )
        .groupBy("subsystem")
        .agg(
            F.sum("aircraft").alias("aircraft"),
            F.sum("matrix_rows").alias("matrix_rows"),
            F.sum("positive_matrix_rows").alias("positives"),
            *(
                F.try_divide(F.sum(f"{label}_total"), F.sum(f"{label}_measured")).alias(
                    f"{label}_sensor_mean"
                )
                for label in ("positive", "negative")
            ),
        )
    )


def coverage_by_aircraft(
    daily_means: DataFrame,
    utilization: DataFrame,
    interruptions: DataFrame,
    horizon_days: int,
) -> DataFrame:
    """Report, per aircraft, how much data each source has and how much reaches the matrix."""
    has_all_kpis = " AND ".join(f"{kpi} IS NOT NULL" for kpi in KPIS)
    kpi_days = (
        utilization.select(*AIRCRAFT_DAY, *KPIS)
        .distinct()
        .groupBy(*AIRCRAFT_DAY)
        .agg(
            F.count("*").alias("versions"),
            F.count_if(F.expr(has_all_kpis)).alias("complete"),
        )
    )
    aircraft_days = with_label(daily_means, interruptions, horizon_days).join(
        kpi_days, AIRCRAFT_DAY, "full"
    )
    interruption_flags = interruptions.selectExpr(
        "aircraftid", "true AS is_interruption"
    )
    has_sensor = F.isnotnull(LABEL)

    def count_matrix_rows(condition, count_column: str):
        return F.when(
            F.count("is_interruption") > 0, sum_if(condition, count_column)
        ).otherwise(0)

    return (
        aircraft_days.unionByName(interruption_flags, allowMissingColumns=True)
        .filter("aircraftid IS NOT NULL")
        .groupBy("aircraftid")
        .agg(
            F.count_if(has_sensor).alias("sensor_days"),
            F.count_if(F.isnotnull("versions") & F.isnotnull("timeid")).alias(
                "kpi_days"
            ),
            F.count_if(F.isnotnull("versions") & has_sensor).alias("matched_days"),
            F.count("is_interruption").alias("interruptions"),
            count_matrix_rows(has_sensor, "versions").alias("matrix_rows"),
            count_matrix_rows(F.isnotnull("sensorvalue"), "complete").alias(
                "complete_rows"
            ),
            count_matrix_rows(F.col(LABEL) == 1, "versions").alias("positives"),
        )
    )


def pre_interruption_profile(
    daily_means: DataFrame,
    interruptions: DataFrame,
    offsets: tuple[int, int] = LEAD_UP_DAYS,
) -> DataFrame:
    """Summarize daily sensor means by day offset from the start of an interruption."""
    sensor_days = daily_means.filter("sensorvalue IS NOT NULL")
    return (
        explode_days_around(get_distinct_start_days(interruptions), *offsets)
        .join(sensor_days, AIRCRAFT_DAY)
        .groupBy("day_offset")
        .agg(
            F.count("*").alias("pairs"),
            F.count_distinct("aircraftid").alias("aircraft"),
            F.avg("sensorvalue").alias("mean_value"),
            F.min("sensorvalue").alias("min_value"),
            F.max("sensorvalue").alias("max_value"),
        )
    )


def _matrix_days(daily_means: DataFrame, utilization: DataFrame) -> DataFrame:
    """Return one row per aircraft-day in the matrix, with its row count as ``matrix_rows``."""
    matrix_rows = F.count("*").alias("matrix_rows")
    version_counts = kpi_versions(utilization).groupBy(*AIRCRAFT_DAY).agg(matrix_rows)
    return daily_means.select(*AIRCRAFT_DAY, "sensorvalue").join(
        version_counts, AIRCRAFT_DAY
    )


def _aggregate_affected_aircraft(
    aircraft_days: DataFrame, interruptions: DataFrame
) -> DataFrame:
    """Sum the metrics over all days of the affected aircraft, per subsystem and magnitude.

    Each aircraft's collected list has one entry per magnitude, at most about 100 for doubles.
    """
    aircraft_totals = (
        aircraft_days.groupBy("aircraftid", "magnitude")
        .agg(*(F.sum(metric).alias(metric) for metric in _AMOUNT_COLUMNS))
        .groupBy("aircraftid")
        .agg(
            F.collect_list(F.struct("magnitude", *_AMOUNT_COLUMNS)).alias(
                "by_magnitude"
            )
        )
    )
    affected_aircraft = interruptions.select("subsystem", "aircraftid").distinct()
    return (
        join_lookup(affected_aircraft, aircraft_totals, ["aircraftid"])
        .select("subsystem", F.posexplode("by_magnitude").alias("place", "sums"))
        .groupBy("subsystem", "sums.magnitude")
        .agg(
            F.count_if(F.col("place") == 0).alias("aircraft"),
            *(F.sum(f"sums.{metric}").alias(metric) for metric in _AMOUNT_COLUMNS),
        )
    )


def _aggregate_positive_days(
    aircraft_days: DataFrame, interruptions: DataFrame, horizon_days: int
) -> DataFrame:
    """Sum the metrics over days that would be labelled positive, per subsystem and magnitude."""
    warning_days = (
        explode_warning_days(interruptions, horizon_days)
        .select("subsystem", *AIRCRAFT_DAY)
        .distinct()
    )
    return (
        join_lookup(warning_days, aircraft_days, AIRCRAFT_DAY)
        .groupBy("subsystem", "magnitude")
        .agg(*(F.sum(metric).alias(f"positive_{metric}") for metric in _AMOUNT_COLUMNS))
    )
