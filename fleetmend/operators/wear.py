"""Historical features per aircraft and monthly fault rates per subsystem."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmend.columns import AIRCRAFT_DAY, LABEL
from fleetmend.functions.dates import truncate_to_month
from fleetmend.operators.utilization import HAS_KEY, get_latest_kpis

RECENT_DAYS = 7
BASELINE_DAYS = 28
LOOKBACK_MONTHS = 3
RATE_UNIT_HOURS = 1000


def history_features(
    daily_means: DataFrame,
    kpi_records: DataFrame,
    interruptions: DataFrame,
    horizon_days: int,
) -> DataFrame:
    """Compute recent and baseline means, wear and the label per aircraft-day with sensor lines.

    Wear is measured in days and flight hours since the last interruption. The three sources are
    unioned and aggregated to one row per aircraft-day, which avoids a join and keeps each
    aircraft's window partition small enough for one task. Only the label uses future data.
    """
    start_days = interruptions.selectExpr(
        "aircraftid", "start_day AS timeid", "start_day"
    )
    timeline = (
        daily_means.unionByName(kpi_records, allowMissingColumns=True)
        .unionByName(start_days, allowMissingColumns=True)
        .filter(HAS_KEY)
        .groupBy(*AIRCRAFT_DAY)
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("readings", "sensorvalue", "start_day")
            ),
            F.zeroifnull(F.max_by("flighthours", "record_id")).alias("hours"),
        )
    )
    aircraft_window = Window.partitionBy("aircraftid").orderBy(F.unix_date("timeid"))
    recent_window = aircraft_window.rangeBetween(1 - RECENT_DAYS, 0)
    baseline_window = aircraft_window.rangeBetween(
        1 - RECENT_DAYS - BASELINE_DAYS, -RECENT_DAYS
    )
    history_window = aircraft_window.rangeBetween(Window.unboundedPreceding, -1)
    horizon_window = aircraft_window.rangeBetween(0, horizon_days)
    wear_hours = F.sum("hours").over(
        Window.partitionBy("aircraftid", "last_start").orderBy("timeid")
    )
    return (
        timeline.withColumn("last_start", F.max("start_day").over(history_window))
        .select(
            *AIRCRAFT_DAY,
            "readings",
            "sensorvalue",
            F.avg("sensorvalue").over(recent_window).alias("week_mean"),
            F.avg("sensorvalue").over(baseline_window).alias("baseline_mean"),
            F.datediff("timeid", "last_start").alias("days_since"),
            F.when(F.isnotnull("last_start"), wear_hours).alias("hours_since"),
            (F.count("start_day").over(horizon_window) > 0).cast("int").alias(LABEL),
        )
        .filter("readings IS NOT NULL")
        .drop("readings")
    )


def fault_rates(kpi_records: DataFrame, interruptions: DataFrame) -> DataFrame:
    """Compute interruptions per 1,000 flight hours by subsystem for each month the fleet flew.

    ``earlier_rate`` covers the previous three months. The list of months is small, so it is
    collected into one array and exploded per subsystem to include months with no interruptions.
    """
    monthly_hours = (
        get_latest_kpis(kpi_records)
        .groupBy(truncate_to_month("timeid").alias("month_start"))
        .agg(F.sum("flighthours").cast("double").alias("fleet_hours"))
        .filter("fleet_hours > 0")
    )
    counts = F.struct(
        F.sum("count").alias("interruptions"), F.count("*").alias("aircraft")
    )
    month_counts = F.try_element_at("by_month", "month_start")
    month_idx = F.year("month_start") * 12 + F.month("month_start")
    lookback = (
        Window.partitionBy("subsystem")
        .orderBy(month_idx)
        .rangeBetween(-LOOKBACK_MONTHS, -1)
    )
    prior_interruptions, prior_hours = (
        F.sum(column).over(lookback) for column in ("interruptions", "fleet_hours")
    )
    return (
        interruptions.select("subsystem", "aircraftid", "starttime")
        .dropna()
        .distinct()
        .groupBy(
            "subsystem", truncate_to_month("starttime").alias("month"), "aircraftid"
        )
        .count()
        .groupBy("subsystem", "month")
        .agg(counts.alias("counts"))
        .groupBy("subsystem")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "counts"))).alias(
                "by_month"
            )
        )
        .withColumn("months", monthly_hours.agg(F.collect_list(F.struct("*"))).scalar())
        .select("subsystem", "by_month", F.inline("months"))
        .withColumns(
            {
                name: F.zeroifnull(month_counts[name])
                for name in ("interruptions", "aircraft")
            }
        )
        .withColumn(
            "rate", RATE_UNIT_HOURS * F.col("interruptions") / F.col("fleet_hours")
        )
        .withColumn("earlier_rate", RATE_UNIT_HOURS * prior_interruptions / prior_hours)
        .drop("by_month")
    )
