"""Warehouse KPIs per aircraft-day, which may include duplicate or corrected records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmend.columns import AIRCRAFT_DAY, KPIS

HAS_KEY = "aircraftid IS NOT NULL AND timeid IS NOT NULL"


def cast_kpis(df: DataFrame) -> DataFrame:
    """Cast the KPI columns to double, the type used for all features."""
    return df.withColumns({kpi: F.expr(f"double({kpi})") for kpi in KPIS})


def kpi_versions(utilization: DataFrame) -> DataFrame:
    """Return the distinct KPI versions of each aircraft-day. Training uses all versions."""
    return utilization.filter(HAS_KEY).select(*AIRCRAFT_DAY, *KPIS).distinct()


def latest_record_aggregates() -> list[Column]:
    """Build aggregates for the highest ``record_id`` and that record's KPIs, including nulls."""
    kpi_aggs = [F.max_by(kpi, "record_id").alias(kpi) for kpi in KPIS]
    return [F.max("record_id").alias("record_id"), *kpi_aggs]


def get_latest_kpis(utilization: DataFrame) -> DataFrame:
    """Return the latest record for each aircraft-day. Serving uses only this version."""
    return (
        utilization.filter(HAS_KEY)
        .groupBy(*AIRCRAFT_DAY)
        .agg(*latest_record_aggregates())
    )


def find_conflicting_days(df: DataFrame) -> DataFrame:
    """Find aircraft-days with multiple KPI versions and report each KPI's spread (max - min).

    Differences are computed in the source's numeric types, so decimal hours stay exact.
    """

    def compute_spread(kpi: str) -> Column:
        return F.max(kpi) - F.min(kpi)

    versions = (
        df.filter(HAS_KEY)
        .groupBy(
            *AIRCRAFT_DAY,
            "flighthours",
            F.col("flightcycles").cast("bigint").alias("flightcycles"),
            F.col("delayedminutes").cast("bigint").alias("delayedminutes"),
        )
        .agg(F.count("*").alias("source_rows"), F.max("record_id").alias("record_id"))
    )
    return (
        versions.groupBy(*AIRCRAFT_DAY)
        .agg(
            F.sum("source_rows").alias("source_rows"),
            F.count("*").alias("versions"),
            F.max("record_id").alias("newest_record_id"),
            compute_spread("flighthours").cast("double").alias("hours_spread"),
            compute_spread("flightcycles").alias("cycles_spread"),
            compute_spread("delayedminutes").alias("delay_spread"),
        )
        .filter("versions > 1")
    )
