"""Sensor line parsing, daily means, and summaries by flight, aircraft and day.

Each line has ``aircraftid``, ``date_text`` and ``value_text``. Sensor lines are by far the largest
table. All aggregations here combine them map-side before the shuffle, so an aircraft with a large
share of the lines does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmend.columns import AIRCRAFT_DAY, LINE_COLUMNS
from fleetmend.functions.parsing import (
    finite_number,
    leading_day,
    evaluate_once,
    without_time,
)
from fleetmend.operators.joins import join_lookup
from fleetmend.sources.scratch import materialize

TYPED_LINE_SCHEMA = (
    "file_id bigint, line_no int, aircraftid string, timeid date, reading double, "
    "landed_at timestamp_ntz"
)

# Theta sketches with 2^14 entries are exact up to that size, with about 0.8% error beyond it.
_SKETCH_SIZE_LOG2 = 14
_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
_PERCENTILE_ACCURACY = 500


def typed_readings(lines: DataFrame) -> DataFrame:
    """Parse ``date_text`` into ``timeid`` and ``value_text`` into ``reading``, null if invalid."""
    parsed_cols = evaluate_once(
        timeid=leading_day("date_text"), reading=finite_number("value_text")
    )
    return lines.select("*", parsed_cols)


def aggregate_by_day(
    lines: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate lines with a valid date by ``keys`` and ``timeid``.

    Aggregates can reference ``reading``, the parsed numeric value. Lines are grouped by their date
    string, so the date is parsed once per group rather than once per line.
    """
    return (
        lines.withColumn("reading", finite_number("value_text"))
        .groupBy(*keys, without_time("date_text").alias("day_text"))
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregates.items()))
        .select(*keys, evaluate_once(timeid=leading_day("day_text")), *aggregates)
        .filter("timeid IS NOT NULL")
    )


def daily_totals(lines: DataFrame, *extra_keys: str, **further: Column) -> DataFrame:
    """Compute the count (``readings``), sum (``total``) and extra aggregates per aircraft-day.

    The mean, ``sensorvalue``, is null when there are no readings. The sum is kept alongside it so
    that results from different batches can be merged.
    """
    base_aggs = {"readings": F.count("reading"), "total": F.sum("reading")}
    return _with_mean(
        aggregate_by_day(lines, ["aircraftid", *extra_keys], **base_aggs, **further)
    )


def add_totals(totals: DataFrame, *further: Column) -> DataFrame:
    """Merge partial daily totals into one row per aircraft-day, with any extra aggregates."""
    sum_exprs = (F.sum(column).alias(column) for column in ("readings", "total"))
    return _with_mean(totals.groupBy(*AIRCRAFT_DAY).agg(*sum_exprs, *further))


def daily_means(lines: DataFrame) -> DataFrame:
    """Return ``aircraftid, timeid, readings, sensorvalue`` per aircraft-day with sensor lines."""
    return daily_totals(lines).drop("total")


def combined_daily_means(
    training_lines: DataFrame, runtime_lines: DataFrame
) -> DataFrame:
    """Compute daily means across training and runtime lines, with a reading count per source."""
    all_lines = training_lines.selectExpr(*LINE_COLUMNS, "true AS training").union(
        runtime_lines.selectExpr(*LINE_COLUMNS, "false AS training")
    )
    return aggregate_by_day(
        all_lines,
        ["aircraftid"],
        training_readings=F.expr("count(reading) FILTER (WHERE training)"),
        runtime_readings=F.expr("count(reading) FILTER (WHERE NOT training)"),
        sensorvalue=F.avg("reading"),
    )


def flight_summaries(lines: DataFrame) -> DataFrame:
    """Summarize each flight's readings and add the aircraft's daily mean on its start date."""
    min_max_aggs = {"min_value": F.min("reading"), "max_value": F.max("reading")}
    flight_days = materialize(
        daily_totals(lines, "file_id", **min_max_aggs).filter("readings > 0")
    )
    flight_stats = flight_days.groupBy("file_id", "aircraftid").agg(
        F.min("timeid").alias("first_day"),
        F.max("timeid").alias("last_day"),
        F.sum("readings").alias("readings"),
        (F.sum("total") / F.sum("readings")).alias("mean_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
    day_means = add_totals(flight_days).selectExpr(
        "aircraftid", "timeid AS first_day", "sensorvalue AS day_mean"
    )
    return join_lookup(flight_stats, day_means, ["aircraftid", "first_day"])


def fleet_activity(lines: DataFrame) -> DataFrame:
    """Count lines per day, with approximate distinct counts of aircraft and flights."""

    def estimate_distinct_count(column: str) -> Column:
        sketch = F.theta_sketch_agg(F.xxhash64(column), _SKETCH_SIZE_LOG2)
        return F.theta_sketch_estimate(sketch)

    return aggregate_by_day(
        lines,
        [],
        line_count=F.count("*"),
        aircraft=estimate_distinct_count("aircraftid"),
        flights=estimate_distinct_count("file_id"),
    )


def reading_percentiles(lines: DataFrame) -> DataFrame:
    """Compute approximate p5, p50 and p95 per aircraft over readings with a valid date."""
    percentiles = F.percentile_approx(
        "reading", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        typed_readings(lines)
        .dropna(subset=["timeid", "reading"])
        .groupBy("aircraftid")
        .agg(F.count("*").alias("readings"), percentiles.alias("percentiles"))
        .select(
            "aircraftid",
            "readings",
            *(
                F.col("percentiles")[i].alias(name)
                for i, name in enumerate(_PERCENTILES)
            ),
        )
    )


def _with_mean(totals: DataFrame) -> DataFrame:
    return totals.withColumn("sensorvalue", F.try_divide("total", "readings"))
