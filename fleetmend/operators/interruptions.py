"""Filter unscheduled interruptions and match them to the days that precede them.

Two approaches avoid a per-aircraft cross join of days and interruptions. ``with_next_start`` finds
each day's next interruption with a window over the aircraft's timeline. ``explode_warning_days``
expands each interruption into the few days leading up to it, for use in an equi-join.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmend.functions.dates import truncate_to_day, explode_day_offsets
from fleetmend.label_rule import LabelRule


def filter_unscheduled(log_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return log entries of the given kinds that have a non-null subsystem.

    Adds ``aircraftid`` and ``start_day``. Entries where either is null are kept.
    """
    return log_df.filter(
        _is_exact_match("kind", *kinds) & F.isnotnull("subsystem")
    ).withColumns(
        {
            "aircraftid": F.col("aircraftregistration"),
            "start_day": truncate_to_day("starttime"),
        }
    )


def filter_qualifying(log_df: DataFrame, rule: LabelRule) -> DataFrame:
    """Return the unscheduled entries that match the label rule."""
    return filter_unscheduled(log_df, rule.kinds).filter(
        _is_exact_match("subsystem", rule.subsystem)
    )


def get_distinct_start_days(interruptions: DataFrame) -> DataFrame:
    """Return distinct ``aircraftid, start_day`` pairs, excluding null aircraft IDs."""
    with_aircraft_id = interruptions.filter("aircraftid IS NOT NULL")
    return with_aircraft_id.select("aircraftid", "start_day").distinct()


def explode_days_around(
    interruptions: DataFrame, min_offset: int, max_offset: int
) -> DataFrame:
    """Explode each interruption by ``day_offset`` from its start, with that date as ``timeid``."""
    return interruptions.withColumn(
        "day_offset", explode_day_offsets(min_offset, max_offset)
    ).withColumn("timeid", F.date_add("start_day", "day_offset"))


def explode_warning_days(interruptions: DataFrame, horizon_days: int) -> DataFrame:
    """Explode each interruption into its start day and the ``horizon_days`` days before it."""
    return explode_days_around(interruptions, -horizon_days, 0)


def with_next_start(aircraft_days: DataFrame, interruptions: DataFrame) -> DataFrame:
    """Add ``next_day``, ``days_ahead`` and ``ever_interrupted`` to unique aircraft-day rows.

    Each window partition has at most two rows per calendar day, regardless of the number of
    underlying readings and log entries, so an aircraft always fits in a single task.
    """
    starts = get_distinct_start_days(interruptions).selectExpr(
        "*", "start_day AS timeid", "true AS is_start"
    )
    desc_window = Window.partitionBy("aircraftid").orderBy(
        F.desc("timeid"), F.desc("is_start")
    )
    lookahead_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        aircraft_days.unionByName(starts, allowMissingColumns=True)
        .select(
            "*",
            F.min("start_day").over(lookahead_window).alias("next_day"),
            (F.count("is_start").over(full_window) > 0).alias("ever_interrupted"),
        )
        .filter("is_start IS NULL")
        .select(
            *aircraft_days.columns,
            "next_day",
            F.datediff("next_day", "timeid").alias("days_ahead"),
            "ever_interrupted",
        )
    )


def _is_exact_match(column: str, *allowed_values: str) -> Column:
    """Check whether the column equals one of ``allowed_values``, byte for byte.

    A database collation may ignore case or trailing spaces, so only a prefix filter is pushed
    down to the source. Spark runs the exact comparison on the remaining rows.
    """
    value = F.col(column)
    matches_prefix = reduce(or_, map(value.startswith, allowed_values))
    return matches_prefix & value.cast("binary").isin(*map(str.encode, allowed_values))
