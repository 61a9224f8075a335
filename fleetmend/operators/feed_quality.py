"""Data quality checks for late, duplicate, misspelled and missing data that fails no other job."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmend.columns import AIRCRAFT_DAY
from fleetmend.functions.dates import MIN_PARTITION_DATE, date_literal
from fleetmend.functions.parsing import aircraft_of_file
from fleetmend.operators.joins import join_lookup
from fleetmend.sources.scratch import materialize

_COPY_SUFFIX_PATTERN = r"_\d+(?=\.\w{3}$)"


def compute_delay_distribution(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count and cumulative arrival share per source and ``delay_days``.

    Each source provides ``row_count`` by event date (``timeid``) and arrival date (``arrived_on``).
    Rows from a clock that was clearly reset or running ahead are counted under a null delay and
    have a null share. The window contains only one row per distinct delay.
    """
    delay = F.datediff("arrived_on", "timeid")
    is_plausible = (F.col("timeid") >= date_literal(MIN_PARTITION_DATE)) & (delay >= -1)
    window = Window.partitionBy("source", F.isnull("delay_days"))
    cumulative, total = (
        F.sum("row_count").over(w) for w in (window.orderBy("delay_days"), window)
    )
    return (
        _union_sources(sources)
        .filter("timeid IS NOT NULL")
        .groupBy("source", F.when(is_plausible, delay).alias("delay_days"))
        .agg(F.sum("row_count").alias("row_count"))
        .withColumn(
            "arrived_share", F.when(F.isnotnull("delay_days"), cumulative / total)
        )
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find files with the same aircraft and content as an earlier file, and name the original.

    Aircraft are matched ignoring case and file name suffixes such as ``_2``. Other jobs treat these
    variants as different aircraft, so daily means do not double-count them; see ``counts_twice``.
    Files are compared by digest to avoid shuffling their contents.
    """
    digests = materialize(
        files.withColumn(
            "plain_name", F.regexp_replace("file_name", _COPY_SUFFIX_PATTERN, "")
        ).select(
            "file_name",
            F.struct("landed_at", "file_name").alias("landing"),
            aircraft_of_file("file_name").alias("aircraftid"),
            F.upper(aircraft_of_file("plain_name")).alias("meant"),
            F.unhex(F.sha2("file_text", 256)).alias("digest"),
        )
    )
    window = Window.partitionBy("meant", "digest")
    join_keys = ["meant", "digest", "aircraftid"]
    duplicate_groups = (
        digests.groupBy(*join_keys)
        .agg(F.min("landing").alias("first_as_read"), F.count("*").alias("copies"))
        .withColumns(
            {
                "first": F.min("first_as_read").over(window),
                "copies": F.sum("copies").over(window),
            }
        )
        .filter("copies > 1")
    )
    return (
        join_lookup(digests, duplicate_groups, join_keys)
        .filter("landing != first")
        .selectExpr(
            "file_name",
            "aircraftid",
            "first.file_name AS copy_of",
            "copies",
            "landing != first_as_read AS counts_twice",
        )
    )


def find_unknown_registrations(
    known_aircraft: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rows per source for each registration missing from ``known_aircraft``.

    ``meant`` is the known registration that matches after trimming and uppercasing, if any.
    """
    fleet = materialize(known_aircraft.select("aircraftid").distinct())
    unmatched = (
        _union_sources(sources)
        .filter("aircraftid IS NOT NULL")
        .groupBy("source", "aircraftid")
        .agg(F.count("*").alias("row_count"))
        .join(fleet, "aircraftid", "left_anti")
        .withColumn("tidied", F.upper(F.trim("aircraftid")))
    )
    registration_lookup = fleet.selectExpr(
        "aircraftid AS tidied", "aircraftid AS meant"
    )
    return join_lookup(unmatched, registration_lookup, ["tidied"], "left").select(
        "source", "aircraftid", "row_count", "meant"
    )


def find_outages(daily_means: DataFrame, current_kpis: DataFrame) -> DataFrame:
    """Find each aircraft's runs of flight days with no valid reading, skipping days on the ground.

    Any day with a reading ends the run. KPI rows with a blank, padded or lowercase registration
    match no real aircraft and are excluded. The window contains one row per aircraft-day.
    """
    valid_kpis = current_kpis.filter(
        "aircraftid = upper(trim(aircraftid)) AND aircraftid != ''"
    )
    flight_days = valid_kpis.filter("flightcycles > 0").select(
        *AIRCRAFT_DAY, "flightcycles"
    )
    sensor_days = daily_means.filter("sensorvalue IS NOT NULL").select(
        *AIRCRAFT_DAY, "sensorvalue"
    )
    cumulative_window = Window.partitionBy("aircraftid").orderBy("timeid")
    return (
        flight_days.join(sensor_days, AIRCRAFT_DAY, "full")
        .withColumn("run", F.count("sensorvalue").over(cumulative_window))
        .filter("sensorvalue IS NULL")
        .groupBy("aircraftid", "run")
        .agg(
            F.min("timeid").alias("first_day"),
            F.max("timeid").alias("last_day"),
            F.count("*").alias("silent_days"),
            F.sum("flightcycles").cast("bigint").alias("silent_flights"),
        )
        .drop("run")
    )


def _union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = (df.withColumn("source", F.lit(name)) for name, df in sources.items())
    return reduce(DataFrame.unionByName, tagged_dfs)
