"""Jobs that ingest, validate and summarize the three sources."""

from pyspark.sql import DataFrame, SparkSession

from fleetmend.columns import AIRCRAFT_DAY, KPIS
from fleetmend.inputs import Data
from fleetmend.operators import reading_store, readings, sensor_files, utilization
from fleetmend.plans.fleet import Fleet
from fleetmend.sources.scratch import output_folder
from fleetmend.sources.writers import (
    filter_accepted,
    write_table,
    write_with_quarantine,
)


def ingest_sensor_files(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Parse the sensor files into one typed table, using each file's own header.

    Writes ``file_readings`` and quarantines files without a valid header.
    """
    parsed_df = sensor_files.readings_and_rejects(
        Fleet(spark, data).every_sensor_file()
    )
    stored_df = write_with_quarantine(
        parsed_df, f"{output_folder(spark, out)}/file_readings"
    )
    return filter_accepted(stored_df).drop("file_text")


def sensor_file_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Audit each sensor file's header and lines, reporting invalid dates and values."""
    return sensor_files.audit_files(Fleet(spark, data).every_sensor_file())


def store_typed_readings(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Write the parsed training lines, quarantine invalid ones, and summarize all lines.

    The layout of ``typed_readings`` is optimized for aircraft-day lookups with
    ``reading_store.load_readings``.
    """
    lines = Fleet(spark, data).sensor_lines("file_id", "line_no", "landed_at")
    stored_df = reading_store.store_readings(
        lines, f"{output_folder(spark, out)}/typed_readings"
    )
    return reading_store.summarize_stored_lines(stored_df)


def extract_utilization(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Copy the required warehouse KPI columns to the typed snapshot ``utilization``."""
    snapshot = Fleet(spark, data).utilization("record_id")
    return write_table(snapshot, f"{output_folder(spark, out)}/utilization")


def extract_unscheduled_interruptions(spark: SparkSession, data: Data) -> DataFrame:
    """List the monitored subsystem's unscheduled interruptions with their start days."""
    interruptions = Fleet(spark, data).interruptions("interruption_id")
    return interruptions.select("interruption_id", "aircraftid", "kind", "start_day")


def conflicting_utilization_days(spark: SparkSession, data: Data) -> DataFrame:
    """List aircraft-days with conflicting KPIs. Training keeps all versions; serving keeps one."""
    kpis = Fleet(spark, data).table(
        "aircraft_utilization", "record_id", *AIRCRAFT_DAY, *KPIS
    )
    return utilization.find_conflicting_days(kpis)


def daily_sensor_mean(spark: SparkSession, data: Data) -> DataFrame:
    """Average the training readings per aircraft and calendar day, over all flights."""
    return Fleet(spark, data).daily_means()


def daily_mean_both_folders(spark: SparkSession, data: Data) -> DataFrame:
    """Combine the training lines and the runtime folder into one daily series per aircraft."""
    fleet = Fleet(spark, data)
    runtime_lines = sensor_files.extract_data_lines(fleet.sensor_files())
    return readings.combined_daily_means(fleet.sensor_lines(), runtime_lines)


def flight_sensor_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Summarize each flight alongside its day, to trace anomalous daily means to flights."""
    return readings.flight_summaries(Fleet(spark, data).sensor_lines("file_id"))


def approx_daily_fleet_activity(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate how many aircraft and flights reported each day, to detect gaps in the feed."""
    return readings.fleet_activity(Fleet(spark, data).sensor_lines("file_id"))


def approx_sensor_percentiles(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate reading percentiles per aircraft, giving a typical range robust to outliers."""
    return readings.reading_percentiles(Fleet(spark, data).sensor_lines())
