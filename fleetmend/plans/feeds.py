"""Data quality jobs that report feed issues which do not cause other jobs to fail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmend.functions.dates import truncate_to_day
from fleetmend.functions.parsing import aircraft_of_file
from fleetmend.inputs import Data
from fleetmend.operators import feed_quality
from fleetmend.operators.readings import aggregate_by_day
from fleetmend.operators.sensor_files import extract_data_lines
from fleetmend.plans.fleet import Fleet
from fleetmend.plans.ingestion import daily_mean_both_folders


def arrival_delays(spark: SparkSession, data: Data) -> DataFrame:
    """Report each source's arrival delays in days, to estimate when a day's data is complete."""

    def to_unit_counts(df: DataFrame, date_col: str, arrival_col: str) -> DataFrame:
        dates = F.col(date_col).alias("timeid"), truncate_to_day(arrival_col).alias(
            "arrived_on"
        )
        return df.select(*dates, F.lit(1).alias("row_count"))

    def count_lines(lines: DataFrame) -> DataFrame:
        with_arrival_date = lines.withColumn("arrived_on", truncate_to_day("landed_at"))
        return aggregate_by_day(
            with_arrival_date, ["arrived_on"], row_count=F.count("*")
        )

    fleet = Fleet(spark, data)
    utilization = fleet.utilization("loaded_at")
    interruptions = fleet.interruptions("logged_at")
    return feed_quality.compute_delay_distribution(
        {
            "sensor_readings": count_lines(fleet.sensor_lines("landed_at")),
            "sensor_files": count_lines(
                extract_data_lines(fleet.sensor_files("landed_at"))
            ),
            "aircraft_utilization": to_unit_counts(utilization, "timeid", "loaded_at"),
            "operation_interruptions": to_unit_counts(
                interruptions, "start_day", "logged_at"
            ),
        }
    )


def copied_sensor_files(spark: SparkSession, data: Data) -> DataFrame:
    """List sensor files duplicated under another name, whose readings are double-counted."""
    return feed_quality.find_duplicate_files(
        Fleet(spark, data).sensor_files("landed_at")
    )


def unmatched_registrations(spark: SparkSession, data: Data) -> DataFrame:
    """List registrations that match no aircraft with sensor data, with suggested corrections."""
    fleet = Fleet(spark, data)
    file_aircraft = fleet.table("sensor_files", "file_name").select(
        aircraft_of_file("file_name")
    )
    log_registrations = fleet.table("operation_interruptions", "aircraftregistration")
    return feed_quality.find_unknown_registrations(
        fleet.table("sensor_readings", "aircraftid").union(file_aircraft),
        {
            "aircraft_utilization": fleet.table("aircraft_utilization", "aircraftid"),
            "operation_interruptions": log_registrations.toDF("aircraftid"),
            "prediction_requests": fleet.table("prediction_requests", "aircraftid"),
        },
    )


def sensor_outages(spark: SparkSession, data: Data) -> DataFrame:
    """List periods when an aircraft flew without sensor readings and so could not be scored."""
    daily_means = daily_mean_both_folders(spark, data)
    return feed_quality.find_outages(daily_means, Fleet(spark, data).current_kpis())
