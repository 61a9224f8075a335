"""Jobs that build the training matrix and analyze its labels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetmend.columns import AIRCRAFT_DAY, EXPORT_COLUMNS, KPIS
from fleetmend.inputs import Data, Inputs
from fleetmend.operators import label_reports, matrix, wear
from fleetmend.operators.interruptions import filter_unscheduled, with_next_start
from fleetmend.plans.fleet import Fleet
from fleetmend.sources.scratch import output_folder
from fleetmend.sources.writers import write_csv, write_table

# Default boundary between historical and recent data.
DEFAULT_CUTOFF = datetime(2024, 3, 1)

MATRIX_EXPORT = "matrix_export"


def feature_matrix(spark: SparkSession, data: Data) -> DataFrame:
    """Join KPI rows to sensor means on aircraft and day to build the four features."""
    fleet = Fleet(spark, data)
    return matrix.with_sensor_mean(fleet.utilization("record_id"), fleet.daily_means())


def labelled_matrix(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Label each aircraft-day by whether an unscheduled interruption follows within seven days.

    Only aircraft that have had such an interruption are kept. Writes ``labelled_matrix``.
    """
    return write_table(
        Fleet(spark, data).matrix(), f"{output_folder(spark, out)}/labelled_matrix"
    )


def labelled_matrix_whole_fleet(spark: SparkSession, data: Data) -> DataFrame:
    """Label the whole fleet, keeping aircraft with no interruptions as negative examples."""
    return Fleet(spark, data).whole_fleet_matrix()


def build_matrix_from_files(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Build and export the matrix from sensor files, the KPI table and the interruption log.

    Runs ``export_matrix`` with the files in the runtime folder as the training lines.
    """
    inputs = Inputs.of(spark, data)
    files = Fleet(spark, inputs).sensor_files()
    return export_matrix(spark, inputs.with_tables(sensor_readings=files), out)


def export_matrix(spark: SparkSession, data: Data, out: str | None = None) -> DataFrame:
    """Export the labelled matrix for training, without the aircraft and day columns.

    Writes the label and the four features to ``matrix_export`` as CSV.
    """
    export_df = Fleet(spark, data).matrix().select(EXPORT_COLUMNS)
    return write_csv(export_df, f"{output_folder(spark, out)}/{MATRIX_EXPORT}")


def matrix_as_of_cutoff(
    spark: SparkSession, data: Data, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Rebuild the point-in-time matrix as of ``cutoff``, keeping only labels finalized by then."""
    fleet = Fleet(spark, data).arrived(before=cutoff)
    return fleet.matrix().filter(
        matrix.label_known_before(cutoff.date(), fleet.horizon_days)
    )


def days_to_next_interruption(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each aircraft-day's time to the next interruption, to label it for any horizon."""
    fleet = Fleet(spark, data)
    daily_means = fleet.daily_means().select(*AIRCRAFT_DAY, "sensorvalue")
    return with_next_start(daily_means, fleet.interruptions()).drop("ever_interrupted")


def aircraft_history_features(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Write ``history_features``: recent and baseline sensor levels and wear per labelled day."""
    fleet = Fleet(spark, data)
    features = wear.history_features(
        fleet.daily_means(),
        fleet.kpi_records(),
        fleet.interruptions(),
        fleet.horizon_days,
    )
    return write_table(features, f"{output_folder(spark, out)}/history_features")


def subsystem_reliability(spark: SparkSession, data: Data) -> DataFrame:
    """Report unscheduled interruptions per 1,000 flight hours, by subsystem and month."""
    fleet = Fleet(spark, data)
    kpis = fleet.table("aircraft_utilization", "record_id", *AIRCRAFT_DAY, *KPIS)
    return wear.fault_rates(kpis, filter_unscheduled(fleet.log(), fleet.label.kinds))


def label_balance_by_horizon(spark: SparkSession, data: Data) -> DataFrame:
    """Report how the positive label rate varies with the prediction horizon."""
    return label_reports.balance_by_horizon(*Fleet(spark, data).matrix_sources())


def label_balance_by_subsystem(spark: SparkSession, data: Data) -> DataFrame:
    """Count positive days per subsystem and report whether sensor values distinguish them."""
    fleet = Fleet(spark, data)
    interruptions = filter_unscheduled(fleet.log(), fleet.label.kinds)
    return label_reports.balance_by_subsystem(
        fleet.daily_means(), fleet.utilization(), interruptions, fleet.horizon_days
    )


def matrix_coverage_by_aircraft(spark: SparkSession, data: Data) -> DataFrame:
    """Reconcile the three sources per aircraft, reporting what the matrix excludes and why."""
    fleet = Fleet(spark, data)
    return label_reports.coverage_by_aircraft(
        *fleet.matrix_sources(), fleet.horizon_days
    )


def sensor_lead_up_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Profile the daily sensor mean from two weeks before an interruption to one week after it."""
    fleet = Fleet(spark, data)
    return label_reports.pre_interruption_profile(
        fleet.daily_means(), fleet.interruptions()
    )
