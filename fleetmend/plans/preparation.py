"""Jobs that prepare and profile the training data."""

from pyspark.sql import DataFrame, SparkSession

from fleetmend.columns import LABEL
from fleetmend.functions.splits import DEFAULT_SEED, side
from fleetmend.inputs import Data
from fleetmend.models.binning import split_candidates
from fleetmend.operators import history, profiles
from fleetmend.operators.matrix import with_sensor_mean
from fleetmend.plans.fleet import Fleet
from fleetmend.sources.scratch import materialize, output_folder
from fleetmend.sources.writers import filter_accepted, write_with_quarantine

TRAINING_ROWS = "training_rows"


def load_history_matrix(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Parse the exported matrix and write it to ``training_rows``, quarantining invalid lines."""
    parsed_df = history.cast_line_fields(Fleet(spark, data).history_lines())
    stored_df = write_with_quarantine(
        parsed_df, f"{output_folder(spark, out)}/{TRAINING_ROWS}"
    )
    return filter_accepted(stored_df).drop("raw")


def label_index(spark: SparkSession, data: Data) -> DataFrame:
    """Index label strings by frequency, revealing unexpected labels and the majority class."""
    return history.label_frequencies(Fleet(spark, data).table("history_matrix", LABEL))


def feature_categories(spark: SparkSession, data: Data) -> DataFrame:
    """Identify categorical features (at most four distinct values) and list their categories."""
    return history.feature_cardinalities(Fleet(spark, data).history())


def indexed_feature_vectors(spark: SparkSession, data: Data) -> DataFrame:
    """Assemble a feature vector for each training row, indexing the categories and the label."""
    return history.build_indexed_vectors(Fleet(spark, data).history())


def train_test_split(
    spark: SparkSession, data: Data, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each row to the train split with probability 0.7, deterministically per seed."""
    history_df = Fleet(spark, data).history()
    return history_df.select("line_id", LABEL, side("line_id", seed=seed).alias("side"))


def approx_feature_bins(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the boundaries of 32 approximate quantile bins for each feature."""
    return profiles.feature_bins(Fleet(spark, data).history())


def tree_split_candidates(spark: SparkSession, data: Data) -> DataFrame:
    """List each feature's candidate split thresholds with their Gini gains."""
    return split_candidates(materialize(Fleet(spark, data).history()))


def feature_profile_by_label(spark: SparkSession, data: Data) -> DataFrame:
    """Compare each feature between days with and without upcoming maintenance."""
    return profiles.profile_by_label(Fleet(spark, data).matrix())


def feature_drift(spark: SparkSession, data: Data) -> DataFrame:
    """Measure feature drift against the historical matrix's deciles, to decide when to retrain."""
    fleet = Fleet(spark, data)
    current_df = with_sensor_mean(fleet.utilization(), fleet.daily_means())
    return profiles.compute_drift(fleet.history(), current_df)
