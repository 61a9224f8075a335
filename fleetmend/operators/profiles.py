"""Summary statistics, quantile bins and drift for the four features."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from fleetmend.columns import FEATURES, LABEL
from fleetmend.operators.history import unpivot_features
from fleetmend.operators.running import running
from fleetmend.sources.writers import literal_table

# Number of bins per feature used to train decision trees.
MAX_BINS = 32
DRIFT_BINS = 10

_QUANTILE_ACCURACY = 1000


def profile_by_label(matrix: DataFrame) -> DataFrame:
    """Compute non-null counts, null counts and summary statistics per feature and label."""
    return (
        unpivot_features(matrix, LABEL)
        .groupBy("feature", LABEL)
        .agg(
            F.count("value").alias("present_rows"),
            F.count_if(F.isnull("value")).alias("missing_rows"),
            F.avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.stddev_samp("value").alias("std_value"),
        )
    )


def quantile_boundaries(feature: str, num_bins: int = MAX_BINS) -> Column:
    """Aggregate a feature into ascending boundaries of approximately equal-frequency bins."""
    probabilities = ", ".join(f"{index / num_bins}D" for index in range(1, num_bins))
    return F.expr(
        f"percentile_approx({feature}, array({probabilities}), {_QUANTILE_ACCURACY})"
    )


def feature_bins(df: DataFrame, num_bins: int = MAX_BINS) -> DataFrame:
    """Return one row per feature and bin boundary."""
    summary = df.agg(
        F.count("*").alias("row_count"),
        *(
            quantile_boundaries(feature, num_bins).alias(feature)
            for feature in FEATURES
        ),
    )
    return (
        unpivot_features(summary, "row_count")
        .select("*", F.posexplode("value").alias("place", "boundary"))
        .selectExpr("feature", "place + 1 AS boundary_no", "row_count", "boundary")
    )


def compute_drift(
    history: DataFrame, current: DataFrame, num_bins: int = DRIFT_BINS
) -> DataFrame:
    """Compare historical and current distributions over the exact quantile bins of ``history``.

    ``history`` must have no null features. Null feature values in ``current`` are ignored.
    """
    history_bins = _exact_quantile_bins(history, num_bins)
    history_counts = literal_table(
        history.sparkSession,
        [row.asDict() for row in history_bins],
        "feature string, bin_no int, history_rows bigint",
    )
    cases = " ".join(
        f"WHEN feature = '{row.feature}' AND value <= {row.top!r}D THEN {row.bin_no}"
        for row in history_bins
    )
    bin_no = F.expr(f"CASE {cases} ELSE {num_bins - 1} END" if cases else "0")
    current_values = (
        unpivot_features(current)
        .filter("value IS NOT NULL")
        .withColumn("bin_no", bin_no)
    )
    window = Window.partitionBy("feature")
    return (
        current_values.unionByName(history_counts, allowMissingColumns=True)
        .groupBy("feature", "bin_no")
        .agg(
            F.expr("coalesce(sum(history_rows), 0)").alias("history_rows"),
            F.count("value").alias("current_rows"),
        )
        .withColumns(
            {
                f"{dataset}_share": F.try_divide(
                    f"{dataset}_rows", F.sum(f"{dataset}_rows").over(window)
                )
                for dataset in ("history", "current")
            }
        )
    )


def _exact_quantile_bins(df: DataFrame, num_bins: int) -> list[Row]:
    """Return up to ``num_bins`` non-empty bins per feature, with row count and maximum (``top``).

    The k-th cut point is the value at position ceil(k * n / num_bins), so the number of cut points
    below a value can be derived from the number of rows below it.
    """
    counts = (
        unpivot_features(df)
        .groupBy("feature", "value")
        .agg(F.count("*").alias("copies"))
    )
    ranked = running(counts, ["feature"], ["value"], {"position": (F.sum, "copies")})
    bin_stats = (
        ranked.withColumn(
            "bin_no",
            F.expr(f"int((position - copies) * {num_bins} div final_position)"),
        )
        .groupBy("feature", "bin_no")
        .agg(F.sum("copies").alias("history_rows"), F.max("value").alias("top"))
    )
    return sorted(bin_stats.collect())
