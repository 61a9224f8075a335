"""Feature encoding for tree learners: map each value to a bin index or a category code."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmend.columns import FEATURES, LABEL
from fleetmend.models.tree import sql_double
from fleetmend.operators.history import MAX_CATEGORIES, category_code, sort_categories
from fleetmend.operators.profiles import MAX_BINS, quantile_boundaries

CODE_COLUMNS = {feature: f"{feature}_code" for feature in FEATURES}

# Number of quantiles in the initial sketch of each feature's distribution.
_NUM_QUANTILES = 16 * MAX_BINS
# An approximate distinct count above this safely implies more distinct values than bins.
_HIGH_CARDINALITY_THRESHOLD = 2 * MAX_BINS


@dataclass(frozen=True)
class Binning:
    """Label counts and feature encodings learned from the training data before fitting.

    Categorical features have ``categories``. Continuous features have ``boundaries``, and a
    value's code is the number of boundaries below it.
    """

    negatives: int
    positives: int
    boundaries: Mapping[str, list[float]]
    categories: Mapping[str, list[float]]

    @classmethod
    def learn(cls, df: DataFrame, find_categories: bool = True) -> Binning:
        """Count the labels and compute each feature's bins in two scans, without shuffling rows.

        A feature with at most ``MAX_BINS`` distinct values gets one bin per value. Otherwise each
        frequent value gets its own bin, and the remaining rows go into equal-frequency bins.
        """
        sketches = (
            F.struct(
                quantile_boundaries(feature, _NUM_QUANTILES).alias("quantiles"),
                F.approx_count_distinct(feature).alias("values"),
            ).alias(feature)
            for feature in FEATURES
        )
        summary = df.agg(
            F.expr(f"count_if({LABEL} = 0) AS negatives"),
            F.expr(f"count_if({LABEL} = 1) AS positives"),
            *sketches,
        ).first()
        quantile_counts = {
            feature: Counter(summary[feature].quantiles) for feature in FEATURES
        }
        candidates = df.agg(
            *(
                _candidate_boundaries(
                    name, quantile_counts[name], summary[name].values
                ).alias(name)
                for name in FEATURES
            )
        ).first()
        boundaries, categories = {}, {}
        for feature in FEATURES:
            values = sorted({*candidates[feature], *quantile_counts[feature]} - {None})
            if find_categories and 0 < len(values) <= MAX_CATEGORIES:
                categories[feature] = sort_categories(values)
            else:
                boundaries[feature] = _equal_frequency_boundaries(
                    values, quantile_counts[feature]
                )
        return cls(summary.negatives, summary.positives, boundaries, categories)

    @property
    def row_count(self) -> int:
        return self.negatives + self.positives

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add a column with the bin index or category code of each feature."""
        bin_columns = {
            CODE_COLUMNS[feature]: F.expr(_bin_search_sql(feature, boundaries))
            for feature, boundaries in self.boundaries.items()
        }
        category_columns = {
            CODE_COLUMNS[feature]: category_code(feature, values)
            for feature, values in self.categories.items()
        }
        return df.withColumns(bin_columns | category_columns)

    def with_vectors(
        self, encoded_df: DataFrame, features: Sequence[str] = FEATURES
    ) -> DataFrame:
        """Assemble the codes into a ``features`` vector with categorical metadata for MLlib."""
        for feature, values in self.categories.items():
            nominal_attr = {"type": "nominal", "num_vals": len(values)}
            encoded_df = encoded_df.withMetadata(
                CODE_COLUMNS[feature], {"ml_attr": nominal_attr}
            )
        input_cols = [CODE_COLUMNS[feature] for feature in features]
        return VectorAssembler(inputCols=input_cols, outputCol="features").transform(
            encoded_df
        )


def cell_number() -> Column:
    """Pack a row's feature codes into a single integer."""
    terms = (
        f"{code} * {MAX_BINS**index}"
        for index, code in enumerate(CODE_COLUMNS.values())
    )
    return F.expr(f"int({' + '.join(terms)})")


def split_candidates(df: DataFrame) -> DataFrame:
    """Return each feature's split thresholds with their cumulative label counts and Gini gains."""

    def impurity(negatives: Column, positives: Column) -> Column:
        return 2.0 * negatives * positives / (negatives + positives) / binning.row_count

    binning = Binning.learn(df, find_categories=False)
    upper_bounds = (
        F.struct(
            F.lit(feature).alias("feature"),
            F.get(
                F.lit(boundaries).cast("array<double>"),
                F.expr(f"int({CODE_COLUMNS[feature]})"),
            ).alias("top"),
        )
        for feature, boundaries in binning.boundaries.items()
    )
    cumulative_window = Window.partitionBy("feature").orderBy(F.asc_nulls_last("top"))
    left = (F.col("n"), F.col("p"))
    totals = (F.lit(binning.negatives), F.lit(binning.positives))
    right = totals[0] - left[0], totals[1] - left[1]
    gain = (
        impurity(left[0] + right[0], left[1] + right[1])
        - impurity(*left)
        - impurity(*right)
    )
    candidate = F.when(F.isnotnull("top"), F.struct("top", *left, gain.alias("gain")))
    return (
        binning.with_codes(df)
        .select(LABEL, F.inline(F.array(*upper_bounds)))
        .groupBy("feature", "top")
        .agg(F.sum(1 - F.col(LABEL)).alias("n"), F.sum(LABEL).alias("p"))
        .withColumns({name: F.sum(name).over(cumulative_window) for name in ("n", "p")})
        .groupBy("feature")
        .agg(F.sort_array(F.collect_list(candidate)).alias("cuts"))
        .selectExpr(
            "feature",
            f"bigint({binning.row_count}) AS row_count",
            "cuts.top AS thresholds",
            "cuts.n AS left_negatives",
            "cuts.p AS left_positives",
            "cuts.gain AS gains",
        )
    )


def _candidate_boundaries(
    feature: str, quantile_counts: Mapping[float, int], approx_distinct: int
) -> Column:
    """Return an aggregate expression that collects candidate bin boundaries.

    For a low-cardinality feature these are all distinct values. Otherwise they are the maximum
    and the largest value below each frequent value.
    """
    if approx_distinct <= _HIGH_CARDINALITY_THRESHOLD:
        return F.collect_set(feature)
    frequent_values = [
        value
        for value, frequency in quantile_counts.items()
        if frequency > _NUM_QUANTILES // MAX_BINS
    ]
    predecessor_exprs = (
        f"max(if({feature} < {sql_double(value)}, {feature}, NULL))"
        for value in frequent_values
    )
    return F.array(F.max(feature), *map(F.expr, predecessor_exprs))


def _equal_frequency_boundaries(
    values: list[float], quantile_counts: Mapping[float, int]
) -> list[float]:
    """Return the upper bound of every bin except the last.

    Uses the smallest bin capacity that yields at most ``MAX_BINS`` bins.
    """
    if len(values) <= MAX_BINS:
        return values[:-1]
    for capacity in count(1):
        boundaries = []
        bin_size = quantile_counts[values[0]]
        for previous, value in zip(values, values[1:]):
            if bin_size + quantile_counts[value] > capacity:
                boundaries.append(previous)
                bin_size = 0
            bin_size += quantile_counts[value]
        if len(boundaries) < MAX_BINS:
            return boundaries


def _bin_search_sql(
    feature: str, boundaries: Sequence[float], first_bin: int = 0
) -> str:
    """Build a SQL expression that finds the feature's bin index by binary search."""
    if not boundaries:
        return sql_double(first_bin)
    middle = len(boundaries) // 2
    lower = _bin_search_sql(feature, boundaries[:middle], first_bin)
    upper = _bin_search_sql(feature, boundaries[middle + 1 :], first_bin + middle + 1)
    return f"if({feature} <= {sql_double(boundaries[middle])}, {lower}, {upper})"
