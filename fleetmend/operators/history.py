"""Type casting and feature encoding for the exported matrix, whose fields are all strings."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmend.columns import EXPORT_COLUMNS, FEATURES, LABEL
from fleetmend.functions.parsing import finite_number, evaluate_once
from fleetmend.operators.running import with_row_number
from fleetmend.sources.writers import literal_table

# A feature with at most this many distinct values is categorical.
MAX_CATEGORIES = 4

# A feature whose approximate distinct count exceeds this is certainly not categorical.
_HIGH_CARDINALITY_THRESHOLD = 4 * MAX_CATEGORIES
_REPEATS_PER_BATCH = 100_000


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add a ``line_id`` hashed from each line's fields and its occurrence number among duplicates.

    The IDs, and the dataset splits derived from them, do not depend on input partitioning.
    """
    step = _REPEATS_PER_BATCH
    return (
        lines.groupBy(*EXPORT_COLUMNS)
        .count()
        .selectExpr("*", f"explode(sequence(1, count, {step})) AS first")
        .selectExpr(
            "*", f"explode(sequence(first, least(count, first + {step - 1}))) AS repeat"
        )
        .select(
            F.xxhash64(F.to_json(F.array(*EXPORT_COLUMNS)), "repeat").alias("line_id"),
            *EXPORT_COLUMNS,
        )
    )


def escape_line_breaks(lines: DataFrame) -> DataFrame:
    """Escape line breaks within fields so that the output files are splittable."""
    return lines.withColumns(
        {
            field: F.regexp_replace(field, r"\r\n?|\n", r"\\n")
            for field in EXPORT_COLUMNS
        }
    )


def cast_line_fields(lines: DataFrame) -> DataFrame:
    """Cast the label and features. Invalid lines get a ``reason`` and keep their ``raw`` values.

    The reason names the first field that failed to parse.
    """
    label = F.expr(f"CASE raw.{LABEL} WHEN '0' THEN 0 WHEN '1' THEN 1 END")
    parsed_features = {feature: finite_number(f"raw.{feature}") for feature in FEATURES}
    cases = " ".join(
        f"WHEN {column} IS NULL THEN 'bad_{column}'" for column in EXPORT_COLUMNS
    )
    return (
        lines.select("line_id", F.struct(*EXPORT_COLUMNS).alias("raw"))
        .select("line_id", evaluate_once(**{LABEL: label}, **parsed_features), "raw")
        .withColumn("reason", F.expr(f"CASE {cases} END"))
        .withColumn("raw", F.expr("if(reason IS NULL, NULL, raw)"))
    )


def usable_rows(lines: DataFrame) -> DataFrame:
    """Return typed rows whose label is exactly 0 or 1 and whose features are all finite numbers."""
    return (
        cast_line_fields(lines)
        .select("line_id", *EXPORT_COLUMNS)
        .dropna(subset=EXPORT_COLUMNS)
    )


def label_frequencies(lines: DataFrame) -> DataFrame:
    """Compute the count and share of each raw label, indexed by descending frequency."""
    counts = (
        lines.dropna(subset=[LABEL]).groupBy(LABEL).agg(F.count("*").alias("row_count"))
    )
    ranked = with_row_number(counts, [F.desc("row_count"), LABEL], "indexed_label")
    total_rows = ranked.select(F.sum("row_count")).scalar()
    return ranked.select(
        LABEL,
        "row_count",
        (F.col("row_count") / total_rows).alias("row_share"),
        F.col("indexed_label").cast("int"),
    )


def unpivot_features(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the feature columns into ``feature`` and ``value``, keeping ``id_columns``."""
    return df.unpivot(list(id_columns), FEATURES, "feature", "value")


def feature_cardinalities(df: DataFrame) -> DataFrame:
    """Compute each feature's exact distinct count and, if it is categorical, its categories."""
    # MAX_CATEGORIES evenly spaced quantiles of the distinct values cover every category.
    probabilities = [(code + 0.5) / MAX_CATEGORIES for code in range(MAX_CATEGORIES)]
    features = literal_table(
        df.sparkSession,
        [{"feature": feature} for feature in FEATURES],
        "feature string",
    )
    feature_no = F.array_position(F.lit(FEATURES), F.col("feature")) - 1
    categories_sql = "array_union(array_intersect(quantiles, array(0D)), quantiles)"
    return (
        unpivot_features(df)
        .distinct()
        .unionByName(features, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            F.count("value").alias("distinct_values"),
            F.coalesce(F.percentile_approx("value", probabilities), F.array()).alias(
                "quantiles"
            ),
        )
        .withColumn("categorical", F.col("distinct_values") <= MAX_CATEGORIES)
        .select(
            "feature",
            feature_no.cast("int").alias("feature_no"),
            "distinct_values",
            "categorical",
            F.expr(f"if(categorical, {categories_sql}, NULL) AS categories"),
        )
    )


def get_categories(df: DataFrame, feature: str) -> list[float] | None:
    """Return a feature's categories in encoding order, or None if it is not categorical."""
    distinct_rows = df.select(feature).distinct().limit(MAX_CATEGORIES + 1).collect()
    if len(distinct_rows) > MAX_CATEGORIES:
        return None
    return sort_categories(row[feature] for row in distinct_rows)


def sort_categories(categories: Iterable[float]) -> list[float]:
    """Sort categories with zero first and the rest in ascending order."""
    return sorted(categories, key=lambda value: (value != 0, value))


def category_code(feature: str, categories: Sequence[float]) -> Column:
    """Encode a feature as its category index. Unseen values map to ``len(categories)``."""
    code = F.lit(float(len(categories)))
    for index, category in enumerate(categories):
        code = F.when(F.col(feature) == category, float(index)).otherwise(code)
    return code


def build_indexed_vectors(df: DataFrame) -> DataFrame:
    """Build raw and category-indexed feature arrays, and index the label by frequency."""
    stats = df.agg(
        F.expr(f"count_if({LABEL} = 1) > count_if({LABEL} = 0)").alias(
            "mostly_positive"
        ),
        *(F.approx_count_distinct(feature).alias(feature) for feature in FEATURES),
    ).first()
    categories = {
        feature: get_categories(df, feature)
        for feature in FEATURES
        if stats[feature] <= _HIGH_CARDINALITY_THRESHOLD
    }
    encoded_features = [
        (
            category_code(feature, categories[feature])
            if categories.get(feature)
            else F.col(feature)
        )
        for feature in FEATURES
    ]
    return df.select(
        "line_id",
        LABEL,
        (1 - F.col(LABEL) if stats.mostly_positive else F.col(LABEL)).alias(
            "indexed_label"
        ),
        F.array(*FEATURES).alias("features"),
        F.array(*encoded_features).alias("indexed_features"),
    )
