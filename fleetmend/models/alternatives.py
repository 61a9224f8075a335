"""Alternative models to benchmark the single decision tree against."""

from collections.abc import Mapping

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    ProbabilisticClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmend.columns import FEATURES, LABEL
from fleetmend.concurrency import run_concurrently
from fleetmend.functions.splits import DEFAULT_SEED, is_in_split
from fleetmend.models.binning import Binning, cell_number
from fleetmend.models.evaluation import compute_metrics
from fleetmend.models.training import MAX_DEPTH, training_set
from fleetmend.models.tree import Tree
from fleetmend.operators.profiles import MAX_BINS

FOREST_TREES = 20
BOOSTED_TREES = 10
COMPARED_MODELS = ("tree", "forest", "boosted")

_LOGISTIC_TOLERANCE = 1e-14
_LOGISTIC_MAX_ITERATIONS = 200


def with_ensemble_probabilities(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit a tree, a random forest and a GBT on the train split and add their probabilities."""
    params = {
        "maxDepth": MAX_DEPTH,
        "maxBins": MAX_BINS,
        "seed": seed,
        "labelCol": LABEL,
    }
    forest = RandomForestClassifier(numTrees=FOREST_TREES, **params)
    gbt = GBTClassifier(maxIter=BOOSTED_TREES, weightCol="row_count", **params)
    train_df = df.filter(is_in_split("train"))
    with training_set(train_df) as training:
        binning = training.binning
        if not binning.row_count:
            null_prob = F.lit(None).cast("double")
            return df.withColumns(
                {f"{name}_probability": null_prob for name in COMPARED_MODELS}
            )
        # The forest bootstraps individual rows, so it cannot be fitted on pre-aggregated cells.
        binned_df = binning.with_codes(train_df)
        tree, *ensembles = run_concurrently(
            df.sparkSession,
            [
                training.fit_tree,
                lambda: forest.fit(
                    _with_binary_label_metadata(binning.with_vectors(binned_df))
                ),
                lambda: gbt.fit(
                    _with_binary_label_metadata(binning.with_vectors(training.cells))
                ),
            ],
        )
    return _with_probabilities(
        df, binning, tree, dict(zip(COMPARED_MODELS[1:], ensembles))
    )


def ensemble_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute each model's metrics on the test split, predicting 1 for probabilities above 0.5."""
    predictions = [
        f"int({name}_probability > 0.5) AS {name}" for name in COMPARED_MODELS
    ]
    test_df = scored_df.filter(is_in_split("test")).selectExpr(LABEL, *predictions)
    return compute_metrics(
        test_df.unpivot(LABEL, list(COMPARED_MODELS), "model", "prediction"), "model"
    )


def fit_logistic(df: DataFrame) -> dict[str, float]:
    """Fit an unregularized logistic regression and return its ``intercept`` and coefficients."""
    if df.isEmpty():
        return dict.fromkeys(["intercept", *FEATURES], 0.0)
    estimator = LogisticRegression(
        labelCol=LABEL,
        family="binomial",
        tol=_LOGISTIC_TOLERANCE,
        maxIter=_LOGISTIC_MAX_ITERATIONS,
    )
    features_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        df
    )
    model = estimator.fit(features_df)
    return {"intercept": model.intercept} | dict(
        zip(FEATURES, map(float, model.coefficients))
    )


def logistic_probability(coefficients: dict[str, float]) -> Column:
    """Return the probability of label 1 under a fitted logistic model."""
    terms = (F.col(feature) * coefficients[feature] for feature in FEATURES)
    return 1 / (1 + F.exp(-sum(terms, F.lit(coefficients["intercept"]))))


def _with_probabilities(
    df: DataFrame,
    binning: Binning,
    tree: Tree,
    ensembles: Mapping[str, ProbabilisticClassificationModel],
) -> DataFrame:
    """Add a ``NAME_probability`` column for each model.

    All rows in a cell get the same prediction, so only one row per cell is scored. The results are
    broadcast, which is safe because there are at most 32^4 cells.
    """
    binned_df = binning.with_codes(df).withColumn("cell", cell_number())
    cells = binned_df.select("cell", *FEATURES).dropDuplicates(["cell"])
    cells = binning.with_vectors(binning.with_codes(cells))
    probabilities = {"tree_probability": tree.probability()}
    for name, model in ensembles.items():
        model.setProbabilityCol(name).setRawPredictionCol("").setPredictionCol("")
        cells = model.transform(cells)
        probabilities[f"{name}_probability"] = vector_to_array(name)[1]
    cell_scores = cells.withColumns(probabilities).select("cell", *probabilities)
    return binned_df.join(F.broadcast(cell_scores), "cell", "left").select(
        *df.columns, *probabilities
    )


def _with_binary_label_metadata(df: DataFrame) -> DataFrame:
    """Mark the label as binary for MLlib, even if the data contains only one class."""
    return df.withMetadata(LABEL, {"ml_attr": {"type": "nominal", "num_vals": 2}})
