"""Rating models: a constant baseline, a regression tree, and depth tuning on a
validation split, with ``pyspark.ml.regression.DecisionTreeRegressor``.

Tree training is distributed by MLlib (per-node split statistics are
aggregated on the executors; only the tree lives on the driver). Errors are
computed as DataFrame aggregates. The validation split hashes the example key
with a seed, so it is the same however the input is partitioned or
recomputed after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstat.sources.sinks import write_intermediate

LABEL = "overall"
MAX_DEPTH = 5
DEPTH_GRID = (5, 7, 9, 12)
FIT_FRACTION = 0.75
SEED = 102
MAX_BINS = 32
# Trees of a forest or a boosted model, the features that a forest's split may use, and a boosted tree's weight.
TREES = 20
FOREST_FEATURES = 4
STEP_SIZE = 0.1
# Inputs of a model from raw reviews, besides the year of the review and the category's index.
REVIEW_INPUTS = ("product_reviews_before", "product_mean_before", "reviewer_reviews_before", "reviewer_mean_before",
                 "medianImputedPrice", "bestSalesRank", "countAlsoViewed")
MISSING = -1.0
# Trees of the depth search fitted at the same time (concurrent Spark jobs).
PARALLELISM = 4

_UNIT = float(2**53)


def train_rows(examples: DataFrame) -> DataFrame:
    return examples.where(F.col("subset") == "train")


def test_rows(examples: DataFrame) -> DataFrame:
    return examples.where(F.col("subset") == "test")


def with_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("featuresVector", array_to_vector("features"))


def squared_error_rmse(prediction: Column, label: Column) -> Column:
    return F.sqrt(F.avg((prediction - label) * (prediction - label)))


def constant_rating_baseline(examples: DataFrame) -> DataFrame:
    """RMSE on the test rows of always predicting the mean training rating."""
    train_mean = train_rows(examples).select(F.avg(LABEL)).scalar()
    with_mean = examples.select("subset", LABEL, train_mean.alias("_mean"))
    is_test = F.col("subset") == "test"
    err = F.col(LABEL) - F.col("_mean")
    return with_mean.agg(
        F.count_if(F.col("subset") == "train").alias("n_train"),
        F.count_if(is_test).alias("n_test"),
        F.first("_mean").alias("train_mean"),
        F.sqrt(F.avg(F.when(is_test, err * err))).alias("test_rmse"),
    )


def tree_estimator(max_depth: int = MAX_DEPTH, seed: int = SEED) -> DecisionTreeRegressor:
    """Variance impurity, 32 bins, one row per leaf at least, no minimum gain."""
    return DecisionTreeRegressor(
        featuresCol="featuresVector",
        labelCol=LABEL,
        maxDepth=max_depth,
        maxBins=MAX_BINS,
        minInstancesPerNode=1,
        minInfoGain=0.0,
        impurity="variance",
        seed=seed,
    )


def fit_rating_tree(train: DataFrame, max_depth: int = MAX_DEPTH, seed: int = SEED) -> DecisionTreeRegressionModel:
    return tree_estimator(max_depth, seed).fit(with_feature_vector(train))


def scored(model: Model, rows: DataFrame) -> DataFrame:
    """``rows`` with the ``prediction`` of any kind of model."""
    return model.transform(with_feature_vector(rows))


def predict(model: DecisionTreeRegressionModel, rows: DataFrame) -> DataFrame:
    """example_id, overall and the tree's prediction for each row."""
    return scored(model, rows).select("example_id", LABEL, "prediction")


def rmse(predictions: DataFrame) -> DataFrame:
    """One row: n and root mean squared error of prediction against the label."""
    return predictions.agg(
        F.count(F.lit(1)).alias("n"),
        squared_error_rmse(F.col("prediction"), F.col(LABEL)).alias("rmse"),
    )


def split_part(key: str = "example_id", seed: int = SEED, fit_fraction: float = FIT_FRACTION) -> Column:
    """'fit' with probability ``fit_fraction``, else 'valid', from a seeded hash of the key."""
    u = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11).cast("double") / F.lit(_UNIT)
    return F.when(u < F.lit(fit_fraction), F.lit("fit")).otherwise(F.lit("valid"))


def rating_split(train: DataFrame, seed: int = SEED, fit_fraction: float = FIT_FRACTION) -> DataFrame:
    return train.select("example_id", split_part("example_id", seed, fit_fraction).alias("part"))


@dataclass
class Tuning:
    """Validation errors per depth, the chosen depth and its (not refitted) model."""

    valid_rmse: dict[int, float]
    chosen_depth: int
    model: DecisionTreeRegressionModel


def tune_rating_tree(
    train: DataFrame,
    depths: Sequence[int] = DEPTH_GRID,
    seed: int = SEED,
    fit_fraction: float = FIT_FRACTION,
    parallelism: int = PARALLELISM,
) -> Tuning:
    """Fit one tree per depth on the 'fit' part, score each on the 'valid' part.

    The smallest validation error wins, the earlier depth on a tie. The
    split parts are persisted (memory, spilling to disk) while the trees are
    fitted, and released afterwards: every fit reads them several times, and
    their lineage is one scan, so a lost partition is recomputed cheaply and
    identically (the split is a hash of the key). Up to ``parallelism``
    trees are fitted at once, as concurrent Spark jobs.
    """
    parted = train.withColumn("part", split_part("example_id", seed, fit_fraction))
    fit_part = with_feature_vector(parted.where(F.col("part") == "fit"))
    valid_part = parted.where(F.col("part") == "valid")
    fit_part.persist(StorageLevel.MEMORY_AND_DISK)
    valid_part.persist(StorageLevel.MEMORY_AND_DISK)

    def fit_and_score(depth: int) -> tuple[DecisionTreeRegressionModel, float]:
        model = tree_estimator(depth, seed).fit(fit_part)
        return model, float(rmse(predict(model, valid_part)).select("rmse").first()[0])

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            fitted = dict(zip(depths, pool.map(fit_and_score, depths)))
    finally:
        fit_part.unpersist()
        valid_part.unpersist()
    errors = {d: err for d, (_, err) in fitted.items()}
    chosen = min(depths, key=lambda d: (errors[d], list(depths).index(d)))
    return Tuning(errors, chosen, fitted[chosen][0])


def review_examples(examples: DataFrame, index: StringIndexerModel) -> DataFrame:
    """review_date, overall and ``features`` of the rows of ``history.rating_training_set``; missing inputs count -1.

    ``index`` numbers the categories; one that it does not know is missing.
    """
    numbered = index.copy().setInputCol("category").setOutputCol("_category").setHandleInvalid("keep").transform(examples)
    category = F.when(F.col("_category") < len(index.labels), F.col("_category"))
    inputs = [F.year("review_date"), *map(F.col, REVIEW_INPUTS), category]
    features = F.array(*(F.coalesce(c.cast("double"), F.lit(MISSING)) for c in inputs))
    return numbered.select("review_date", LABEL, features.alias("features"))


def model_kinds(seed: int = SEED) -> dict[str, Estimator]:
    """Least squares, a tree, bagged trees and boosted trees, all trees with the settings of ``tree_estimator``."""
    columns = {"featuresCol": "featuresVector", "labelCol": LABEL}
    trees = columns | {"maxDepth": MAX_DEPTH, "maxBins": MAX_BINS, "minInstancesPerNode": 1, "minInfoGain": 0.0, "impurity": "variance", "seed": seed}
    return {
        "linear": LinearRegression(**columns, regParam=0.0, solver="normal"),
        "tree": tree_estimator(seed=seed),
        "forest": RandomForestRegressor(**trees, numTrees=TREES, featureSubsetStrategy=str(FOREST_FEATURES)),
        "boosted": GBTRegressor(**trees, maxIter=TREES, stepSize=STEP_SIZE),
    }


@dataclass
class Comparison:
    """Validation errors per kind of model, the chosen kind and its (not refitted) model."""

    valid_rmse: dict[str, float]
    chosen: str
    model: Model


def compare_rating_models(train: DataFrame, seed: int = SEED, fit_fraction: float = FIT_FRACTION) -> Comparison:
    """Fit every kind of model on the 'fit' part and score it on the 'valid' part; ties go to the earlier kind.

    The parts are written once, since every fit reads them many times. The fits run as concurrent Spark jobs.
    """
    parted = write_intermediate(train.select("example_id", "features", LABEL, split_part("example_id", seed, fit_fraction).alias("part")), "compare_rating_models", "parts")
    fit_part, valid_part = with_feature_vector(parted.where("part = 'fit'")), parted.where("part = 'valid'")

    def fit_and_score(estimator: Estimator) -> tuple[Model, float]:
        model = estimator.fit(fit_part)
        return model, float(rmse(scored(model, valid_part)).first()["rmse"])

    kinds = model_kinds(seed)
    with ThreadPoolExecutor(max_workers=PARALLELISM) as pool:
        fitted = dict(zip(kinds, pool.map(fit_and_score, kinds.values()), strict=True))
    chosen = min(fitted, key=lambda kind: fitted[kind][1])
    return Comparison({kind: error for kind, (_, error) in fitted.items()}, chosen, fitted[chosen][0])
