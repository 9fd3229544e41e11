"""Tree learners from MLlib, configured as named pricing-model presets.

MLlib bins features, grows trees level by level and samples columns per
node, so results are close to but not value-for-value those of other
libraries.  Squared-error boosting in MLlib fits twice the residual with a
first tree of weight 1, so a learning rate ``r`` maps to ``stepSize = r / 2``.
Label codes stay plain numbers (no category metadata), so trees split them as ordered values.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 42
# Unlimited depth maps to MLlib's maximum.
MAX_DEPTH = 30


def depth_for_leaves(max_leaves: int, max_depth: int | None) -> int:
    """Depth that can hold at most ``max_leaves`` leaves, capped by ``max_depth``."""
    d = int(math.ceil(math.log2(max_leaves)))
    return min(d, max_depth) if max_depth else d


def decision_tree(max_depth: int | None = 6, min_leaf: int = 5):
    return DecisionTreeRegressor(maxDepth=max_depth or MAX_DEPTH, minInstancesPerNode=min_leaf, seed=SEED)


def random_forest(trees: int = 200, max_depth: int | None = 12, max_features: str = "all"):
    return RandomForestRegressor(numTrees=trees, maxDepth=max_depth or MAX_DEPTH, featureSubsetStrategy=max_features, seed=SEED)


def gradient_boosting(trees: int = 200, max_depth: int = 4, rate: float = 0.03, subsample: float = 0.7, colsample: str = "all", bins: int = 32):
    return GBTRegressor(
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=rate / 2.0,
        subsamplingRate=subsample,
        featureSubsetStrategy=colsample,
        maxBins=bins,
        seed=SEED,
    )


# Presets named after the roles they play.
PRESETS = {
    "Decision Tree": lambda: decision_tree(6, 5),
    "Random Forest": lambda: random_forest(200, 12, "all"),
    "GradientBoosting": lambda: gradient_boosting(200, 4, 0.03, 0.7),
    # Histogram boosting with row and column sampling.
    "HistBoosting": lambda: gradient_boosting(300, 4, 0.03, 0.9, "0.7", 256),
    # Leaf-capped boosting, the final model: 31 leaves fit in depth 4's 16, so depth rules.
    "LeafBoosting": lambda: gradient_boosting(300, depth_for_leaves(31, 4), 0.03, 1.0, "0.7", 256),
}


def pipeline(features: list[str], learner) -> Pipeline:
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")
    return Pipeline(stages=[assembler, learner.setFeaturesCol("features").setLabelCol("t").setPredictionCol("predicted_log")])


def fit(train: DataFrame, features: list[str], learner) -> PipelineModel:
    """Fit ``learner`` on ``t`` (the log target) of ``train``.

    For every level of every tree, each partition sends its own histograms of
    all features, however few rows it has. More partitions than cores would
    only multiply what is shuffled.
    """
    return pipeline(features, learner).fit(train.coalesce(train.sparkSession.sparkContext.defaultParallelism))


def importances(model: PipelineModel, features: list[str], spark) -> DataFrame:
    """Normalised impurity importance per feature, sorted descending, with rank."""
    vec = model.stages[-1].featureImportances.toArray()
    rows = sorted(zip(features, [float(v) for v in vec]), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(rows)], "feature string, importance double, rank int")


def split_counts(model_path: str, features: list[str], spark) -> DataFrame:
    """Splits per feature over all trees of a saved tree-ensemble model, read from its node table."""
    nodes = spark.read.parquet(f"{model_path}/stages/1_*/data")
    internal = nodes.where(F.col("nodeData.leftChild") >= 0).select(F.col("nodeData.split.featureIndex").alias("idx"))
    counts = internal.groupBy("idx").agg(F.count(F.lit(1)).alias("splits"))
    names = spark.createDataFrame([(i, f) for i, f in enumerate(features)], "idx int, feature string")
    return (
        names.join(counts, "idx", "left")
        .select("feature", F.coalesce(F.col("splits"), F.lit(0)).cast("long").alias("splits"))
    )
