"""MLlib learners: the stage-1 forest, class-balanced logistic regression and boosted trees."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.ml import features as fe


def sized_for_fit(rows: DataFrame, rows_per_partition: int = 20_000) -> DataFrame:
    """Cache training rows in about one partition per ``rows_per_partition`` rows.

    Iterative learners run several Spark jobs per iteration; on a small
    training set, many tiny partitions only add scheduling overhead, while a
    large set keeps one partition per block of rows. The rows are shuffled into
    them, so that no task also does the joins and sorts of many partitions before.
    """
    return rows.repartition(max(1, -(-rows.count() // rows_per_partition))).cache()


def fit_and_release(estimator, rows: DataFrame):
    """Fit ``estimator`` on cached ``rows`` and release the cache once the model is built."""
    try:
        return estimator.fit(rows)
    finally:
        rows.unpersist()


def with_balanced_weights(rows: DataFrame, label: str) -> DataFrame:
    """weight = n / (2 x class size), so both classes carry equal total weight."""
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n, k = sum(counts.values()), max(len(counts), 1)
    expr = F.lit(1.0)
    for cls, size in counts.items():
        expr = F.when(F.col(label) == F.lit(cls), F.lit(n / (k * size))).otherwise(expr)
    return rows.withColumn("weight", expr)


def forest(seed: int = 42, trees: int = 200, depth: int = 8, min_leaf: int = 5) -> RandomForestClassifier:
    # A larger node-group budget and cached node ids let MLlib grow all trees of a
    # level in fewer passes over the data; the fitted forest is the same.
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=min_leaf, seed=seed,
                                  featureSubsetStrategy="sqrt", weightCol="weight", labelCol="label",
                                  featuresCol="features", maxMemoryInMB=1024, cacheNodeIds=True)


def logistic(total_weight: float, c_value: float = 1.0, max_iter: int = 5000) -> LogisticRegression:
    """L2 logistic regression whose objective matches C x sum(w loss) + |b|^2 / 2."""
    return LogisticRegression(regParam=1.0 / (c_value * total_weight), elasticNetParam=0.0,
                              standardization=False, maxIter=max_iter, tol=1e-6, weightCol="weight",
                              labelCol="label", featuresCol="features")


def boosted(seed: int = 42) -> GBTClassifier:
    """Boosted trees: 320 rounds, rate 0.05, depth 3, row sample 0.9, column sample 0.85."""
    return GBTClassifier(maxIter=320, stepSize=0.05, maxDepth=3, subsamplingRate=0.9,
                         featureSubsetStrategy="0.85", seed=seed, labelCol="label", featuresCol="features")


def positive_probability(scored: DataFrame, index: int = 1) -> DataFrame:
    return scored.withColumn("p", vector_to_array(F.col("probability"))[index])


BASIC_EXTRA = ["grade_gap", "age_bin", "financial_risk", "support_signal"]


def basic_view(rows: DataFrame) -> DataFrame:
    """Enrolment columns plus the basic engineered features, with the dropout label."""
    return fe.basic_features(rows).withColumn("label", (F.col("y") == 0).cast("double"))
