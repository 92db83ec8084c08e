"""Laws of the splits, folds and samplers, and exact neighbours against brute force."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from cohortlens.ml import models
from cohortlens.operators import risk
from cohortlens.plans import risk_refresh


def _rows(spark, n=257, pos=0.3, seed=1):
    rng = random.Random(seed)
    return spark.createDataFrame([(i * 7 + 3, int(rng.random() < pos)) for i in range(n)], "record_id long, y int")


def test_fits_get_small_partitions(spark):
    """No task holds more than about 20,000 rows, nor does it do the work of many tasks before."""
    rows = models.sized_for_fit(spark.range(0, 50_000, 1, 12).toDF("record_id"))
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    rows.unpersist()
    assert len(sizes) == 3 and max(sizes) < 20_000
    assert "Coalesce" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_clusters_are_fitted_on_few_partitions(spark):
    rows = spark.range(0, 600, 1, 12).select(
        F.col("id").alias("student_id"), (F.col("id") % 3 * 30).cast("double").alias("risk_score"),
        *[(F.col("id") % 3 + F.col("id") / 1e4).alias(c) for c in risk.SCORE_FEATURES])
    tiers = risk_refresh.kmeans_tiers(rows, starts=2)
    assert tiers.rdd.getNumPartitions() == 1
    assert {(r.student_id % 3, r.risk_label) for r in tiers.collect()} == {(0, "Low"), (1, "Medium"), (2, "High")}
