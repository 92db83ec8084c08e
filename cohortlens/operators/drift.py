"""Drift monitoring between a baseline cohort and the current cohort.

Every statistic is reduced in Spark from per-(feature, value) counts of the
two cohorts: distinct-value counts pick the test, a running total over the
sorted values gives the empirical CDFs for Kolmogorov-Smirnov and the
Wasserstein distance. Only the nine per-feature statistics reach the driver,
where their p-values are evaluated.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DRIFT_P_VALUE = 0.05
WASSERSTEIN_THRESHOLD = 0.1
KS_MAX_BASELINE = 1000
DATASET_DRIFT_SHARE = 0.5
ALERT_SHARE = 0.30
DETAIL_TYPE = "array<struct<feature:string,test:string,score:double,p_value:double,drifted:boolean>>"


def value_counts(cohorts: DataFrame, features: list[str], baseline_col: str = "is_baseline") -> DataFrame:
    """(feature, value, n_base, n_cur): one grouped pass over the unpivoted features."""
    long = cohorts.select(baseline_col, F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias("value"))
        for f in features])))
    return (long.groupBy("feature", "value")
            .agg(F.count_if(F.col(baseline_col)).alias("n_base"), F.count_if(~F.col(baseline_col)).alias("n_cur")))


def feature_statistics(counts: DataFrame) -> DataFrame:
    """Per feature: sizes, distinct values, KS D, Wasserstein-1, baseline deviation, the
    chi-square goodness of fit of the current value counts against the baseline's
    proportions, and the counts of the smallest value for the two-proportion z test.

    The per-feature window runs over distinct values, whose number is bounded
    by the value domain (scores carry two decimals), not by the row count.
    """
    tot = Window.partitionBy("feature")
    w = Window.partitionBy("feature").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    nxt = Window.partitionBy("feature").orderBy("value")
    c = (counts.withColumn("NB", F.sum("n_base").over(tot)).withColumn("NC", F.sum("n_cur").over(tot))
         .withColumn("cb", F.sum("n_base").over(w) / F.col("NB"))
         .withColumn("cc", F.sum("n_cur").over(w) / F.col("NC"))
         .withColumn("gap", F.lead("value").over(nxt) - F.col("value"))
         .withColumn("k", F.count(F.lit(1)).over(tot))
         .withColumn("rank_asc", F.row_number().over(Window.partitionBy("feature").orderBy(F.col("value"))))
         .withColumn("expected", F.col("n_base") * F.col("NC") / F.col("NB")))
    return c.groupBy("feature").agg(
        F.first("NB").alias("n_base"), F.first("NC").alias("n_cur"), F.first("k").alias("distinct"),
        F.max(F.abs(F.col("cb") - F.col("cc"))).alias("ks_d"),
        F.sum(F.coalesce(F.abs(F.col("cb") - F.col("cc")) * F.col("gap"), F.lit(0.0))).alias("w1"),
        F.sqrt(F.greatest(F.sum(F.col("n_base") * F.col("value") ** 2) / F.first("NB")
                          - (F.sum(F.col("n_base") * F.col("value")) / F.first("NB")) ** 2, F.lit(0.0)))
        .alias("base_std"),
        F.sum(F.when(F.col("expected") > 0, (F.col("n_cur") - F.col("expected")) ** 2 / F.col("expected")))
        .alias("chi2"),
        F.max((F.col("expected") == 0) & (F.col("n_cur") > 0)).alias("chi2_unbounded"),
        F.max(F.when(F.col("rank_asc") == 1, F.col("n_base"))).alias("succ_base"),
        F.max(F.when(F.col("rank_asc") == 1, F.col("n_cur"))).alias("succ_cur"))


# ------------------------------------------------------------- distributions

def normal_two_sided_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_survival(x: float, dof: int) -> float:
    """Upper tail of the chi-square distribution (regularised upper incomplete gamma)."""
    if x <= 0:
        return 1.0
    a, xx = dof / 2.0, x / 2.0
    lg = math.lgamma(a)
    if xx < a + 1:
        term = total = 1.0 / a
        n = a
        for _ in range(10_000):
            n += 1
            term *= xx / n
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(-xx + a * math.log(xx) - lg))
    b = xx + 1 - a
    cc, d = 1.0 / 1e-300, 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        cc = b + an / cc
        cc = 1e-300 if abs(cc) < 1e-300 else cc
        d = 1.0 / d
        delta = d * cc
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    return math.exp(-xx + a * math.log(xx) - lg) * h


def ks_two_sample_p(d: float, n1: int, n2: int) -> float:
    """Exact two-sided p-value of the two-sample KS statistic ``d``.

    If both samples come from one distribution, every way to place the smaller sample's
    items in the gaps between the larger one's is equally likely. The statistic stays below
    ``d`` if the number of items placed so far keeps within bounds, which change at no more
    than two gaps per item. The work thus depends on the smaller sample only. What leaves the
    bounds is added up, not taken from 1, so tiny p-values keep their precision.
    """
    few, many = sorted((n1, n2))
    if few == 0 or round(d * few * many) <= 0:
        return 1.0
    band = round(d * few * many)
    bounds: dict[int, tuple[int, int]] = {}  # number of gaps passed -> fewest and most items placed by then
    for item in range(1, few + 1):
        early = max(0, (item * many - band) // few + 1)
        late = min(many, -(-(band + (item - 1) * many) // few) - 1) + 1
        least, most = bounds.get(early, (0, few))
        bounds[early] = (least, min(most, item - 1))
        least, most = bounds.get(late, (0, few))
        bounds[late] = (max(least, item), most)

    # items a gap are geometric with this chance of one more, given that all gaps hold ``few``
    more = few / (few + many + 1)
    items = np.arange(1, few + 1)

    def placed_in(gaps: int) -> np.ndarray:
        """Probability of 0, 1, ... ``few`` items in that many gaps (negative binomial)."""
        if gaps == 0:
            return np.eye(1, few + 1)[0]
        steps = np.log((gaps - 1 + items) / items) + math.log(more)
        return np.exp(np.concatenate([[0.0], np.cumsum(steps)]) + gaps * math.log1p(-more))

    state, passed, left = placed_in(0), 0, 0.0
    for gaps, (least, most) in sorted(bounds.items()):
        state = np.convolve(state, placed_in(gaps - passed))[:few + 1]
        passed = gaps
        outside = state.copy()
        outside[least:most + 1] = 0.0
        left += float(outside @ placed_in(many + 1 - gaps)[::-1])
        state -= outside
    return min(1.0, left / float(placed_in(many + 1)[few]))


def feature_drift_rows(stats: list[dict]) -> list[tuple]:
    """(feature, test, score, p_value, drifted) from the per-feature statistics."""
    out = []
    for s in sorted(stats, key=lambda r: r["feature"]):
        k, nb, nc = s["distinct"], s["n_base"], s["n_cur"]
        if k <= 1:
            out.append((s["feature"], "z", 0.0, 1.0, False))
        elif k == 2:
            p1, p2 = s["succ_base"] / nb, s["succ_cur"] / nc
            pooled = (s["succ_base"] + s["succ_cur"]) / (nb + nc)
            se = math.sqrt(pooled * (1 - pooled) * (1 / nb + 1 / nc))
            z = (p1 - p2) / se if se > 0 else 0.0
            p = normal_two_sided_p(z)
            out.append((s["feature"], "z", z, p, p < DRIFT_P_VALUE))
        elif k <= 5:
            stat = math.inf if s["chi2_unbounded"] else (s["chi2"] or 0.0)
            p = 0.0 if math.isinf(stat) else chi2_survival(stat, k - 1)
            out.append((s["feature"], "chi2", stat, p, p < DRIFT_P_VALUE))
        elif nb <= KS_MAX_BASELINE:
            p = ks_two_sample_p(s["ks_d"], nb, nc)
            out.append((s["feature"], "ks", s["ks_d"], p, p < DRIFT_P_VALUE))
        else:
            std = s["base_std"] or 0.0
            score = s["w1"] / (std if std > 0 else 1.0)
            out.append((s["feature"], "wasserstein", score, None, score >= WASSERSTEIN_THRESHOLD))
    return out


def feature_drift(spark: SparkSession, cohorts: DataFrame, features: list[str],
                  baseline_col: str = "is_baseline") -> DataFrame:
    stats = [r.asDict() for r in feature_statistics(value_counts(cohorts, features, baseline_col)).collect()]
    return spark.createDataFrame(feature_drift_rows(stats),
                                 "feature string, test string, score double, p_value double, drifted boolean")


def dataset_drift(per_feature: DataFrame) -> DataFrame:
    """Drifted count and share, dataset verdict (share >= 0.5) and alert (share > 0.30)."""
    agg = per_feature.agg(F.count_if("drifted").cast("int").alias("drifted_features"),
                          F.count(F.lit(1)).cast("int").alias("total_features"))
    share = F.col("drifted_features") / F.col("total_features")
    return agg.select("drifted_features", "total_features", share.alias("drift_share"),
                      (share >= DATASET_DRIFT_SHARE).alias("dataset_drift"), (share > ALERT_SHARE).alias("alert"))
