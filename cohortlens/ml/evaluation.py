"""Classification metrics, exact ROC AUC and threshold sweeps as aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.keys import running_total


def confusion_matrix(df: DataFrame, actual: str, predicted: str, classes: Sequence) -> DataFrame:
    """(actual, predicted, count) for every pair of ``classes``, zero-filled."""
    spark = df.sparkSession
    spine = spark.createDataFrame([(a, p) for a in classes for p in classes], df.select(
        F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).schema)
    counts = df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("count"))
    return (spine.join(counts, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce("count", F.lit(0)).alias("count")))


def binary_counts(df: DataFrame, actual: Column, predicted: Column) -> DataFrame:
    """One row of tp, fp, fn, tn from boolean actual and predicted columns."""
    return df.agg(F.count_if(actual & predicted).alias("tp"), F.count_if(~actual & predicted).alias("fp"),
                  F.count_if(actual & ~predicted).alias("fn"), F.count_if(~actual & ~predicted).alias("tn"))


def _div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def binary_metric_columns(tp: Column, fp: Column, fn: Column, tn: Column) -> dict[str, Column]:
    """Accuracy, per-class precision / recall / F1, macro and support-weighted F1; x/0 = 0."""
    n = tp + fp + fn + tn
    prec_p, rec_p = _div(tp, tp + fp), _div(tp, tp + fn)
    prec_n, rec_n = _div(tn, tn + fn), _div(tn, tn + fp)
    f1_p = _div(2 * prec_p * rec_p, prec_p + rec_p)
    f1_n = _div(2 * prec_n * rec_n, prec_n + rec_n)
    sup_p, sup_n = tp + fn, tn + fp
    return {
        "accuracy": _div(tp + tn, n), "precision_pos": prec_p, "recall_pos": rec_p, "f1_pos": f1_p,
        "precision_neg": prec_n, "recall_neg": rec_n, "f1_neg": f1_n, "macro_f1": (f1_p + f1_n) / 2,
        "weighted_f1": _div(f1_p * sup_p + f1_n * sup_n, n),
        "support_pos": sup_p.cast("double"), "support_neg": sup_n.cast("double"),
    }


def binary_metrics(df: DataFrame, actual: Column, predicted: Column) -> DataFrame:
    """(metric, value) rows of :func:`binary_metric_columns` over one scored table."""
    counts = binary_counts(df, actual, predicted)
    cols = binary_metric_columns(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    pairs = F.array(*[F.struct(F.lit(k).alias("metric"), v.alias("value")) for k, v in cols.items()])
    return counts.select(F.inline(pairs))


def roc_auc(df: DataFrame, actual: Column, score: Column) -> DataFrame:
    """Exact ROC AUC with ties counting one half, plus class sizes: (auc, n_pos, n_neg).

    Scores are grouped to distinct values; each group's positives beat the
    negatives with lower scores (a running total over the sorted groups) and
    tie with those of equal score. AUC is null when a class is empty.
    """
    groups = (df.groupBy(score.alias("s"))
              .agg(F.count_if(actual).alias("pos"), F.count_if(~actual).alias("neg")))
    ranked = running_total(groups, [F.col("s")], ["neg"])
    agg = ranked.agg(F.sum(F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg"))).alias("_w"),
                     F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    return agg.select(F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                             F.col("_w") / (F.col("n_pos").cast("double") * F.col("n_neg")))
                      .alias("auc"),
                      F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
                      F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"))


def threshold_grid(start: float = 0.35, stop: float = 0.52, step: float = 0.005) -> list[float]:
    n = int(round((stop - start) / step)) + 1
    return [round(start + i * step, 3) for i in range(n)]


def sweep_metrics(scored: DataFrame, actual: Column, prob: Column, thresholds: Sequence[float],
                  group_cols: Sequence[str] = ()) -> DataFrame:
    """Per (group, threshold): the binary metrics of predicting positive when prob >= threshold."""
    grid = F.array(*[F.lit(t) for t in thresholds])
    rows = scored.select(*group_cols, actual.alias("_a"), prob.alias("_p"), F.explode(grid).alias("threshold"))
    counts = (rows.groupBy(*group_cols, "threshold")
              .agg(F.count_if(F.col("_a") & (F.col("_p") >= F.col("threshold"))).alias("tp"),
                   F.count_if(~F.col("_a") & (F.col("_p") >= F.col("threshold"))).alias("fp"),
                   F.count_if(F.col("_a") & (F.col("_p") < F.col("threshold"))).alias("fn"),
                   F.count_if(~F.col("_a") & (F.col("_p") < F.col("threshold"))).alias("tn")))
    cols = binary_metric_columns(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return counts.select(*group_cols, "threshold", *[v.alias(k) for k, v in cols.items()])


def grouped_roc_auc(df: DataFrame, keys: Sequence[str], actual: Column, score: Column) -> DataFrame:
    """Exact ROC AUC per group (ties count one half): scores are counted per distinct value
    within each group and each positive beats the negatives with lower scores."""
    from pyspark.sql import Window
    k = list(keys)
    g = df.groupBy(*k, score.alias("_s")).agg(F.count_if(actual).alias("_pos"), F.count_if(~actual).alias("_neg"))
    w = Window.partitionBy(*k).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    g = g.withColumn("_below", F.coalesce(F.sum("_neg").over(w), F.lit(0)))
    return g.groupBy(*k).agg(
        F.when((F.sum("_pos") > 0) & (F.sum("_neg") > 0),
               F.sum(F.col("_pos") * (F.col("_below") + 0.5 * F.col("_neg")))
               / (F.sum("_pos").cast("double") * F.sum("_neg"))).alias("auc"))


def threshold_decision(probabilities: Column, dropout_index: int = 0, threshold: float | None = 0.425,
                       multipliers: Sequence[float] | None = None) -> Column:
    """Class decision from a class-probability array.

    Binary mode (``threshold`` given): the dropout class when its probability is at
    least the threshold, else the other class (for two classes). Multiclass mode
    (``multipliers`` given): scale each probability, renormalise (a zero sum gives
    all zeros) and take the first class with the largest value.
    """
    if multipliers is None:
        other = 1 - dropout_index
        return F.when(F.element_at(probabilities, dropout_index + 1) >= threshold, F.lit(dropout_index)) \
            .otherwise(F.lit(other))
    weights = F.array(*[F.lit(float(m)) for m in multipliers])
    scaled = F.zip_with(probabilities, weights, lambda p, w: p * w)
    total = F.aggregate(scaled, F.lit(0.0), lambda acc, v: acc + v)
    normed = F.when(total == 0, F.transform(scaled, lambda v: F.lit(0.0))).otherwise(
        F.transform(scaled, lambda v: v / total))
    return (F.array_position(normed, F.array_max(normed)) - 1).cast("int")
