"""Row selection by key with map-side pre-aggregation.

Picking one row per key is written as a grouped ``max``/``min`` over a struct
rather than a window: the partial aggregate runs before the shuffle, so a key
holding a large share of the rows ships one row per task, not all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
                 latest: bool = True) -> DataFrame:
    """One row per key: the greatest (or least) by ``order``, all columns kept."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]).alias("_row")
    agg = F.max(packed) if latest else F.min(packed)
    return (df.groupBy(*keys).agg(agg.alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in order + rest])
            .select(*df.columns))


def current_predictions(predictions: DataFrame, *columns: str) -> DataFrame:
    """Each student's current prediction: latest predicted_at, then highest prediction_id.

    With ``columns`` named, the result is student_id plus those columns and
    the scan reads only what the pick needs; without, all columns are kept.
    """
    order = ["predicted_at", "prediction_id"]
    if not columns:
        return pick_per_key(predictions, "student_id", order, latest=True)
    extra = [c for c in columns if c not in order and c != "student_id"]
    picked = pick_per_key(predictions.select("student_id", *order, *extra), "student_id", order, latest=True)
    return picked.select("student_id", *[c for c in columns if c != "student_id"])


def first_outcomes(outcomes: DataFrame, *columns: str) -> DataFrame:
    """Each student's outcome row with the lowest outcome_id (student_id plus ``columns`` if named)."""
    if not columns:
        return pick_per_key(outcomes, "student_id", ["outcome_id"], latest=False)
    extra = [c for c in columns if c not in ("student_id", "outcome_id")]
    picked = pick_per_key(outcomes.select("student_id", "outcome_id", *extra), "student_id", ["outcome_id"],
                          latest=False)
    return picked.select("student_id", *[c for c in columns if c != "student_id"])


def global_rank(df: DataFrame, order: Sequence, name: str = "rank") -> DataFrame:
    """Adds a 1-based position in ``order`` without funnelling rows into one task.

    The frame is range-partitioned and sorted, each row gets its position
    within its partition, and a per-partition offset (one small row per
    partition, broadcast) turns that into the global position. The sorted
    frame is checkpointed once so both uses see the same partitions. ``order`` must
    be a total order for the result to be deterministic.
    """
    from cohortlens.session import materialize
    ordered = materialize(df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
                          .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("_pos", F.col("_mid") - (F.col("_pid").cast("bigint") * (1 << 33)))
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    from pyspark.sql import Window
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select("_pid", "_off")
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_pos") + 1).cast("int"))
            .drop("_pid", "_mid", "_pos", "_off"))


def running_total(df: DataFrame, order: Sequence, values: Sequence[str], suffix: str = "_before") -> DataFrame:
    """Adds, per value column, the total of that column over all rows strictly earlier in
    ``order`` (a total order), computed per range partition plus partition offsets."""
    from pyspark.sql import Window
    from cohortlens.session import materialize
    ordered = materialize(df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
                          .withColumn("_mid", F.monotonically_increasing_id()))
    w_in = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    totals = ordered.groupBy("_pid").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    w_off = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_t_{v}").over(w_off), F.lit(0)).alias(f"_o_{v}")
                                      for v in values])
    out = ordered.join(F.broadcast(offsets), "_pid")
    for v in values:
        out = out.withColumn(f"{v}{suffix}", F.coalesce(F.sum(v).over(w_in), F.lit(0)) + F.col(f"_o_{v}"))
    return out.drop("_pid", "_mid", *[f"_o_{v}" for v in values])
