"""Mixing documents of several sources to target shares.

Documents get hash-random keys and are put in key order within their source. Prefix sums
of their sizes, taken per key range and then over the ranges, say where each source's
budget ends, wherever its documents lie; a source with a larger budget than text repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.session import materialize, number_rows
from cohortlens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Documents that one key range holds on average.
RANGE_ROWS = 1_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                   most_epochs: int = 2) -> DataFrame:
    """Words to take from each source, given (source, source_size).

    Sources in code-point order, null last, get ``weights`` in turn and divide ``share``
    times all words by weight. No source gives more than ``most_epochs`` times its words;
    what is over goes to the others by weight. One level divides all: a source gets
    weight x level or its cap, whichever is less.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    cap = F.col("source_size") * most_epochs
    by_cap = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everywhere = by_cap.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everywhere) * share - F.coalesce(F.sum(cap).over(before), F.lit(0))
    open_weight = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = weighted.withColumns({"level": left / open_weight, "place": F.row_number().over(by_cap)})
    # Sources fill up in this order; the first that doesn't sets the level for itself and the rest.
    first_open = F.min(F.when(F.col("level") * F.col("weight") < cap, F.struct("place", "level"))).over(everywhere)
    return levels.withColumn("first", first_open).select(
        "source", "source_size",
        F.when(F.col("place") >= F.col("first.place"), F.col("first.level") * F.col("weight"))
        .otherwise(cap.cast("double")).alias("target"))


def mix(docs: DataFrame, seed: int = 17, **targets) -> DataFrame:
    """How much of every row of ``docs`` (doc_id, text, source) goes into the mix.

    Returns row, doc_id, size, source_size, target, taken (words, repeats counted) and
    copies (whole documents that come nearest). A source gives its target rounded down:
    whole passes over its documents, then one more in random order up to the exact word.
    The order depends on doc_id and ``seed`` only, so reruns agree. Null texts have no
    words; null is a source of its own; an empty table gives no rows.
    """
    return _mix(docs.withColumn("_row", F.monotonically_increasing_id()), seed, **targets)


def _mix(numbered: DataFrame, seed: int = 17, **targets) -> DataFrame:
    sized = materialize(numbered.select(
        F.col("_row").alias("row"), "doc_id", F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"), F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1).alias("key")))
    ranges = max(1, sized.count() // RANGE_ROWS)
    ranged = sized.withColumn("key_range", F.floor(F.col("key") / F.lit(2.0**63) * ranges))
    parts = ranged.groupBy("source", "key_range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    goals = source_targets(parts.groupBy("source").agg(F.sum("range_size").alias("source_size")), **targets)
    places = starts.join(goals, starts.source.eqNullSafe(goals.source)).select(
        F.coalesce(starts.source, F.lit("")).alias("_source"), starts.source.isNull().alias("_none"),
        "key_range", "range_start", "source_size", "target")
    keyed = ranged.withColumns({"_source": F.coalesce("source", F.lit("")), "_none": F.col("source").isNull()})
    within = (Window.partitionBy("_none", "_source", "key_range").orderBy("key", "doc_id", "size", "row")
              .rowsBetween(Window.unboundedPreceding, -1))
    goal = F.floor("target")
    passes = F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0)
    rest = goal - F.col("passes") * F.col("source_size") - F.col("before")
    extra = F.greatest(F.lit(0), F.least("size", rest))
    return (keyed.withColumn("in_range", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(places, ["_none", "_source", "key_range"])
            .withColumns({"before": F.col("range_start") + F.col("in_range"), "passes": passes})
            .withColumn("extra", extra)
            .select("row", "doc_id", "size", "source_size", "target",
                    (F.col("passes") * F.col("size") + F.col("extra")).cast("bigint").alias("taken"),
                    (F.col("passes") + (F.col("extra") * 2 > F.col("size")).cast("int")).cast("int").alias("copies")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix holds them: whole documents, repeated or left out, all columns kept."""
    numbered = number_rows(docs)
    copies = _mix(numbered, **options).where("copies > 0").select(F.col("row").alias("_row"), F.col("copies").alias("_n"))
    return (numbered.join(copies, "_row")
            .withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("_n")))).select(*docs.columns))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of the whole ``documents`` table."""
    return mix(read_table(spark, tables_dir, "documents")).drop("row")
