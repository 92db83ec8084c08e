"""Near-duplicate texts: all links between shingle sets of high Jaccard similarity.

Sets are tiled by keys that similar sets share, and within a tile only sets of matching
size bands meet. Bits that one set's hashed bitmap has and the other's lacks bound their
overlap from above; pairs that pass have their sorted arrays intersected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.words import mix, shingle_sets, slices
from cohortlens.session import free_shuffles, materialize, number_rows
from cohortlens.sources.tables import read_table

#: Minimum hashes in a key, and how likely a pair at the threshold may share no key at all.
KEY_HASHES, MISS = 4, 1e-9
BITMAP_WORDS = 16
TILE_ROWS = 2048
#: Sets of each tile that meet the others in a round, and rounds before all pairs still open meet.
PIVOTS, PIVOT_ROUNDS = 4, 2


def key_count(percent: int) -> int:
    """Keys a set needs so that two sets at the threshold meet but for a chance of MISS."""
    return math.ceil(math.log(MISS) / math.log1p(-((percent / 100) ** KEY_HASHES)))


def tile_keys(sets: np.ndarray, at: np.ndarray, keys: int) -> np.ndarray:
    """One row of keys for each non-empty set; equal sets get equal keys."""
    multipliers = mix(np.arange(1, keys * KEY_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    short, begin = (sets >> np.uint64(32)).astype(np.uint32), at[:-1][np.diff(at) > 0]
    out = np.zeros((len(begin), keys), np.uint64)
    for k in range(keys):
        for m in multipliers[k * KEY_HASHES : (k + 1) * KEY_HASHES]:
            out[:, k] = mix(out[:, k] + np.minimum.reduceat(short * m, begin) + np.uint64(k + 1))
    return out


def _signatures(words: int, keys: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets, at = shingle_sets(part.column("text"), words)
                size = np.diff(at)
                some = size > 0
                begin = at[:-1][some]
                total, crossed = np.zeros((2, len(size)), np.uint64)
                found = np.zeros((0, keys), np.uint64)
                if len(begin):
                    total[some] = np.add.reduceat(mix(sets), begin)
                    crossed[some] = np.bitwise_xor.reduceat(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), begin)
                    found = tile_keys(sets, at, keys)
                ends = np.concatenate([[0], np.cumsum(some * keys)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc_id"), pa.array(size), pa.array(total.view(np.int64)),
                     pa.array(crossed.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel().view(np.int64)))],
                    names=["row", "doc_id", "n_shingles", "set_a", "set_b", "keys"])

    return run


def _sets(words: int):
    """Each text's sorted shingles and its bitmap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets, at = shingle_sets(part.column("text"), words)
                owner = np.repeat(np.arange(part.num_rows), np.diff(at))
                bit = sets & np.uint64(64 * BITMAP_WORDS - 1)
                bits = np.zeros((part.num_rows, BITMAP_WORDS), np.uint64)
                np.bitwise_or.at(bits, (owner, (bit >> np.uint64(6)).astype(int)), np.uint64(1) << (bit & np.uint64(63)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"),
                     pa.ListArray.from_arrays(pa.array(np.arange(0, bits.size + 1, BITMAP_WORDS, dtype=np.int32)),
                                              pa.array(bits.ravel().view(np.int64))),
                     pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(sets.view(np.int64)))],
                    names=["node", "bits", "shingles"])

    return run


def _missing(size: str, bits: str, other_bits: str) -> Column:
    """At most so many shingles of the first set are in the other."""
    only = F.aggregate(F.zip_with(bits, other_bits, lambda x, y: F.bit_count(x.bitwiseAND(F.bitwise_not(y)))),
                       F.lit(0), lambda total, x: total + x)
    return F.col(size) - only


def _similar(overlap: Column, percent: int) -> Column:
    return overlap * 100 >= (F.col("n_a") + F.col("n_b") - overlap) * percent


def linked_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, n_a, b, n_b) whose sets are similar enough."""
    bits = sets.select("node", "bits")
    near = (pairs.join(bits.toDF("a", "bits_a"), "a").join(bits.toDF("b", "bits_b"), "b")
            .where(_similar(F.least(_missing("n_a", "bits_a", "bits_b"), _missing("n_b", "bits_b", "bits_a")), percent))
            .select("a", "n_a", "b", "n_b"))
    arrays = sets.select("node", "shingles")
    return (near.join(arrays.toDF("a", "set_a"), "a").join(arrays.toDF("b", "set_b"), "b")
            .where(_similar(F.size(F.array_intersect("set_a", "set_b")), percent)).select("a", "b"))


def pairs_within_bound(n: np.ndarray, bits: np.ndarray, component: np.ndarray, percent: int,
                       first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows, one of ``first`` and one of ``second``, that may be similar and aren't connected.

    Both sides go in order of size, so that a band of one meets only matching sizes of the other.
    """
    first, second = first[np.argsort(n[first], kind="stable")], second[np.argsort(n[second], kind="stable")]
    found = [np.zeros((2, 0), np.int64)]
    for i in range(0, len(first), 64):
        a = first[i : i + 64]
        b = second[slice(*np.searchsorted(n[second], [n[a[0]] * percent / 100, n[a[-1]] * 100 / percent + 1]))]
        only_a = np.bitwise_count(bits[a][:, None] & ~bits[b][None]).sum(2, dtype=np.int64)
        only_b = np.bitwise_count(bits[b][None] & ~bits[a][:, None]).sum(2, dtype=np.int64)
        overlap = np.minimum(n[a][:, None] - only_a, n[b][None] - only_b)
        near = overlap * 100 >= (n[a][:, None] + n[b][None] - overlap) * percent
        x, y = np.nonzero(near & (component[a][:, None] != component[b][None]))
        found.append(np.stack([a[x], b[y]]))
    return tuple(np.concatenate(found, 1))


def tile_pairs(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, n_a, b, n_b) of unconnected sets in one tile that their bitmaps allow.

    A large tile is cut into blocks, and each pair of blocks is a task's work of its own.
    """
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        n, node, component = (rows[c].to_numpy() for c in ("n", "node", "component"))
        bits = np.stack(rows.bits.to_numpy()).view(np.uint64)
        own, low, high = rows.block.to_numpy(), rows.low.iloc[0], rows.high.iloc[0]
        x, y = pairs_within_bound(n, bits, component, percent, np.flatnonzero(own == low), np.flatnonzero(own == high))
        out = pd.DataFrame({"node": node[x], "n": n[x], "node_b": node[y], "n_b": n[y]})
        return out[out.node < out.node_b] if low == high else out

    blocks = tiles.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("blocks"))
    placed = (tiles.select("key", "node", "n", "component").join(blocks, "key").join(sets.select("node", "bits"), "node")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    return _ordered(placed.groupBy("key", "low", "high").applyInPandas(
        search, "node bigint, n bigint, node_b bigint, n_b bigint"), percent)


def _ordered(pairs: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, n_a, b, n_b) of sets in one size band, from (node, n, node_b, n_b)."""
    first = F.col("node") < F.col("node_b")
    return pairs.where(F.least("n", "n_b") * 100 >= F.greatest("n", "n_b") * percent).select(
        F.least("node", "node_b").alias("a"), F.when(first, F.col("n")).otherwise(F.col("n_b")).alias("n_a"),
        F.greatest("node", "node_b").alias("b"), F.when(first, F.col("n_b")).otherwise(F.col("n")).alias("n_b")).distinct()


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """For every row of ``docs`` (doc_id, text, any other columns): the group its links lead to.

    Two texts link when their sets of ``words``-word shingles share at least ``percent``
    percent of their union. A text with fewer words is one shingle. One without words, or
    null, has an empty set and links with nothing. Returns row, doc_id, n_shingles,
    component_id (smallest doc_id that links lead to, itself included) and kept (the one row
    of each group that stays, with the smallest doc_id). Rows that share a doc_id are told
    apart.

    Equal sets are merged first. In each tile one set after the other meets the rest, and
    sets that are already connected are not compared again. A link at the threshold is missed with
    a chance below 1e-9.
    """
    return _groups(number_rows(docs.select("doc_id", "text")), words, percent)


def _groups(numbered: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    free_shuffles(numbered.sparkSession)
    rows = numbered.select(F.col("_row").alias("row"), "doc_id", "text")
    id_type = numbered.schema["doc_id"].dataType.simpleString()
    signatures = materialize(rows.mapInArrow(
        _signatures(words, key_count(percent)),
        f"row bigint, doc_id {id_type}, n_shingles bigint, set_a bigint, set_b bigint, keys array<bigint>"))
    same = ["n_shingles", "set_a", "set_b"]
    classes = signatures.where("n_shingles > 0").groupBy(*same).agg(
        F.min("row").alias("node"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    nodes = classes.select("node").join(signatures.select(F.col("row").alias("node"), "n_shingles", "keys"), "node")
    keyed = nodes.select("node", F.col("n_shingles").alias("n"), F.explode("keys").alias("key"))
    crowds = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = materialize(keyed.join(crowds, "key"))
    sets = materialize(shared.select("node").distinct().join(rows.select(F.col("row").alias("node"), "text"), "node")
                       .mapInArrow(_sets(words), "node bigint, bits array<bigint>, shingles array<bigint>"))
    reach = shared.groupBy("node").agg(F.sum("members").alias("reach"))
    tiles = shared.drop("members").join(reach, "node").withColumn("component", F.col("node"))
    links = None
    for _ in range(PIVOT_ROUNDS):
        # The set that shares keys with most others is often the original of many copies: it
        # connects them at once. Where copies only link with some of the others, a few more
        # sets, the same in all tiles, connect most of the rest.
        order = [F.col("reach"), *[F.xxhash64("node", F.lit(k)) for k in range(PIVOTS - 1)]]
        pivots = materialize(
            tiles.groupBy("key").agg(F.array_distinct(F.array(
                *[F.max_by(F.struct("node", "n", "component"), F.struct(o, F.col("node"))) for o in order])).alias("pivots"))
            .select("key", F.explode("pivots").alias("pivot"))
            .select("key", *[F.col(f"pivot.{c}").alias(f"{c}_b") for c in ("node", "n", "component")]))
        joined = tiles.join(pivots, "key")
        found = linked_pairs(_ordered(joined.where("node <> node_b and component <> component_b"), percent), sets, percent)
        links = materialize(found if links is None else links.union(found).distinct())
        labels = connected_components(links)
        met = pivots.select("key", F.col("node_b").alias("node"))
        tiles = (tiles.drop("component").join(met, ["key", "node"], "left_anti").join(labels, "node", "left")
                 .withColumn("component", F.coalesce("component", "node")))
        split = (tiles.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"))
                 .where("x <> y").select("key"))
        tiles = materialize(tiles.join(split, "key"))
    rest = tile_pairs(tiles, sets, percent)
    labels = materialize(connected_components(links.union(linked_pairs(rest, sets, percent))))
    grouped = classes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("first"))
    named = grouped.select(*same, "component").join(firsts, "component").select(*same, "first")
    return signatures.drop("keys").join(named, same, "left").select(
        "row", "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        ((F.col("n_shingles") == 0) | (F.col("row") == F.col("first.row"))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept."""
    numbered = number_rows(docs)
    keep = _groups(numbered, **options).where("kept").select(F.col("row").alias("_row"))
    return numbered.join(keep, "_row", "left_semi").drop("_row")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document of the ``documents`` table."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents")).drop("row", "kept")
