"""Exact top-k inner products, pruned by segment means and deviations.

A vector is cut into segments. The mean and deviation of a segment bound its part of an
inner product from above, and with it the distance from below. Bounds go from coarse to
fine segments; only rows that could still enter some query's best k are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.session import materialize
from cohortlens.sources.tables import read_table

#: Candidates and queries that one task compares.
TILE_ROWS, TILE_QUERIES = 2048, 2048
SEGMENTS = (1, 4, 16)


def segment_features(x: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations, whose inner product bounds that of the vectors."""
    width = -(-x.shape[1] // segments)
    x = np.pad(x, ((0, 0), (0, width * segments - x.shape[1]))).reshape(len(x), segments, width)
    return np.hstack([x.mean(2), x.std(2)]) * np.sqrt(width)


def best_of_tile(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per query the k rows with the highest inner product, ties to the smaller id, never its own id.

    Returns query numbers, row numbers and scores. Components must be whole numbers whose
    products sum to less than 2**53, so that float64 arithmetic is exact.
    """
    order = np.argsort(row_ids, kind="stable")
    rows, row_ids = rows[order], row_ids[order]
    own = query_ids[:, None] == row_ids[None, :]
    finest = segment_features(queries, SEGMENTS[-1]) @ segment_features(rows, SEGMENTS[-1]).T
    # The k most promising rows give the score to beat.
    first = np.argpartition(np.where(own, np.inf, -finest), min(k, len(rows)) - 1, axis=1)[:, :k]
    scores = np.einsum("qd,qkd->qk", queries, rows[first])
    scores[np.take_along_axis(own, first, 1)] = -np.inf
    bar = scores.min(1) if first.shape[1] == k else np.full(len(queries), -np.inf)
    slack = 1e-9 * (1 + np.abs(finest).max(initial=0))
    alive = ~own
    for level in SEGMENTS:
        bound = finest if level == SEGMENTS[-1] else segment_features(queries, level) @ segment_features(rows, level).T
        alive &= bound + slack >= bar[:, None]
    # One matrix product for all rows that any query still needs costs far less than single pairs.
    near = np.flatnonzero(alive.any(0))
    alive = alive[:, near]
    exact = np.where(alive, queries @ rows[near].T, -np.inf)
    if len(near) > k:
        alive &= exact >= np.partition(exact, -k, axis=1)[:, -k, None]
    q, r = np.nonzero(alive)
    exact, r = exact[q, r], near[r]
    by = np.lexsort((r, -exact, q))
    q, r, exact = q[by], r[by], exact[by]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    top = place < k
    return q[top], order[r[top]], exact[top]


def top_inner_products(queries: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    """The k rows with the highest inner product for each query, both (vec_id, vector of long).

    A row with the query's vec_id isn't compared with it. Returns query_id, rank, vec_id and
    score, ties to the smaller vec_id. Shorter vectors count as ending in zeros.
    """
    packs = max(1, -(-rows.count() // TILE_ROWS))
    blocks = max(1, -(-queries.count() // TILE_QUERIES))

    def sent(df: DataFrame, own: int, other: int, own_name: str, other_name: str) -> DataFrame:
        return (df.withColumn(own_name, F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int"))
                .withColumn(other_name, F.explode(F.sequence(F.lit(0), F.lit(other - 1)))))

    def dense(vectors: pd.Series, width: int) -> np.ndarray:
        out = np.zeros((len(vectors), width))
        for row, vector in zip(out, vectors):
            row[: len(vector)] = vector
        return out

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        width = max(map(len, [*left.vector, *right.vector]))
        q, r, score = best_of_tile(dense(left.vector, width), left.vec_id.to_numpy(),
                                   dense(right.vector, width), right.vec_id.to_numpy(), k)
        return pd.DataFrame({"query_id": left.vec_id.to_numpy()[q], "vec_id": right.vec_id.to_numpy()[r],
                             "score": score.astype("int64")})

    tile = ["block", "pack"]
    found = (sent(queries, blocks, packs, "block", "pack").groupBy(*tile)
             .cogroup(sent(rows, packs, blocks, "pack", "block").groupBy(*tile))
             .applyInPandas(search, "query_id bigint, vec_id bigint, score bigint"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector): components as floor(scale x component).

    Rows without an id, null vectors and vectors with a null or non-finite component are left
    out; repeated rows count once.
    """
    x = F.col("embedding")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    return (embeddings.where(F.col("vec_id").isNotNull() & x.isNotNull() & usable)
            .select("vec_id", whole.alias("vector")).dropDuplicates())


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best five of all ``embeddings`` for each vector whose id is divisible by 50."""
    vectors = materialize(whole_vectors(read_table(spark, tables_dir, "embeddings")))
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors)
