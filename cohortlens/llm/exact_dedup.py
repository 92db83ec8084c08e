"""Exact duplicate texts, found by composable polynomial fingerprints.

A text is cut into chunks that are hashed on their own; the hashes combine to the hash of
the whole by shifting each by the length that follows it. Texts with equal fingerprints
are then compared chunk by chunk, so a text of any length is never held beside another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.words import slices, text_buffer
from cohortlens.session import materialize, number_rows
from cohortlens.sources.tables import read_table

PRIME = (1 << 31) - 1
#: One fingerprint part for each base, 93 bits together.
BASES = (1_103_515_245, 1_664_525_013, 214_013_211)
CHUNK = 1 << 16
#: Bits of the bitmap that tells which texts to compare; 8 MB.
BITMAP_BITS = 1 << 26

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def _power_table(base: int) -> np.ndarray:
    out = [1]
    for _ in range(CHUNK - 1):
        out.append(out[-1] * base % PRIME)
    return np.array(out, np.uint64)


def combine(left: int, right: int, right_length: int, base: int) -> int:
    """The fingerprint of two joined strings from the fingerprints of both."""
    return (left * pow(base, right_length, PRIME) + right) % PRIME


def fingerprints(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of fingerprint parts for each text; A-Z count as a-z."""
    length = np.diff(at)
    chunks = -(-length // CHUNK)
    text = np.repeat(np.arange(len(length)), chunks)
    number = np.arange(len(text)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
    begin = at[:-1][text] + number * CHUNK
    end = np.minimum(begin + CHUNK, at[1:][text])
    out = np.zeros((len(length), len(BASES)), np.uint64)
    if not len(text):
        return out
    value = _FOLD[data].astype(np.uint64) + np.uint64(1)
    after = np.repeat(end, end - begin) - 1 - np.arange(at[0], at[-1])
    for k, base in enumerate(BASES):
        part = np.add.reduceat(value * _POWERS[k][after], begin) % np.uint64(PRIME)
        out[text[number == 0], k] = part[number == 0]
        for i in np.flatnonzero(number > 0):
            out[text[i], k] = combine(int(out[text[i], k]), int(part[i]), int(end[i] - begin[i]), base)
    return out


_POWERS = [_power_table(b) for b in BASES]


def _prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            data, at = text_buffer(part.column("text"))
            f = fingerprints(data, at)
            raw = data.tobytes().lower()
            digest = [sha256(raw[a:b]).hexdigest() for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("row"), pa.array(np.diff(at)),
                 pa.array(((f[:, 0] << np.uint64(31)) | f[:, 1]).astype(np.int64)), pa.array(f[:, 2].astype(np.int64)),
                 pa.array(digest)],
                names=["doc_id", "row", "n_bytes", "print_a", "print_b", "text_sha256"])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every chunk of every text, case folded, with the fingerprint of its text."""
    for batch in batches:
        for part in slices(batch):
            data, at = text_buffer(part.column("text"))
            raw = data.tobytes().lower()
            rows = [(i, n, raw[p : min(p + CHUNK, at[i + 1])])
                    for i in range(len(at) - 1) for n, p in enumerate(range(at[i], at[i + 1], CHUNK))]
            take = pa.array([r[0] for r in rows], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c).take(take) for c in PRINT),
                 pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.binary())],
                names=[*PRINT, "chunk_no", "chunk"])


PRINT = ["n_bytes", "print_a", "print_b"]


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id, text, any other columns): its duplicate group.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. The row
    with the largest doc_id stays, null being the smallest; of rows that share that doc_id
    one stays. Returns row (a number of the input row), doc_id, keep_id, group_size, kept and
    text_sha256. An empty table gives no rows.
    """
    return _groups(number_rows(docs.select("doc_id", "text")))


def _possible(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose number may be in ``wanted``: all that are, and others only if a bit is shared.

    The bitmap has a fixed size, so it can go to every task however many rows are wanted.
    """
    slot = F.expr(f"cast(xxhash64(row) & {BITMAP_BITS - 1} as int)")
    filled = (wanted.select(slot.alias("slot")).groupBy(F.expr("slot >> 6").alias("place"))
              .agg(F.expr("bit_or(1L << (slot & 63))").alias("bits")).toArrow())
    bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
    bitmap[filled["place"].to_numpy()] = filled["bits"].to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast(bitmap)

    def is_set(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy()
        return pd.Series(shared.value[at >> 6] >> (at & 63) & 1 == 1)

    return rows.where(F.pandas_udf(is_set, "boolean")(slot))


def _groups(numbered: DataFrame) -> DataFrame:
    rows = numbered.select("doc_id", F.col("_row").alias("row"), "text")
    id_type = numbered.schema["doc_id"].dataType.simpleString()
    prints = materialize(rows.mapInArrow(
        _prints, f"doc_id {id_type}, row bigint, n_bytes bigint, print_a bigint, print_b bigint, text_sha256 string"))
    suspects = prints.groupBy(*PRINT).agg(F.count(F.lit(1)).alias("n")).where("n > 1 and n_bytes > 0")
    copies = materialize(prints.join(suspects.select(*PRINT), PRINT, "left_semi").select("row", *PRINT))
    # Most texts have no copy and stay where they are.
    texts = copies.join(_possible(rows.select("row", "text"), copies), "row")
    # Copies collapse before the shuffle: a task sends each distinct chunk once.
    distinct = (texts.select(*PRINT, "text")
                .mapInArrow(_chunks, "n_bytes bigint, print_a bigint, print_b bigint, chunk_no bigint, chunk binary")
                .groupBy(*PRINT, "chunk_no", "chunk").agg(F.lit(1).alias("one")))
    differ = (distinct.groupBy(*PRINT, "chunk_no").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select(*PRINT).distinct().withColumn("differ", F.lit(True)))
    # Texts that share a fingerprint and yet differ are told apart by their SHA-256.
    told = (prints.join(differ, PRINT, "left")
            .withColumn("variant", F.when(F.col("differ"), F.col("text_sha256")).otherwise("")))
    key = [*PRINT, "variant"]
    groups = told.groupBy(*key).agg(F.max(F.struct("doc_id", "row")).alias("keep"),
                                    F.count(F.lit(1)).alias("group_size"))
    return told.join(groups, key).select(
        "row", "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that :func:`duplicate_groups` drops, all columns kept."""
    numbered = number_rows(docs)
    keep = _groups(numbered).where("kept").select(F.col("row").alias("_row"))
    return numbered.join(keep, "_row", "left_semi").drop("_row")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate group of every document of the ``documents`` table."""
    return duplicate_groups(read_table(spark, tables_dir, "documents")).drop("row")
