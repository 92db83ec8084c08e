"""Removal of long passages that occur earlier, byte for byte, anywhere in a table of texts.

This is the work of a suffix array sorted to a fixed depth, done for a cover sample of the
suffixes. The cover is chosen by content: of all 40-byte strings in a window of 100 bytes, the
one with the least hash. Equal windows thus have cover suffixes at equal places. Suffixes are
sorted one bucket of equal first 40 bytes at a time; fingerprints of what surrounds them
settle ties. Only windows at the edges of a repeated passage are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.words import mix, powers, slices, text_buffer
from cohortlens.session import free_shuffles, materialize, number_rows
from cohortlens.sources.tables import read_table

LENGTH, GRAM = 100, 40
SIDE = (LENGTH - GRAM) // 2
#: Bytes whose windows are handled at once; a longer text is cut into overlapping blocks.
BLOCK = 1 << 20
_PLACE = np.uint64((1 << 21) - 1)
_BASE = 0x9E3779B97F4A7C15

_U = np.uint64
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _U(0xA0761D6478BD642F))
_UP = powers(_BASE, BLOCK + LENGTH)
_DOWN = powers(pow(_BASE, -1, 1 << 64), BLOCK + LENGTH)


def _sums(data: np.ndarray) -> np.ndarray:
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _UP[: len(data)], out=total[1:])
    return total


def _hash(total: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((total[end] - total[begin]) * _DOWN[begin])


def packed(start, place, count):
    """Neighbouring windows as one number: first start, the cover suffix's distance from it, their number."""
    return start << 16 | place << 8 | count


def hashes_at(text: np.ndarray, begin: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from each position on; positions ascend."""
    out = np.empty(len(begin), np.uint64)
    for low in range(int(begin[0]), int(begin[-1]) + 1, BLOCK) if len(begin) else ():
        some = slice(*np.searchsorted(begin, [low, low + BLOCK]))
        if some.start < some.stop:
            out[some] = _hash(_sums(text[low : low + BLOCK + width - 1]), begin[some] - low, begin[some] - low + width)
    return out


def blocks(at: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """First text, last text + 1, first byte and last byte + 1 of each block of windows."""
    i, n = 0, len(at) - 1
    while i < n:
        if at[i + 1] - at[i] > BLOCK:
            for low in range(at[i], at[i + 1] - LENGTH + 1, BLOCK):
                yield i, i + 1, low, min(low + BLOCK + LENGTH - 1, int(at[i + 1]))
            i += 1
        else:
            j = int(np.searchsorted(at, at[i] + BLOCK, "right")) - 1
            yield i, j, int(at[i]), int(at[j])
            i = j


def cover(data: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Cover suffixes and the windows they stand for.

    Yields arrays: text, windows (see :func:`packed`), hash of the cover suffix's first bytes,
    fingerprint of all bytes of these windows.
    """
    for first, last, low, high in blocks(at):
        n = high - low
        if n < LENGTH:
            continue
        total = _sums(data[low:high])
        begin = np.arange(n - GRAM + 1)
        gram = _hash(total, begin, begin + GRAM)
        least = gram & ~_PLACE | begin.astype(_U)
        width = 1
        while width * 2 <= LENGTH - GRAM + 1:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = LENGTH - GRAM + 1 - width
        least = np.minimum(least[: len(least) - rest], least[rest:])
        place = (least & _PLACE).astype(np.int64)
        inside = np.ones(n - LENGTH + 1, bool)
        for end in at[first + 1 : last] - low:  # windows must not cross into the next text
            inside[max(0, end - LENGTH + 1) : end] = False
        fresh = inside.copy()
        fresh[1:] &= ~inside[:-1] | (place[1:] != place[:-1])
        start = np.flatnonzero(fresh)
        if not len(start):
            continue
        stops = np.flatnonzero(np.append(inside[:-1] & (~inside[1:] | fresh[1:]), inside[-1]))
        count = stops - start + 1
        text = np.searchsorted(at, start + low, "right") - 1
        print_ = mix(_hash(total, start, start + count + LENGTH - 1) + (place[start] - start).astype(_U) * _U(128)
                     + count.astype(_U))
        yield text, packed(start + low - at[text], place[start] - start, count), gram[place[start]], print_


def _cover_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cover suffixes; ``again`` marks those that a batch already has from an earlier place.

    These need no partner from another task, so they get a bucket of their own and a passage
    that fills many texts doesn't meet in one task.
    """
    for batch in batches:
        for part in slices(batch):
            turn = np.empty(part.num_rows, np.int64)
            turn[pc.sort_indices(part, [("doc_id", "ascending"), ("row", "ascending")], null_placement="at_start")
                 .to_numpy()] = np.arange(part.num_rows)
            for text, windows, bucket, print_ in cover(*text_buffer(part.column("text"))):
                order = np.lexsort((windows, turn[text], print_, bucket))
                sorted_bucket, sorted_print = bucket[order], print_[order]
                again = np.zeros(len(text), bool)
                again[order[1:]] = (sorted_bucket[1:] == sorted_bucket[:-1]) & (
                    sorted_print[1:] == sorted_print[:-1])
                bucket = np.where(again, mix(print_ + turn[text].astype(_U) * _U(_BASE) + windows.astype(_U)), bucket)
                take = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(take), part.column("row").take(take), pa.array(windows),
                     pa.array(bucket.view(np.int64)), pa.array(print_.view(np.int64)), pa.array(again)],
                    names=["doc_id", "row", "windows", "bucket", "print", "again"])


def _side_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each cover suffix in question, a hash of it with the bytes to its left, and to its right.

    A window reaches at least SIDE bytes to one side of its cover suffix's first bytes, so it
    can only be repeated if that hash is. The windows are split accordingly.
    """
    for batch in batches:
        for part in slices(batch):
            data, at = text_buffer(part.column("text"))
            for i, asked in enumerate(part.column("asked")):
                asked = asked.values.to_numpy()
                asked = asked[np.argsort((asked >> 16) + (asked >> 8 & 255), kind="stable")]
                start, count = asked >> 16, asked & 255
                suffix = start + (asked >> 8 & 255)
                text, end, windows, found = data[at[i] : at[i + 1]], start + count, [], []
                for begin, low, high in ((suffix - SIDE, start, np.minimum(end, suffix - SIDE + 1)),
                                         (suffix, np.maximum(start, suffix - SIDE), end)):
                    some = high > low
                    windows.append(packed(low, 0, high - low)[some])
                    found.append(hashes_at(text, begin[some], GRAM + SIDE) + _U(len(found)))
                windows, found = np.concatenate(windows), np.concatenate(found)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row").take(pa.array(np.full(len(windows), i))), pa.array(windows),
                     pa.array(found.view(np.int64))], names=["row", "windows", "print"])


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A fingerprint of every window in question."""
    for batch in batches:
        for part in slices(batch):
            data, at = text_buffer(part.column("text"))
            for i, windows in enumerate(part.column("asked")):
                windows = windows.values.to_numpy()
                begin, count = windows >> 16, windows & 255
                ends = np.cumsum(count)
                start = np.unique(np.arange(ends[-1]) + np.repeat(begin - ends + count, count))
                same = pa.array(np.full(len(start), i))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(same), part.column("row").take(same), pa.array(packed(start, 0, 1)),
                     pa.array(hashes_at(data[at[i] : at[i + 1]], start, LENGTH).view(np.int64))],
                    names=["doc_id", "row", "windows", "print"])


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            data, at = text_buffer(part.column("text"))
            size, removed, spans, digest = np.diff(at), [], [], []
            for i, windows in enumerate(part.column("repeated")):
                text = data[at[i] : at[i + 1]]
                if windows.is_valid:
                    windows = windows.values.to_numpy()
                    begin = windows >> 16
                    edges = (np.bincount(begin, minlength=len(text) + 1)
                             - np.bincount(begin + (windows & 255) + LENGTH - 1, minlength=len(text) + 1))
                    gone = np.cumsum(edges[:-1]) > 0
                    removed.append(int(gone.sum()))
                    spans.append(int(gone[0]) + int(np.sum(gone[1:] & ~gone[:-1])))
                    text = text[~gone]
                else:
                    removed.append(0)
                    spans.append(0)
                digest.append(sha256(text.tobytes()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(size), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(digest, pa.string())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_windows(rows: DataFrame) -> DataFrame:
    """(row, repeated) for texts with 100-byte strings that also start earlier.

    ``rows`` has doc_id, row and text; earlier means a smaller (doc_id, row), or an earlier start in the
    same text. Each item of ``repeated`` stands for neighbouring strings, see :func:`packed`.
    """
    kind = rows.schema["doc_id"].dataType.simpleString()
    suffixes = rows.mapInArrow(
        _cover_rows, f"doc_id {kind}, row bigint, windows bigint, bucket bigint, print bigint, again boolean")
    order = ["doc_id", "row", "windows"]
    bucket = Window.partitionBy("bucket")
    marked = materialize(
        suffixes.withColumn("nth", F.row_number().over(Window.partitionBy("bucket", "print").orderBy(*order)))
        .withColumn("several", F.min("print").over(bucket) != F.max("print").over(bucket))
        .where("again or nth > 1 or several").select("row", "windows", (F.col("again") | (F.col("nth") > 1)).alias("whole")))

    def texts_with(asked: DataFrame) -> DataFrame:
        return rows.join(asked.groupBy("row").agg(F.collect_list("windows").alias("asked")), "row")

    # What surrounds these suffixes is new, but parts of it may have occurred.
    sides = texts_with(marked.where(~F.col("whole"))).select("doc_id", "row", "text", "asked").mapInArrow(
        _side_rows, "row bigint, windows bigint, print bigint")
    shared = sides.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("print"))).where("n > 1")
    windows = texts_with(shared).select("doc_id", "row", "text", "asked").mapInArrow(
        _window_rows, f"doc_id {kind}, row bigint, windows bigint, print bigint")
    again = (windows.withColumn("nth", F.row_number().over(Window.partitionBy("print").orderBy(*order)))
             .where("nth > 1").select("row", "windows"))
    return (marked.where("whole").select("row", "windows").union(again)
            .groupBy("row").agg(F.collect_list("windows").alias("repeated")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every text of ``docs`` (doc_id, text) without passages that occur earlier.

    A byte goes if a string of 100 bytes that also starts earlier covers it; strings are judged
    on the whole input and never cross texts. Returns doc_id, n_bytes, n_removed, n_spans
    (removed runs) and kept_sha256. Null texts count as empty; texts under 100 bytes stay whole.
    Of rows that share a doc_id, the one read first is earlier.
    """
    free_shuffles(docs.sparkSession)
    rows = number_rows(docs.select("doc_id", "text"), "row")
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Stored, so that the shuffle files of the search are gone before the texts are shuffled once more.
    repeated = materialize(repeated_windows(rows))
    return rows.join(repeated, "row", "left").select("doc_id", "text", "repeated").mapInArrow(
        _removed, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages removed from the whole ``documents`` table."""
    return remove_repeats(read_table(spark, tables_dir, "documents"))
