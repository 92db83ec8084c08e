"""Log-probabilities of texts under a log-bilinear language model.

Frequent words are classes of their own; the others share classes by their last two bytes.
The model predicts a word's class from the two classes before it; the word follows from its
share of the class. It is trained by noise-contrastive estimation on counts over all
training text and then normalised exactly, for all contexts at once by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.words import hash_spans, mix, slices, text_buffer, word_spans
from cohortlens.session import materialize
from cohortlens.sources.tables import read_table

#: Classes: 0 ends a text, then those of word endings, then one for each of the most frequent words.
CLASSES, ENDINGS = 128, 47
END = 0
#: Most frequent words whose counts every task holds; others are looked up by a join.
KNOWN_WORDS = 1 << 18
SIZE, BATCH, NOISE = 24, 8192, 64

_U = np.uint64


def word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each text's words and its end, and where each text begins.

    An id is a hash of the word whose lowest six bits are its ending's class.
    """
    data, at = text_buffer(texts)
    starts, ends, first = word_spans(data, at)
    tail = np.maximum(starts, ends - 2)
    ending = hash_spans(data, tail, ends) % _U(ENDINGS) + _U(1)
    ids = (hash_spans(data, starts, ends) & ~_U(63) | ending).view(np.int64)
    return np.insert(ids, first[1:], END), first + np.arange(len(first))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            ids, n = np.unique(word_ids(part.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(n)], names=["word", "n"])


def classes_of(ids: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Class of each word; ``frequent`` holds the sorted ids of the words with their own."""
    if not len(frequent):
        return (ids & 63).astype(np.int64)
    at = np.minimum(np.searchsorted(frequent, ids), len(frequent) - 1)
    return np.where(frequent[at] == ids, ENDINGS + 1 + at, ids & 63)


def contexts(classes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """A number for the two classes before each word and its own; before a text stand ends."""
    one, two = np.roll(classes, 1), np.roll(classes, 2)
    one[begin] = END
    two[begin] = END
    two[np.minimum(begin + 1, len(classes) - 1)] = END
    return (two * CLASSES + one) * CLASSES + classes


def _triples(frequent: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for part in slices(batch):
                ids, at = word_ids(part.column("text"))
                if len(ids):
                    np.add.at(total, contexts(classes_of(ids, frequent), at[:-1]), 1)
        cells = np.flatnonzero(total)
        for k in range(0, len(cells), 100_000):
            some = cells[k : k + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["cell", "n"])

    return run


def train(cells: np.ndarray, counts: np.ndarray, steps: int = 600, rate: float = 0.15, seed: int = 7) -> np.ndarray:
    """log10 P(class | two classes before) for every context, by noise-contrastive estimation.

    ``cells`` number the (two before, one before, class) that occur, ``counts`` say how often.
    Each step tells drawn words from noise words of the same class frequencies. Without
    training text all classes are equally likely.
    """
    draw = np.random.default_rng(seed)
    share = np.bincount(cells % CLASSES, counts, CLASSES) + 1.0
    share /= share.sum()
    before = draw.normal(0, 0.1, (2, CLASSES, SIZE))
    target = draw.normal(0, 0.1, (CLASSES, SIZE))
    bias = np.log(share)
    parts = [before[0], before[1], target, bias]
    squares = [np.full_like(p, 1e-3) for p in parts]
    total = np.cumsum(counts)
    for step in range(steps if len(cells) else 0):
        cell = cells[np.searchsorted(total, draw.integers(0, total[-1], BATCH), "right")]
        two, one, word = cell // CLASSES**2, cell // CLASSES % CLASSES, cell % CLASSES
        noise = draw.choice(CLASSES, NOISE, p=share)
        hidden = before[0][two] + before[1][one]
        # How far the odds of being a real word are off, for the words themselves and the noise.
        real = 1 / (1 + np.exp(-(np.sum(hidden * target[word], 1) + bias[word] - np.log(NOISE * share[word])))) - 1
        false = 1 / (1 + np.exp(-(hidden @ target[noise].T + bias[noise] - np.log(NOISE * share[noise]))))
        back = real[:, None] * target[word] + false @ target[noise]
        slopes = [np.zeros_like(p) for p in parts]
        np.add.at(slopes[0], two, back)
        np.add.at(slopes[1], one, back)
        np.add.at(slopes[2], word, real[:, None] * hidden)
        np.add.at(slopes[2], noise, false.T @ hidden)
        np.add.at(slopes[3], word, real)
        np.add.at(slopes[3], noise, false.sum(0))
        for part, slope, square in zip(parts, slopes, squares):
            slope /= BATCH
            square += slope**2
            part -= rate * slope / np.sqrt(square)
    hidden = (before[0][:, None] + before[1][None]).reshape(-1, SIZE)
    score = hidden @ target.T + bias
    score -= score.max(1, keepdims=True)
    return ((score - np.log(np.exp(score).sum(1, keepdims=True))) / np.log(10)).astype(np.float32).ravel()


def _scores(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, frequent, class_size, known, known_log = shared.value
        for batch in batches:
            for part in slices(batch):
                ids, at = word_ids(part.column("text"))
                classes = classes_of(ids, frequent)
                chance = table[contexts(classes, at[:-1])] - class_size[classes] if len(ids) else np.zeros(0)
                place = np.minimum(np.searchsorted(known, ids), max(len(known) - 1, 0))
                found = known[place] == ids if len(known) else np.zeros(len(ids), bool)
                log = np.where(found, known_log[place], 0.0) if len(known) else np.zeros(len(ids))
                own = classes <= ENDINGS
                own &= classes != END
                rare = np.concatenate([[0], np.cumsum(~found)])[at].astype(np.int32)
                add = lambda x: pa.array(np.add.reduceat(x.astype(np.float64), at[:-1]) if len(ids) else np.zeros(0))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), part.column("row"), pa.array(np.diff(at)),
                     pa.array(np.diff(np.concatenate([[0], np.cumsum(found)])[at])), add(log), add(chance + log * own),
                     pa.ListArray.from_arrays(pa.array(rare), pa.array(ids[~found]))],
                    names=["doc_id", "held_out", "row", "n_tokens", "n_found", "log_counts", "log_chance", "rare"])

    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """log10 probability of every text of ``docs`` (doc_id, text, held_out), learned from those not held out.

    Tokens are the words and one end of text; null counts as empty. Returns doc_id, held_out,
    n_tokens, n_known (tokens that occur in training text), train_tokens, base_score (add-one
    word frequencies) and score (the model). Within a class, a word seen c times has c + 1
    parts, and all unseen words together have one. Rows that share a doc_id get a row each.
    """
    rows = docs.select("doc_id", "held_out", F.monotonically_increasing_id().alias("row"), "text")
    training = docs.where(~F.col("held_out")).select("text")
    counts = materialize(training.mapInArrow(_counts, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")))
    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toArrow()
    words, often = top["word"].to_numpy(), top["n"].to_numpy()
    frequent = np.sort(words[words != END][: CLASSES - ENDINGS - 1])
    shared_class = F.when(F.col("word").isin(frequent.tolist()), -1).otherwise(F.col("word").bitwiseAND(F.lit(63)))
    sizes = counts.groupBy(shared_class.alias("class")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    n, different = sum(r.n for r in sizes), sum(r.words for r in sizes)
    class_size = np.zeros(CLASSES)
    for r in sizes:
        if r["class"] > END:
            class_size[r["class"]] = np.log10(r.n + r.words + 1)
    cells = (training.mapInArrow(_triples(frequent), "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
             .orderBy("cell").toArrow())
    table = train(cells["cell"].to_numpy(), cells["n"].to_numpy())
    order = np.argsort(words)
    shared = docs.sparkSession.sparkContext.broadcast(
        (table, frequent, class_size, words[order], np.log10(often[order] + 1.0)))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = materialize(rows.mapInArrow(
        _scores(shared), f"doc_id {id_type}, held_out boolean, row bigint, n_tokens bigint, n_found bigint, "
                         "log_counts double, log_chance double, rare array<bigint>"))
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("log_rare")))
    more = lambda column: F.coalesce(column, F.lit(0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_found") + more("n_rare")).alias("n_known"),
        F.lit(n).cast("bigint").alias("train_tokens"),
        (F.col("log_counts") + more("log_rare") - F.col("n_tokens") * float(np.log10(n + different + 1))).alias("base_score"),
        (F.col("log_chance") + more("log_rare")).alias("score"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table; a seventh, by the CRC-32 of doc_id, is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_texts(docs.withColumn("held_out", held_out))
