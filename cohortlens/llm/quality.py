"""Text quality as an ordinal grade.

A cumulative-link model gives every hashed text feature one weight, shared by all grades,
and puts ordered thresholds on the weighted sum. It yields the expected grade and the
probability of each grade or better.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.llm.words import hash_spans, mix, slices, text_buffer, word_spans
from cohortlens.sources.tables import read_table

FEATURES = 1 << 18
#: The first features tell a text's shape; the rest are hashed.
SHAPES = 64
#: Labelled texts that the model is fitted on at most; a hash of doc_id picks them.
TRAINING_ROWS = 20_000
#: Grades: toxic text, poor text, good text.
GRADES = 3
#: A feature gets a weight if at least so many training texts have it, and at most such a share
#: of those of the best grade.
#: Words that nearly every good text has would outweigh a toxic word in a long one.
LEAST_TEXTS, MOST_TEXTS = 5, 0.1

_U = np.uint64
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text, and where each text's begin.

    Features are the words, their last two bytes, and how often words repeat, are long or
    hold capitals, in steps.
    """
    data, at = text_buffer(texts)
    starts, ends, first = word_spans(data, at)
    count = np.diff(first)
    doc = np.repeat(np.arange(len(count)), count)
    word = hash_spans(data, starts, ends)
    tail = np.maximum(starts, ends - 2)
    ending = mix(data[tail].astype(_U) << _U(8) | data[ends - 1].astype(_U) | _U(1 << 20))
    slot = np.concatenate([word, ending]) % _U(FEATURES - SHAPES) + _U(SHAPES)
    pair = np.unique(np.concatenate([doc, doc]).astype(_U) << _U(32) | slot)
    owner = (pair >> _U(32)).astype(np.int64)
    some = np.maximum(count, 1)
    capitals = np.concatenate([[0], np.cumsum(_UPPER[data])])
    letters = np.maximum(np.diff(at), 1)
    steps = [np.minimum(np.bincount(owner, minlength=len(count)) * 8 // some, 15),
             16 + np.minimum(np.diff(at) // some, 15),
             32 + (np.diff(capitals[at]) * 15 // letters),
             48 + np.minimum(np.log2(some).astype(np.int64), 15)]
    shape = np.concatenate([np.arange(len(count), dtype=_U) << _U(32) | s.astype(_U) for s in steps])
    pair = np.sort(np.concatenate([pair, shape]))
    return (pair & _U(0xFFFFFFFF)).astype(np.int32), np.searchsorted(pair >> _U(32), np.arange(len(count) + 1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class OrdinalModel:
    """P(grade >= k) = sigmoid(sum of weights - thresholds[k - 1])."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Probability of grade 1 or better, 2 or better, ... for each text."""
        total = np.concatenate([[0.0], np.cumsum(self.weights[features])])
        return _sigmoid(np.diff(total[at])[:, None] - self.thresholds)

    @classmethod
    def fit(cls, features: np.ndarray, at: np.ndarray, grades: np.ndarray, levels: int = GRADES,
            steps: int = 200, rate: float = 0.05, penalty: float = 1e-3) -> OrdinalModel:
        """Adam on the mean log-likelihood, with an L2 penalty on the weights.

        The probability of a grade is the difference of two neighbouring tails.
        """
        n = len(grades)
        texts = np.bincount(features, minlength=FEATURES)
        best = grades == levels - 1
        good = np.bincount(features[np.repeat(best, np.diff(at))], minlength=FEATURES)
        used = (texts >= LEAST_TEXTS) & (good <= MOST_TEXTS * best.sum())
        used[:SHAPES] = True
        owner = np.repeat(np.arange(n), np.diff(at))[used[features]]
        features = features[used[features]]
        # The thresholds are a first value and steps upward, kept positive by exp.
        x = np.concatenate([np.zeros(FEATURES), [-1.0], np.zeros(levels - 2)])
        first, second = np.zeros_like(x), np.zeros_like(x)
        for step in range(1, steps + 1 if n else 1):
            rise = np.exp(x[FEATURES + 1 :])
            bars = x[FEATURES] + np.concatenate([[0.0], np.cumsum(rise)])
            total = np.bincount(owner, x[features], n)
            tail = np.pad(_sigmoid(total[:, None] - bars), ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
            slope = tail * (1 - tail)
            row = np.arange(n)
            chance = np.maximum(tail[row, grades] - tail[row, grades + 1], 1e-9)
            up, down = slope[row, grades] / chance, slope[row, grades + 1] / chance
            by_bar = np.array([np.sum(up[grades == k + 1]) - np.sum(down[grades == k]) for k in range(levels - 1)]) / n
            gradient = np.concatenate([np.bincount(features, (down - up)[owner] / n, FEATURES) + penalty * x[:FEATURES],
                                       [by_bar.sum()], [by_bar[k + 1 :].sum() * rise[k] for k in range(levels - 2)]])
            first = 0.9 * first + 0.1 * gradient
            second = 0.999 * second + 0.001 * gradient**2
            x -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        return cls(x[:FEATURES].copy(), x[FEATURES] + np.concatenate([[0.0], np.cumsum(np.exp(x[FEATURES + 1 :]))]))


def _feature_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            features, at = text_features(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("grade"), pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(features))],
                names=["grade", "features"])


def fit_quality_model(docs: DataFrame, grades: DataFrame, most_rows: int = TRAINING_ROWS) -> OrdinalModel:
    """The model fitted on texts of ``docs`` (doc_id, text) with a grade in ``grades`` (doc_id, grade).

    Of more than ``most_rows`` graded documents, a hash of doc_id picks that many. Rows without
    a grade are left out. Without any, every text gets the same middling score.
    """
    picked = grades.dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    table = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("grade", "text")
             .mapInArrow(_feature_lists, "grade int, features array<int>").toArrow().combine_chunks())
    lists = table.column("features").combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    at = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    return OrdinalModel.fit(lists.flatten().to_numpy(), at, table.column("grade").to_numpy())


def grade_texts(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` with expected_grade and at_least_1, at_least_2, ...: the chance of that grade or better.

    Null texts count as empty and get a grade too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    chances = [f"at_least_{k + 1}" for k in range(len(model.thresholds))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                tails = shared.value.tails(*text_features(part.column("text")))
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, [tails.sum(1), *tails.T])],
                                                 names=[*part.schema.names, "expected_grade", *chances])

    schema = StructType(list(docs.schema))
    for name in ("expected_grade", *chances):
        schema = schema.add(name, "double")
    return docs.mapInArrow(run, schema)


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades from the flags quality and toxic: 0 toxic, 1 poor, 2 good; null without both flags."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when((F.col("quality") == 0) & (F.col("toxic") == 0), 1)
                         .when((F.col("quality") == 1) & (F.col("toxic") == 0), 2).cast("int").alias("grade"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without texts that are more likely poor or toxic than good; same columns."""
    model = fit_quality_model(docs, label_grades(labels))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        return pa.array(np.concatenate([np.zeros(0, bool), *(
            shared.value.tails(*text_features(part.column("text")))[:, 1] >= 0.5 for part in slices(batch))]))

    return docs.where(good("text"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade of every document of the ``documents`` table, learned from ``labels``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, label_grades(read_table(spark, tables_dir, "labels")))
    return grade_texts(docs, model).withColumn("good", F.col("at_least_2") >= 0.5).drop("text")
