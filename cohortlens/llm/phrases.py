"""Collocations of a corpus, counted in a dictionary of its distinct passages.

Texts are cut where the words themselves ask for it, so copies are cut alike however they are
shifted. Passages overlap by the words that a phrase may still need. Each distinct passage is
searched once and its phrases count as often as the passage occurs; a phrase in an overlap
belongs to the passage in which it doesn't start in the overlap.

Longer phrases are only looked for where all shorter ones in them are frequent. Most are rare all
the same, so they are first counted by 32 bits of a hash. A bitmap of fixed size tells which
may be frequent; only these are then counted as text, which makes the result exact.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.words import hash_spans, mix, slices, text_buffer, word_spans
from cohortlens.session import free_shuffles, materialize, run_folder
from cohortlens.sources.tables import read_table

MOST_WORDS = 5
#: Mean words of a passage, and bits of the bitmap (two for each phrase, from the upper half of its key).
PASSAGE_WORDS, BITMAP_BITS = 48, 1 << 26

_U = np.uint64
_STEP = _U(0x9FB21C651E98DF25)
#: A-Z folded, tabs as spaces, and everything that ends a phrase as a line end.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[0x09] = 0x20
_PLAIN[[*b".,;:!?", *range(0x0A, 0x0E)]] = 0x0A


def passages(texts: pa.Array) -> Iterator[tuple[int, int, bytes]]:
    """Text number, words of overlap at the end, and words of every passage of a text column.

    One space or, where no phrase may cross, one line end stands between words.
    """
    data, at = text_buffer(texts)
    data = _PLAIN[data]
    starts, ends, first = word_spans(data, at)
    if not len(starts):
        return
    hashes = hash_spans(data, starts, ends)
    pair = mix(hashes * _STEP + np.append(hashes[1:], _U(0)))
    cut = pair % _U(PASSAGE_WORDS) == 0
    cut[first[:-1][np.diff(first) > 0]] = True
    begin = np.flatnonzero(cut)
    text = np.searchsorted(first, begin, "right") - 1
    last = first[text + 1]
    following = np.minimum(np.append(begin[1:], len(starts)), last)
    stop = np.minimum(following + MOST_WORDS - 1, last)
    # Words one after the other, each with the character that follows it.
    length = ends - starts
    place = np.concatenate([[0], np.cumsum(length + 1)])
    lines = np.concatenate([[0], np.cumsum(data == 0x0A)])
    crossed = lines[np.append(starts[1:], len(data))] > lines[ends]
    joined = np.empty(place[-1], np.uint8)
    joined[place[1:] - 1] = np.where(crossed, 0x0A, 0x20)
    word = np.repeat(np.arange(len(starts)), length)
    within = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
    joined[place[word] + within] = data[starts[word] + within]
    raw = joined.tobytes()
    for i, overlap, a, b in zip(text.tolist(), (stop - following).tolist(), place[begin].tolist(), place[stop].tolist()):
        yield i, overlap, raw[a : b - 1]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            langs = part.column("lang").to_pylist()
            found = Counter((langs[i], overlap, words) for i, overlap, words in passages(part.column("text")))
            lang, overlap, words = zip(*found) if found else ((), (), ())
            # Words outside the overlap, in all copies.
            own = [n * (1 + passage.count(b" ") + passage.count(b"\n") - shared) for (_, shared, passage), n in found.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang, pa.string()), pa.array(overlap, pa.int32()), pa.array(words, pa.binary()).cast(pa.string()),
                 pa.array(found.values(), pa.int64()), pa.array(own, pa.int64())],
                names=["lang", "overlap", "passage", "times", "words"])


def _lang_keys(langs: pa.Array) -> np.ndarray:
    encoded = langs.dictionary_encode()
    keys = np.array([zlib.crc32(lang.encode()) for lang in encoded.dictionary.to_pylist()], np.uint64)
    return mix(keys + _U(1))[encoded.indices.to_numpy()]


def _has(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether both bits are set that stand for the upper half of each key."""
    slots = np.stack([(keys >> _U(32)) % _U(BITMAP_BITS), keys >> _U(38)])
    return (bitmap[slots >> _U(6)] >> (slots & _U(63)) & _U(1)).all(0)


def _words(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Bytes of the passages; start, end and passage of each word; and how often phrases from there count, 0 in the overlap."""
    data, at = text_buffer(part.column("passage"))
    starts, ends, first = word_spans(data, at)
    owner = np.repeat(np.arange(part.num_rows), np.diff(first))
    own = np.arange(len(starts)) < first[owner + 1] - part.column("overlap").to_numpy()[owner]
    return data, starts, ends, owner, np.where(own, part.column("times").to_numpy()[owner], 0)


def _phrases(part: pa.RecordBatch, spans: tuple[np.ndarray, ...], most: int, frequent) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First words and keys of the phrases of one word, of two and so on up to ``most``.

    Phrases of fewer words than ``most`` have to be in the bitmap; so have the shorter ones in each phrase.
    """
    data, starts, ends, owner = spans
    hashes = hash_spans(data, starts, ends)
    # Words of one line of one passage share a number.
    line = owner + np.cumsum(data[starts - 1] == 0x0A)
    begin, keys = np.arange(len(starts)), _lang_keys(part.column("lang"))[owner]
    for words in range(1, most + 1):
        if words > 1:
            known = np.zeros(len(starts) + 1, bool)
            known[begin] = True
            on = np.flatnonzero(known[begin + 1])
            on = on[line[begin[on]] == line[begin[on] + words - 1]]
            begin, keys = begin[on], keys[on]
        # A key by words and language.
        keys = mix(keys * _STEP + hashes[begin + words - 1])
        if words < most:
            good = _has(frequent.value, keys)
            begin, keys = begin[good], keys[good]
        yield begin, keys


def _count_keys(words: int, frequent):
    """Upper halves of the keys of the phrases of so many words in each batch of passages, and their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "passage"):
                *spans, times = _words(part)
                *_, (begin, keys) = _phrases(part, spans, words, frequent)
                f = times[begin]
                # In order, keys compress better.
                halves, group = np.unique((keys[f > 0] >> _U(32)).astype(np.uint32), return_inverse=True)
                total = np.zeros(len(halves), np.int64)
                np.add.at(total, group, f[f > 0])
                yield pa.RecordBatch.from_arrays([pa.array(halves.view(np.int32)), pa.array(total)], names=["key", "f"])

    return run


def _count_phrases(frequent):
    """Phrases in each batch of passages that may be frequent, each after its language and a line end, with their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "passage"):
                *spans, times = _words(part)
                data, starts, ends, owner = spans
                raw = data.tobytes()
                langs = [f"{lang}\n".encode() for lang in part.column("lang").to_pylist()]
                for words, (begin, keys) in enumerate(_phrases(part, spans, MOST_WORDS, frequent), 1):
                    f = times[begin]
                    _, index, group = np.unique(keys[f > 0], return_index=True, return_inverse=True)
                    total = np.zeros(len(index), np.int64)
                    np.add.at(total, group, f[f > 0])
                    shown = begin[f > 0][index]
                    phrases = pa.array([langs[i] + raw[a:b] for i, a, b in zip(
                        owner[shown].tolist(), starts[shown].tolist(), ends[shown + words - 1].tolist())], pa.binary())
                    # Neighbours in alphabetical order share their beginnings, which compresses well.
                    order = pc.sort_indices(phrases)
                    yield pa.RecordBatch.from_arrays([phrases.take(order).cast(pa.string()), pa.array(total).take(order)],
                                                     names=["phrase", "f"])

    return run


def _bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap with two bits for each of ``keys``; 8 MB however many there are."""
    slots = F.array(F.expr(f"key & {BITMAP_BITS - 1}"), F.shiftrightunsigned("key", 6))
    filled = (keys.select(F.explode(slots).alias("slot")).groupBy(F.expr("slot >> 6").alias("place"))
              .agg(F.expr("bit_or(1L << (slot & 63))").alias("bits")).toArrow())
    bitmap = np.zeros(BITMAP_BITS // 64, np.uint64)
    bitmap[filled["place"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return bitmap


def phrase_counts(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases (lang, phrase, words, f) that occur ``least`` times or more, and all words (lang, n) of each language."""
    spark = docs.sparkSession
    free_shuffles(spark)
    folder = run_folder(spark, "passages")
    (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
     .mapInArrow(_parse, "lang string, overlap int, passage string, times bigint, words bigint")
     .groupBy("lang", "overlap", "passage").agg(F.sum("times").alias("times"), F.sum("words").alias("words"))
     .write.option("compression", "zstd").parquet(folder))
    dictionary = spark.read.parquet(folder)
    totals = materialize(dictionary.groupBy("lang").agg(F.sum("words").alias("n")))
    passages = dictionary.drop("words")
    bitmap, frequent = np.zeros(BITMAP_BITS // 64, np.uint64), None
    for words in range(1, MOST_WORDS):
        counts = passages.mapInArrow(_count_keys(words, frequent), "key int, f bigint").groupBy("key").agg(F.sum("f").alias("f"))
        bitmap |= _bitmap(counts.where(F.col("f") >= least))
        frequent = spark.sparkContext.broadcast(bitmap)
    phrase = F.substring_index("phrase", "\n", -1)
    found = materialize(
        passages.mapInArrow(_count_phrases(frequent), "phrase string, f bigint")
        .groupBy("phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
        .select(F.expr("substring(phrase, 1, length(phrase) - length(substring_index(phrase, '\n', -1)) - 1)").alias("lang"),
                phrase.alias("phrase"), F.size(F.split(phrase, " ")).alias("words"), "f"))
    return found, totals


def collocations(docs: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """The phrases of 2 to 5 words whose parts occur together far more often than by chance.

    ``docs`` has lang (null: ``und``) and text (null: empty). Words are folded from A-Z to a-z;
    punctuation and line ends separate phrases. A phrase that occurs ``a`` times, its parts ``l`` and
    ``r`` times among ``n`` words, scores 1000 * a * n / (l * r), rounded down, at the cut where that
    is least (the earliest of equal ones). Phrases always found inside a longer one are left
    out. Each language returns its ``most`` best: lang, rank, phrase, a, l, r, n and score, ties by
    ``a``, then by phrase. Repeated documents count each time; an empty table gives no rows.
    """
    counts, totals = phrase_counts(docs, least)
    several = counts.where("words > 1")
    # A phrase is always inside a longer one only if it is inside one that is longer by a word.
    inner = F.array(F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)"),
                    F.expr("substring(phrase, 1, length(phrase) - length(substring_index(phrase, ' ', -1)) - 1)"))
    longer = (several.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("within")))
    candidates = (several.join(longer, ["lang", "phrase"], "left").where("within is null or within < f")
                  .select("lang", "phrase", F.col("f").alias("a"), "words"))
    cuts = (candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("right", F.expr("substring(phrase, length(left) + 2)")))
    part = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name))
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    scored = (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
              .join(F.broadcast(totals), "lang")
              .withColumns({"above": wide("a") * wide("n") * 1000, "below": wide("l") * wide("r")})
              .withColumn("score", F.expr("above div below"))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of each language of the ``documents`` table."""
    return collocations(read_table(spark, tables_dir, "documents"))
