"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside Spark tasks.

A word's state is a string with one character for each token. Each step of the query puts the
neighbours of every word into rows, joins them with the merge table and contracts the pair
with the least rank, until no pair of the word is in the table. Decoding joins ids with
their bytes and aggregates these in order.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from cohortlens.llm.words import ids_of_words, slices
from cohortlens.sources.tables import read_table

#: How texts are cut into words, which no token crosses.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text bytes and new words handled at once, and encoded words that a worker remembers.
ENCODE_BYTES, QUERY_WORDS, REMEMBERED = 2 << 20, 20_000, 250_000
#: Tokens are written as characters from here on, beyond all surrogates.
FIRST = 0x10000

ENCODE_SQL = """
WITH RECURSIVE step(word, tokens) USING KEY (word) AS (
  SELECT word, tokens FROM words
  UNION
  SELECT word, replace(any_value(tokens), arg_min(merges.pair, merges.merged), min(merges.merged))
  FROM (SELECT word, tokens, unnest(list[:-2]) || unnest(list[2:]) AS pair
        FROM (SELECT word, tokens, string_split(tokens, '') AS list FROM step)) AS pairs
  JOIN merges ON merges.pair = pairs.pair
  GROUP BY word)
SELECT tokens FROM step ORDER BY word
"""

#: The tokens of the vocabulary whose own bytes don't merge to them in order of rank.
DISORDER_SQL = """
WITH RECURSIVE step(word, tokens, last, falls) AS (
  SELECT word, tokens, '', false FROM words
  UNION ALL
  SELECT word, replace(any_value(tokens), arg_min(merges.pair, merges.merged), min(merges.merged)),
         min(merges.merged), min(merges.merged) <= any_value(last)
  FROM (SELECT word, tokens, last, unnest(list[:-2]) || unnest(list[2:]) AS pair
        FROM (SELECT word, tokens, last, string_split(tokens, '') AS list FROM step)) AS pairs
  JOIN merges ON merges.pair = pairs.pair
  GROUP BY word)
SELECT count(*) FROM step WHERE falls
"""

DECODE_SQL = """
SELECT unhex(coalesce(string_agg(piece, '' ORDER BY place), '')) AS decoded
FROM texts LEFT JOIN (tokens JOIN pieces USING (id)) USING (text)
GROUP BY text ORDER BY text
"""


class BytePairs:
    """Ranks of byte strings, which are also their ids, loaded into a DuckDB of this process."""

    def __init__(self, ranks: dict[bytes, int]):
        import duckdb

        self.bytes = [chr(FIRST + ranks[bytes([b])]) for b in range(256)]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        merges = [(chr(FIRST + ranks[token[:k]]) + chr(FIRST + ranks[token[k:]]), chr(FIRST + rank))
                  for token, rank in ranks.items() for k in range(1, len(token))
                  if token[:k] in ranks and token[k:] in ranks]
        self._table("merges", pair=pa.array([m[0] for m in merges], pa.string()),
                    merged=pa.array([m[1] for m in merges], pa.string()))
        self._table("pieces", id=pa.array(ranks.values(), pa.int32()), piece=[token.hex() for token in ranks])
        self.known: dict[str, bytes] = {}

    @classmethod
    def parse(cls, lines: str) -> BytePairs:
        """From a rank file: a line for each token, its bytes in base64 and its rank."""
        return cls({base64.b64decode(token): int(rank) for token, rank in map(str.split, lines.splitlines())})

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _words(self, words: list[bytes]) -> None:
        tokens = b"".join(words).decode("latin-1").translate(self.bytes)
        end = np.cumsum([0, *map(len, words)]).tolist()
        self.db.register("words", pa.table({
            "word": pa.array(np.arange(len(words), dtype=np.int32)),
            "tokens": pa.array([tokens[i:j] for i, j in zip(end, end[1:])], pa.string())}))

    def in_order(self) -> bool:
        """Whether every token arises from its own bytes by merges of rising rank.

        A merge then never makes a pair of lower rank, in any word. So all places of a word's
        first pair can be contracted in one step, with the same result as one by one.
        """
        pieces = [bytes.fromhex(piece) for (piece,) in self.db.execute("SELECT piece FROM pieces").fetchall()]
        self._words(pieces)
        return self.db.execute(DISORDER_SQL).fetchall() == [(0,)]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as 32-bit integers."""
        found = [self.known.get(word) for word in words]
        new = [i for i, ids in enumerate(found) if ids is None]
        for k in range(0, len(new), QUERY_WORDS):
            some = new[k : k + QUERY_WORDS]
            self._words([words[i].encode() for i in some])
            tokens = [row[0] for row in self.db.execute(ENCODE_SQL).fetchall()]
            ids = (np.frombuffer("".join(tokens).encode("utf-32-le"), np.uint32) - np.uint32(FIRST)).tobytes()
            end = np.cumsum([0, *map(len, tokens)]) * 4
            for i, begin, stop in zip(some, end.tolist(), end[1:].tolist()):
                found[i] = ids[begin:stop]
                if len(self.known) < REMEMBERED:
                    self.known[words[i]] = found[i]
        return found

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text."""
        import regex

        cut = regex.compile(PATTERN)
        ids, begin = ids_of_words([cut.findall(text) for text in texts], self.encode_words, pa.string())
        return pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(ids))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for; none for an empty or null list."""
        flat = ids.flatten()
        self.db.register("texts", pa.table({"text": pa.array(range(len(ids)), pa.int32())}))
        self.db.register("tokens", pa.table({
            "text": ids.value_parent_indices().cast(pa.int32()), "place": pa.array(np.arange(len(flat), dtype=np.int32)),
            "id": flat.cast(pa.int32())}))
        return self.db.sql(DECODE_SQL).to_arrow_table().column("decoded").cast(pa.binary()).combine_chunks()


_loaded: dict[int, BytePairs] = {}


def _pairs(lines: str) -> BytePairs:
    """The worker's own copy, kept from task to task."""
    key = zlib.crc32(lines.encode())
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = BytePairs.parse(lines)
    return _loaded[key]


def encode_bytes(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each whole text by the ranks in a .tiktoken file.

    Null and empty texts have no ids. Rows and all other columns stay as they are; a column
    called token_ids is replaced. Raises ValueError for a file whose tokens don't merge in order.
    """
    with open(rank_file, encoding="ascii") as file:
        lines = file.read()
    if not BytePairs.parse(lines).in_order():
        raise ValueError(f"{rank_file}: a token does not arise from merges of rising rank")
    shared = docs.sparkSession.sparkContext.broadcast(lines)
    docs = docs.drop("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _pairs(shared.value)
        for batch in batches:
            for part in slices(batch, most=ENCODE_BYTES):
                ids = pairs.encode([text or "" for text in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, ids], names=[*part.schema.names, "token_ids"])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("token_ids", ArrayType(IntegerType()))]))


def decode_bytes(rows: DataFrame, rank_file: str) -> DataFrame:
    """``rows`` with ``decoded``, the bytes that each row's ``token_ids`` stand for.

    Null and empty lists give no bytes. All other columns stay; one called decoded is replaced.
    """
    with open(rank_file, encoding="ascii") as file:
        shared = rows.sparkSession.sparkContext.broadcast(file.read())
    rows = rows.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _pairs(shared.value)
        for batch in batches:
            size = batch.column("token_ids").value_lengths().fill_null(0).to_numpy()
            stop, begin = np.cumsum(size), 0
            while begin < batch.num_rows:
                end = max(begin + 1, int(np.searchsorted(stop, stop[begin] + ENCODE_BYTES // 4, "right")))
                part = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays([*part.columns, pairs.decode(part.column("token_ids"))],
                                                 names=[*part.schema.names, "decoded"])
                begin = end

    return rows.mapInArrow(run, StructType([*rows.schema, StructField("decoded", BinaryType())]))


def byte_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Ids of every text of the ``documents`` table and what they decode to, as digests."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return decode_bytes(encode_bytes(docs, file).drop("text"), file).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
