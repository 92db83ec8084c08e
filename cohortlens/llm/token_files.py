"""Token ids of texts in succinct shard files.

A shard stores the ids of many documents, one after the other, as a wavelet matrix: one bit
plane for each bit of an id, each plane ordered by the bits above it. With running counts of
ones, any token can be read, counted in a range or found without unpacking the shard.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.words import slices
from cohortlens.session import run_folder
from cohortlens.sources.tables import read_table

#: Tokens after which a shard is closed, text encoded at once, bits between two counts of ones.
SHARD_TOKENS, ENCODE_BYTES, RANK_BITS = 1 << 20, 8 << 20, 512
END_ID = 1
#: Bytes of words, and number of their parts, whose ids a worker remembers; new words encoded at once.
REMEMBERED, REMEMBERED_PARTS, WORDS = 16 << 20, 300_000, 1 << 12
#: What a worker keeps from task to task, by tokenizer definition.
_encoders: dict[int, WordEncoder] = {}


def _narrow(planes: int) -> type:
    """The smallest type that holds values of so many bits."""
    return np.uint16 if planes <= 16 else np.uint32


class WaveletMatrix:
    """Whole numbers below 2**planes, with access, rank and select in ``planes`` steps each."""

    def __init__(self, length: int, planes: int, packed: bytes):
        self.length, self.planes = length, planes
        self.bits = np.frombuffer(packed, np.uint8).reshape(planes, -1)
        whole = -self.bits.shape[1] % (RANK_BITS // 8)
        ones = np.bitwise_count(np.pad(self.bits, ((0, 0), (0, whole)))).reshape(planes, -1, RANK_BITS // 8)
        self.ones = np.concatenate([np.zeros((planes, 1), np.int64), ones.sum(2, dtype=np.int64).cumsum(1)], 1)
        self.zeros = length - self.ones[:, -1]

    @staticmethod
    def pack(values: np.ndarray, planes: int) -> bytes:
        """The file form of ``values``: the packed planes, highest bit first."""
        out, values = [], values.astype(_narrow(planes))
        for plane in range(planes - 1, -1, -1):
            bit = (values & values.dtype.type(1 << plane)).astype(bool)
            out.append(np.packbits(bit).tobytes())
            # Positions first: masks take much longer where bits change often.
            values = np.concatenate([values.take(np.flatnonzero(which), mode="clip") for which in (~bit, bit)])
        return b"".join(out)

    def _rank(self, plane: int, at: int) -> int:
        """Ones of a plane before a position."""
        block = at // RANK_BITS
        part = self.bits[plane, block * RANK_BITS // 8 : -(-at // 8)]
        extra = int(part[-1]) & ((1 << (-at % 8)) - 1) if len(part) else 0
        return int(self.ones[plane, block]) + int(np.bitwise_count(part).sum()) - extra.bit_count()

    def access(self, at: int) -> int:
        """The value at a position."""
        value = 0
        for plane in range(self.planes):
            bit = int(self.bits[plane, at // 8]) >> (7 - at % 8) & 1
            ones = self._rank(plane, at)
            at = int(self.zeros[plane]) + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, begin: int, end: int) -> tuple[int, int]:
        for plane in range(self.planes):
            a, b = self._rank(plane, begin), self._rank(plane, end)
            if value >> (self.planes - 1 - plane) & 1:
                begin, end = int(self.zeros[plane]) + a, int(self.zeros[plane]) + b
            else:
                begin, end = begin - a, end - b
        return begin, end

    def count(self, value: int, begin: int = 0, end: int | None = None) -> int:
        """Occurrences of a value from ``begin`` up to ``end``."""
        a, b = self._range(value, begin, self.length if end is None else end)
        return b - a

    def find(self, value: int, nth: int) -> int:
        """Position of the nth occurrence of a value, from 0; IndexError beyond the last."""
        begin, end = self._range(value, 0, self.length)
        if not 0 <= nth < end - begin:
            raise IndexError(nth)
        at = begin + nth
        for plane in range(self.planes - 1, -1, -1):
            bit = value >> (self.planes - 1 - plane) & 1
            rank = at - int(self.zeros[plane]) if bit else at
            low, high = 0, self.length - 1  # the last position with so many equal bits before it
            while low < high:
                mid = (low + high + 1) // 2
                ones = self._rank(plane, mid)
                low, high = (mid, high) if (ones if bit else mid - ones) <= rank else (low, mid - 1)
            at = low
        return at

    def values(self) -> np.ndarray:
        """All values in order."""
        kind = _narrow(self.planes)
        out = np.zeros(self.length, kind)
        for plane in range(self.planes - 1, -1, -1):
            bit = np.unpackbits(self.bits[plane], count=self.length).astype(bool)
            above = np.empty_like(out)
            zeros = int(self.zeros[plane])
            above[~bit] = out[:zeros]
            above[bit] = out[zeros:] | kind(1 << (self.planes - 1 - plane))
            out = above
        return out


@cache
def _settled(char: str) -> bool:
    """Whether every Unicode version since 3.2 sees the same visible letter, digit or sign in a character."""
    return unicodedata.ucd_3_2_0.category(char)[0] in "LMNPS"


def _gather(ids: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Runs of ``ids``, given by begin and size, one after the other."""
    stop = np.cumsum(size)
    return ids[np.arange(stop[-1] if len(stop) else 0) + np.repeat(begin - stop + size, size)]


class WordEncoder:
    """Token ids of single words, for tokenizers that drop white space and ignore case.

    Such tokenizers spend most of their time on folding a text and on the pattern that splits it
    into parts. So words are folded and split here, and the tokenizer's model gets each distinct
    part once. Words with characters that Unicode versions may see differently, and all words if
    the tokenizer folds or splits in another way, are encoded as they are.
    """

    FOLDS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]

    def __init__(self, tokenizer):
        import regex
        from tokenizers import pre_tokenizers

        self.tokenizer, self.of_part, self.parts = tokenizer, {}, None
        self._forget()
        steps = json.loads(tokenizer.to_str())
        folds = (steps["normalizer"] or {}).get("normalizers")
        splits = (steps["pre_tokenizer"] or {}).get("pretokenizers", [])
        if (folds == self.FOLDS and [step["type"] for step in splits] == ["Split", "ByteLevel"]
                and "Regex" in splits[0]["pattern"] and splits[0]["behavior"] == "Removed" and splits[0]["invert"]
                and not splits[1]["use_regex"] and not splits[1]["add_prefix_space"]):
            self.parts, self.model = regex.compile(splits[0]["pattern"]["Regex"]).findall, tokenizer.model
            signs = {*pre_tokenizers.ByteLevel.alphabet()}
            others = iter(sorted(sign for sign in signs if ord(sign) > 255))
            self.signs = {byte: chr(byte) if chr(byte) in signs else next(others) for byte in range(256)} | {32: " "}

    def _forget(self) -> None:
        self.words, self.ids, self.ends = pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _alone(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _learn(self, parts: list[str]) -> None:
        """Encode parts; the model reads a sign for each byte."""
        tokenize = self.model.tokenize
        signs_of = " ".join(parts).encode().decode("latin-1").translate(self.signs).split(" ")
        for part, signs in zip(parts, signs_of, strict=True):
            self.of_part[part] = array("I", [token.id for token in tokenize(signs)]).tobytes()

    def __call__(self, words: list[str]) -> list[bytes]:
        """The ids of each word as bytes of 32-bit integers."""
        text = " ".join(words)
        odd = {char for char in {*text} - {" "} if not _settled(char)}
        if not self.parts or not words:
            return list(map(self._alone, words))
        if odd:
            usual = iter(self([word for word in words if odd.isdisjoint(word)]))
            return [next(usual) if odd.isdisjoint(word) else self._alone(word) for word in words]
        # Python alone writes a capital sigma at a word's end in another way.
        folded = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        parts = self.parts(folded)
        if len(self.of_part) > REMEMBERED_PARTS:
            self.of_part.clear()
        if new := [part for part in {*parts} if part not in self.of_part]:
            self._learn(new)
        found = list(map(self.of_part.__getitem__, parts))
        # The parts of a word are together as long as the word.
        chars, size, letters = (np.cumsum([0, *map(len, of)]) for of in (parts, found, folded.split(" ")))
        last = np.searchsorted(chars, letters[1:])
        ends, ids = size[last].tolist(), b"".join(found)
        return [ids[begin:end] for begin, end in zip([0, *ends], ends)]

    def find(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each of some distinct words begin in ``self.ids``, and their number."""
        words = words.cast(pa.string())
        if self.words.nbytes > REMEMBERED:
            self._forget()
        at = pc.index_in(words, value_set=self.words)
        new = words.filter(at.is_null())
        if len(new):
            # A few at a time, so that what is made for them stays in the processor's cache.
            some = (new[k : k + WORDS].to_numpy(zero_copy_only=False).tolist() for k in range(0, len(new), WORDS))
            found = list(chain.from_iterable(map(self, some)))
            at = at.to_numpy(zero_copy_only=False)
            at[np.isnan(at)] = np.arange(len(self.words), len(self.words) + len(new))
            self.words = pa.concat_arrays([self.words, new])
            self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), np.uint32)])
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        at = np.asarray(at).astype(np.int64)
        return self.ends[at], self.ends[at + 1] - self.ends[at]


def encode_texts(tokenizer, texts: pa.Array, end_id: int = END_ID, encode: WordEncoder | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of a text column and their number for each text, ``end_id`` after each text.

    For tokenizers that drop white space and ignore case: each distinct word is then encoded
    once, by ``encode``, which may be kept for later calls. Texts that may hold a special token
    are encoded as they are.
    """
    encode = encode or WordEncoder(tokenizer)
    special = pc.fill_null(pc.match_substring(texts, "<|"), False)
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.if_else(special, "", pc.fill_null(texts, ""))))
    column = words.flatten().dictionary_encode()
    begin, size = encode.find(column.dictionary)
    # The end of a text counts as one more word, whose id follows all others.
    begin, size = np.append(begin, len(encode.ids)), np.append(size, 1)
    ends = words.offsets.to_numpy()[1:] - words.offsets[0].as_py()
    word = np.insert(column.indices.to_numpy(), ends, len(begin) - 1)
    size = size[word]
    tokens = _gather(np.append(encode.ids, np.uint32(end_id)), begin[word], size)
    counts = np.diff(np.cumsum(size)[ends + np.arange(len(ends))], prepend=0)
    if pc.any(special).as_py():
        parts = np.split(tokens, np.cumsum(counts)[:-1])
        for i in np.flatnonzero(special.to_numpy(zero_copy_only=False)):
            parts[i] = np.array([*tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids, end_id], np.uint32)
        tokens, counts = np.concatenate(parts), np.array([len(p) for p in parts])
    return tokens, counts


SHARD = ("part int, shard int, doc_ids array<bigint>, lengths array<bigint>, n_tokens bigint, planes int, wavelet binary")


def _shards(definition):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        key = zlib.crc32(definition.value.encode())
        if key not in _encoders:
            _encoders[key] = WordEncoder(Tokenizer.from_str(definition.value))
        encode = _encoders[key]
        planes = max(encode.tokenizer.get_vocab_size() - 1, END_ID).bit_length()
        part, number, held = TaskContext.get().partitionId(), 0, []

        def shard() -> pa.RecordBatch:
            tokens = np.concatenate([h[1] for h in held])
            values = [[part], [number], [np.concatenate([h[0] for h in held])], [np.concatenate([h[2] for h in held])],
                      [len(tokens)], [planes], [WaveletMatrix.pack(tokens, planes)]]
            types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int32(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)],
                                              names=[c.split()[0] for c in SHARD.split(", ")])

        for batch in batches:
            for piece in slices(batch, most=ENCODE_BYTES):
                tokens, counts = encode_texts(encode.tokenizer, piece.column("text"), encode=encode)
                held.append((piece.column("doc_id").to_numpy(zero_copy_only=False), tokens, counts))
                if sum(len(h[1]) for h in held) >= SHARD_TOKENS:
                    yield shard()
                    held, number = [], number + 1
        if held:
            yield shard()

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the shards to a new folder.

    Documents lie in ascending doc_id order, each followed by id 1; a null text has only that.
    Rows without a doc_id are left out. Each Parquet row is a shard of whole documents. Tasks
    hold ranges of doc_id, so a lost one is encoded again to the same files.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    ordered = (docs.where("doc_id is not null").select("doc_id", "text").repartitionByRange("doc_id", F.length("text"))
               .sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(_shards(definition), SHARD)
     .write.option("compression", "zstd").option("parquet.block.size", 16 << 20).parquet(folder))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            length = row.column("lengths").flatten().to_numpy()
            ids = WaveletMatrix(row.column("n_tokens")[0].as_py(), row.column("planes")[0].as_py(),
                                row.column("wavelet")[0].as_py()).values().astype("<u4")
            end = np.cumsum(length)
            sums = [zlib.crc32(ids[b - n : b]) for n, b in zip(length, end)]
            yield pa.RecordBatch.from_arrays(
                [row.column("doc_ids").flatten(), pa.array(end - length + row.column("before")[0].as_py()),
                 pa.array(length), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of a folder, each with ``before``: the number of ids in all earlier shards."""
    shards = spark.read.parquet(folder)
    in_part = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = shards.select("part", "shard", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    starts = (sizes.withColumn("in_part", F.coalesce(F.sum("n_tokens").over(in_part), F.lit(0))).join(parts, "part")
              .select("part", "shard", (F.col("part_start") + F.col("in_part")).alias("before")))
    return shards.join(starts, ["part", "shard"])


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document: doc_id, start, n_tokens and the CRC-32 of its 32-bit ids."""
    return read_token_files(spark, folder).mapInArrow(
        _documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_index(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the ids of the whole ``documents`` table and returns what the files hold."""
    folder = run_folder(spark, "token-files")
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, tables_dir, "documents"), folder, file)
    return document_tokens(spark, folder)
