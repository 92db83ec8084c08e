"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over the vocabulary finds, in one pass, every piece that ends at each
character. The best score of each position is relaxed with them, and the best path gives
the pieces. Characters without a piece become their UTF-8 bytes.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from cohortlens.llm.words import ids_of_words, slices
from cohortlens.sources.tables import read_table

SPACE = "▁"
#: Encoded words that a worker remembers.
REMEMBERED = 500_000


@dataclass
class PieceVocabulary:
    """Pieces with their scores, and the ids of the 256 byte pieces.

    Texts are taken as they are, with a space before the first character, as models without
    normalisation do. A text is encoded in parts that no piece crosses.
    """

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    known: dict[str, bytes] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, (id_, score) in self.pieces.items():
            self.automaton.add_word(piece, (len(piece), score, id_))
        self.automaton.make_automaton()
        # The bytes of all pieces one after the other, with the place and size of each id's.
        shown = {id_: piece.replace(SPACE, " ").encode() for piece, (id_, _) in self.pieces.items()}
        shown |= {id_: bytes([byte]) for byte, id_ in enumerate(self.byte_ids)}
        self.flat = np.frombuffer(b"".join(shown.values()), np.uint8)
        self.places, self.sizes = np.zeros((2, max(shown, default=0) + 1), np.int64)
        self.sizes[list(shown)] = list(map(len, shown.values()))
        self.places[list(shown)] = np.cumsum([0, *map(len, shown.values())])[:-1]
        self.single = {piece for piece in self.pieces if len(piece) == 1}
        # A byte piece for a whole character costs more than any piece.
        self.byte_score = min((score for _, score in self.pieces.values()), default=0.0) - 10
        own_line = not any("\n" in piece for piece in self.pieces)
        apart = not any(SPACE in piece.lstrip(SPACE) for piece in self.pieces)
        part = f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+" if own_line else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+"
        self.parts = re.compile(part if apart else r"[\s\S]+")

    def __reduce__(self):
        return PieceVocabulary, (self.pieces, self.byte_ids)

    @classmethod
    def load(cls, file: str) -> PieceVocabulary:
        """From a SentencePiece model file; merge ranks stand for frequencies by Zipf's law."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=file)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        ranked = all(float(model.get_score(i)).is_integer() for i in plain)
        score = lambda i: -math.log(2 + min(-model.get_score(i), len(ids))) if ranked else model.get_score(i)
        return cls({model.id_to_piece(i): (i, score(i)) for i in plain}, [i for i in ids if model.is_byte(i)])

    def best_path(self, text: str) -> list[int]:
        """Ids of the pieces with the highest total score; of equal ones, the longer last piece."""
        best = [0.0] + [-math.inf] * len(text)
        back: list[tuple[int, int]] = [(0, -1)] * (len(text) + 1)
        # Bytes only matter for characters that are no piece of their own.
        done = len(text) if self.single.issuperset(text) else 0
        for end, (length, score, id_) in self.automaton.iter(text):
            while done <= end:
                done += 1
                self._relax_bytes(text, best, back, done)
            end += 1
            total = best[end - length] + score
            if total > best[end]:
                best[end], back[end] = total, (end - length, id_)
        while done < len(text):
            done += 1
            self._relax_bytes(text, best, back, done)
        out, at = [], len(text)
        while at:
            begin, id_ = back[at]
            out += [id_] if id_ >= 0 else [self.byte_ids[b] for b in reversed(text[begin:at].encode())]
            at = begin
        return out[::-1]

    def _relax_bytes(self, text: str, best: list[float], back: list[tuple[int, int]], at: int) -> None:
        total = best[at - 1] + self.byte_score * len(text[at - 1].encode())
        if total > best[at]:
            best[at], back[at] = total, (at - 1, -1)

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """Ids of each part, as 32-bit integers."""
        out = []
        for part in parts:
            ids = self.known.get(part)
            if ids is None:
                ids = array("i", self.best_path(part)).tobytes()
                if len(part) < 64 and len(self.known) < REMEMBERED:
                    self.known[part] = ids
            out.append(ids)
        return out

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts' pieces, and where those of each begin; an empty text has none."""
        parts = [self.parts.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        return ids_of_words(parts, self.encode_parts, pa.string())

    def encode(self, text: str) -> list[int]:
        """Ids of one text's pieces."""
        return self.encode_all([text])[0].tolist()

    def decode_all(self, ids: np.ndarray, begin: np.ndarray) -> list[bytes]:
        """The UTF-8 texts that :meth:`encode_all` made the ids of; a U+2581 in them comes back as a space."""
        size = self.sizes[ids]
        stop = np.concatenate([[0], np.cumsum(size)])
        flat = self.flat[np.arange(stop[-1]) + np.repeat(self.places[ids] - stop[:-1], size)].tobytes()
        ends = stop[begin].tolist()
        return [flat[a + 1 : b] for a, b in zip(ends, ends[1:])]

    def decode(self, ids: list[int]) -> str:
        """The text of one list of ids."""
        return self.decode_all(np.array(ids, np.int64), np.array([0, len(ids)]))[0].decode()


def encode_pieces(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """``docs`` with ``piece_ids`` and ``restored``: whether decoding them gives the text again.

    Null texts count as empty and have no pieces. All other columns are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        for batch in batches:
            for part in slices(batch):
                texts = [text or "" for text in part.column("text").to_pylist()]
                ids, begin = pieces.encode_all(texts)
                same = [back == text.replace(SPACE, " ").encode() for back, text in zip(pieces.decode_all(ids, begin), texts)]
                lists = pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*part.columns, lists, pa.array(same, pa.bool_())],
                                                 names=[*part.schema.names, "piece_ids", "restored"])

    return docs.mapInArrow(run, StructType([
        *docs.schema, StructField("piece_ids", ArrayType(IntegerType())), StructField("restored", BooleanType())]))


def load_pieces(tokenizer_dir: str | None = None) -> PieceVocabulary:
    """The 32,000-piece vocabulary in ``tokenizer_dir`` (default: environment variable TOKENIZER_DIR)."""
    return PieceVocabulary.load(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def text_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of every text of the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, load_pieces()).select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "restored")
