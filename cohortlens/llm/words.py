"""Words of whole text columns as NumPy arrays.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D; A-Z are
folded to a-z. Words are hashed to 64 bits for a whole Arrow column at once, straight
from its buffer, so no Python object is made per word. Equal words have equal hashes;
different words share one with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; bounds a worker's memory, not what is read.
SLICE_BYTES = 4 << 20
#: Bytes hashed with one table of powers.
BLOCK = 1 << 19

_U = np.uint64
_BASE = 0x9E3779B97F4A7C13


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mixer; spreads every input bit over all output bits."""
    x = x ^ (x >> _U(33))
    x = x * _U(0xFF51AFD7ED558CCD)
    x = x ^ (x >> _U(33))
    x = x * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, _U(base))
    out[0] = 1
    return np.multiply.accumulate(out)


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
#: A random-looking value for each folded byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _U(_BASE))[_FOLD]
_UP = powers(_BASE, BLOCK + 1)
_DOWN = powers(pow(_BASE, -1, 1 << 64), BLOCK + 1)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes, and where each text begins (one more entry ends the last).

    Nulls count as empty.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of whole rows of about ``most`` text bytes; a longer text stands alone."""
    _, at = text_buffer(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + most, "right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def word_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and per text the index of its first word (one more at the end)."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(at), np.int64)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = at[(at > 0) & (at < len(data))]
    begins[edges] = inside[edges]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:-1] = inside[:-1] & ~inside[1:]
    ends[edges] = inside[edges - 1]
    ends[-1] = inside[-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, at)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, case folded; spans must be in order and apart."""
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        low = int(starts[done])
        stop = max(done + 1, int(np.searchsorted(ends, low + BLOCK, "right")))
        high = int(ends[stop - 1])
        size = high - low
        up, down = (_UP, _DOWN) if size <= BLOCK else (powers(_BASE, size + 1), None)
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data[low:high]] * up[:size], out=total[1:])
        s, e = starts[done:stop] - low, ends[done:stop] - low
        part = total[e] - total[s]
        if down is not None:
            part = part * down[s]  # a span longer than a block stands alone and begins at 0
        out[done:stop] = mix(part + (e - s).astype(np.uint64) * _U(0xD6E8FEB86659FD93))
        done = stop
    return out


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a text column, and per text the index of its first word."""
    data, at = text_buffer(texts)
    starts, ends, first = word_spans(data, at)
    return hash_spans(data, starts, ends), first


def ids_of_words(words: list[list], encode: Callable[[list], list[bytes]], kind: pa.DataType) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of texts given as lists of words, and where each text's ids begin (one more entry ends the last).

    ``encode`` gets each distinct word once and returns its ids as bytes of 32-bit integers.
    """
    column = pa.array(chain.from_iterable(words), kind).dictionary_encode()
    found = encode(column.dictionary.to_pylist())
    ids, size = np.frombuffer(b"".join(found), np.int32), np.fromiter(map(len, found), np.int64, len(found)) // 4
    word = column.indices.to_numpy()
    begin, length = (np.cumsum(size) - size)[word], size[word]
    stop = np.concatenate([[0], np.cumsum(length)])
    taken = ids[np.arange(stop[-1]) + np.repeat(begin - stop[:-1], length)]
    return taken, stop[np.cumsum([0, *map(len, words)])]


def shingle_sets(texts: pa.Array, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of each text, sorted, and where each text's set begins.

    A text with fewer words than ``words`` has its whole sequence as one shingle; one
    without words has an empty set.
    """
    hashes, first = hashed_words(texts)
    count = np.diff(first)
    made = np.where(count > 0, np.maximum(count - words + 1, 1), 0)
    begin = np.concatenate([[0], np.cumsum(made)])
    doc = np.repeat(np.arange(len(count)), made)
    at = np.arange(begin[-1]) - begin[doc] + first[doc]
    length = np.minimum(count, words)[doc]
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    value = length.astype(np.uint64)
    for k in range(words):
        value = mix(value * _U(0x9FB21C651E98DF25) + np.where(k < length, padded[at + k], _U(0)))
    for i in range(len(count)):
        value[begin[i] : begin[i + 1]].sort()
    fresh = np.ones(len(value), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
    value, doc = value[fresh], doc[fresh]
    return value, np.searchsorted(doc, np.arange(len(count) + 1))
