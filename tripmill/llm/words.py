"""Words of whole texts as NumPy arrays.

Tasks receive texts as Arrow columns. ``split_words`` finds the words of such
a column and gives each a 64-bit hash in a few array passes, without making a
Python string per word. Sequences of words are hashed from the word hashes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Bytes of text handled at once; a longer text forms a piece of its own.
PIECE_BYTES = 1 << 20
#: Bytes that Spark hands to a Python task at once, on either side of the pipe.
BATCH_BYTES = 8 << 20

#: Arrays of so many bytes go back to the system once freed. Python workers live on from stage to stage, and by default
#: the C library lets each keep most of what it ever held. The numbers name its limits for mapping and trimming.
RETURNED_BYTES = 1 << 18
if hasattr(ctypes.CDLL(None), "mallopt"):
    for limit in (-3, -1):
        ctypes.CDLL(None).mallopt(limit, RETURNED_BYTES)

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | _U(1)
#: Each byte, with A to Z in lower case.
FOLDED = np.arange(256)
FOLDED[65:91] += 32

#: Bytes inside words: all but space, tab and the line breaks 0x0A to 0x0D.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
#: Bytes inside words: digits, ASCII letters and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    if len(_powers[0]) < size:
        for k, base in enumerate((_BASE, _INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    values = (values ^ (values >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> _U(27))) * _U(0x94D049BB133111EB)
    return values ^ (values >> _U(31))


@dataclass
class Words:
    """Words of consecutive texts.

    ``first[t]`` to ``first[t + 1]`` are the words of text ``t``; ``starts`` and
    ``ends`` are byte positions in ``data``; ``hashes`` identifies each word.
    """

    data: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its texts; NULL is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, inside: np.ndarray = NOT_BLANK, fold: bool = False) -> Words:
    """Words of each text: maximal runs of the bytes marked in ``inside``.

    With ``fold``, the letters A to Z count as a to z. NULL and empty texts
    have no words.
    """
    data, offsets = text_bytes(texts)
    size = len(data)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(data, np.zeros(len(offsets), np.int64), none, none, none.astype(np.uint64))
    marked = inside[data]
    edges = offsets[1:-1]
    before = np.empty(size, bool)
    before[0], before[1:] = False, marked[:-1]
    before[edges[edges < size]] = False
    after = np.empty(size, bool)
    after[-1], after[:-1] = False, marked[1:]
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(marked & ~before)
    ends = np.flatnonzero(marked & ~after) + 1
    power, inverse = _power_tables(size)
    terms = (_CODES[FOLDED] if fold else _CODES)[data]
    terms *= power[:size]
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(terms, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(data, np.searchsorted(starts, offsets), starts, ends, hashes)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` consecutive words that begin at each word.

    Text boundaries are not looked at; entries whose words would run past the
    end of the array are missing from the result.
    """
    whole, done, power, size = None, 0, hashes, 1
    while True:
        if length & size:
            if whole is None:
                whole = power
            else:
                usable = len(power) - done
                whole = mix(whole[:max(usable, 0)] * _U(0xD6E8FEB86659FD93) + power[done:])
            done += size
        if done == length:
            return whole
        power = mix(power[:-size] * _U(0xA0761D6478BD642F) + power[size:]) if len(power) > size else power[:0]
        size *= 2


def join_words(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    starts, ends = words.starts[kept], words.ends[kept]
    first = np.concatenate(([0], np.cumsum(kept)))[words.first]
    follows = np.ones(len(starts), bool)
    follows[first[:-1][first[:-1] < first[1:]]] = False
    edges = np.zeros(len(words.data) + 1, np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    data, gaps = words.data.copy(), starts[follows] - 1  # the byte before a later word is blank
    data[gaps], inside[gaps] = 0x20, True
    sizes = np.concatenate(([0], np.cumsum(ends - starts + follows)))[first]
    return pa.LargeStringArray.from_buffers(len(words.first) - 1, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[inside])).cast(pa.string())


def pieces(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of about ``PIECE_BYTES`` of text each."""
    _, offsets = text_bytes(batch.column(text))
    row = 0
    while row < batch.num_rows:
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1)
        yield batch.slice(row, upto - row)
        row = upto


def bound_batches(spark: SparkSession) -> None:
    """Keep batches of whole texts small, by the session's setting for Arrow batches.

    Spark's default allows 64 MB for each task, held by the executor and by its
    Python worker. The setting stays, as results are computed later.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
