"""Text columns as flat byte arrays, and the words in them, for numpy code inside tasks.

Texts are handled as UTF-8 bytes.  Words and spans are identified by a 64-bit hash: at a
billion distinct words the chance of any two sharing one is about 3%, below that negligible.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.session import new_workspace
from reelstat.sources.tables import read_table

#: Text that is worked on at once; arrays over it take some fifty times this much memory.
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes that separate words: the space and the control characters tab to carriage return.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype(np.uint8)


class Words(NamedTuple):
    """Words of several texts: the text each lies in, and its byte range in the flat array."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def written(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to the shared folder and read back, so that later steps don't recompute it."""
    folder = new_workspace(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def text_bytes(text: str | Column) -> Column:
    """The column's UTF-8 bytes, so that tasks need not decode and encode them again."""
    return (F.col(text) if isinstance(text, str) else text).cast("binary")


def fold(text_id: str, folds: int) -> Column:
    """Remainder of the id's CRC-32 (of its decimal text) by ``folds``, to hold rows out."""
    return F.crc32(F.col(text_id).cast("string").cast("binary")) % folds


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column in one array, and the offsets of its rows; null is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None and raw.size else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def slices(column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``flat`` for runs of whole rows of about ``most_bytes``, to bound the memory of array work."""
    data, offsets = flat(column)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def find_words(inside: np.ndarray, offsets: np.ndarray) -> Words:
    """Maximal runs of True in ``inside`` that do not cross from one row to the next."""
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(offsets))
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[heads], finishes[tails] = inside[heads], inside[tails]
    start, end = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(np.searchsorted(offsets, start, side="right") - 1, start, end)


class SpanHashes:
    """64-bit hashes of any byte spans of one array, each in constant time."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self._powers) <= len(data):
            size = max(len(data) + 1, SLICE_BYTES * 5 // 4)
            for name, base in (("_powers", _BASE), ("_inverses", _BASE_INVERSE)):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                setattr(SpanHashes, name, np.cumprod(table, dtype=np.uint64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self._inverses[start])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits (one-to-one)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def per_row(rows: np.ndarray, count: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Number of entries of each row, or the sum of their weights."""
    sums = np.bincount(rows, weights, count)
    return sums if weights is not None and weights.dtype.kind == "f" else sums.astype(np.int64)
