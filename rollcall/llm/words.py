"""Words, lines and word shingles of many texts at once, as flat arrays.

Functions that run in Spark's Python workers read Arrow batches.  They cut each
batch into slices of about a megabyte of text and work on the bytes of a whole
slice with numpy, so memory is bounded by the slice, or by one text if that is
longer.  Modules with such functions are pickled by value: executors need no
installed copy of this package.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive slices of about ``SLICE_BYTES`` of text each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_slices(df: DataFrame, text: str, work: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema) -> DataFrame:
    """``work`` applied to every slice of ``df``; it returns a batch, or None for no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                done = work(part)
                if done is not None:
                    yield done

    return df.mapInArrow(run, schema)


def strings(column: pa.Array) -> list[str]:
    """Python strings of a column; null is the empty text."""
    return pc.fill_null(column, "").to_pylist()


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, np.uint64)
        known[0] = 1
        known = np.cumprod(known)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


class Texts:
    """The bytes of a column of texts, with hashes of any stretch of them.

    ``bounds`` holds the texts' byte offsets.  Words are runs of characters
    other than space, tab, line feed, vertical tab, form feed and carriage
    return; ``starts``, ``ends`` are their byte positions and ``first`` the
    index of each text's first word (with the total at the end).
    """

    def __init__(self, column: pa.Array, lower: bool = False):
        column = pc.fill_null(column, "")
        if lower:
            column = pc.utf8_lower(column)
        column = column.cast(pa.large_binary())
        _, bounds, data = column.buffers()
        bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
        self.bounds = bounds - bounds[0]
        self.data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
        n = len(self.data)
        inside = ~((self.data == 32) | ((self.data >= 9) & (self.data <= 13)))
        self.inside = inside
        edge = np.zeros(n + 1, bool)
        edge[self.bounds] = True
        before = np.concatenate(([False], inside[:-1])) if n else inside
        after = np.concatenate((inside[1:], [False])) if n else inside
        self.starts = np.flatnonzero(inside & (~before | edge[:-1]))
        self.ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.first = np.searchsorted(self.starts, self.bounds)
        self._sums = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def total(self, marks: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value given for each byte."""
        sums = np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte ranges, equal for equal content."""
        if self._sums is None:
            # Bytes count from 1, so that leading zero bytes matter too.
            terms = (self.data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(self.data))
            self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))
        return mix((self._sums[ends] - self._sums[starts]) * _power(_INVERSE, len(self.data) + 1)[starts])

    def shingles(self, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``words`` words, and each text's first index in them.

        The shingle at index ``i`` of a text starts at its word ``i``.  A text
        with fewer words has no shingle.
        """
        hashes = self.hashes(self.starts, self.ends)
        counts = np.maximum(np.diff(self.first) - words + 1, 0)
        first = np.concatenate(([0], np.cumsum(counts)))
        at = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], counts)
        total = np.zeros(len(at), np.uint64)
        for k in range(words):
            total = total * np.uint64(_BASE) + hashes[at + k]
        return mix(total), first


def shingle_lists(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Per document, ``_id`` and the 32-bit hashes of its lower-cased shingles in order."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, first = Texts(batch.column(1), lower=True).shingles()
        lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.astype(np.uint32).view(np.int32)))
        return pa.RecordBatch.from_arrays([batch.column(0), lists], ["_id", "shingles"])

    schema = T.StructType([T.StructField("_id", docs.schema[id_column].dataType), T.StructField("shingles", T.ArrayType(T.IntegerType()))])
    return map_slices(docs.select(id_column, text_column), text_column, work, schema)
