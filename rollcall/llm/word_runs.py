"""Runs of words that repeat one phrase again and again.

A run is a longest stretch of words in which every word equals the one a fixed
number of places earlier, the period.  Words are appended one after another.
Every completed block of 1, 2, 4, ... words leaves a catcher: for the next block
length, each appended word completes a suffix as long as the block, and the
catcher compares the two.  A match is the core of a square, a phrase and its
repetition, with a period of one to two block lengths.  Matches of neighbouring
blocks at one distance belong to the same run, so they merge, and only the ends
of the merged stretch are compared word by word.  Squares inside a run that is
known with a shorter period say nothing new and are skipped.

Catchers of one size work on the words of many texts at once; a text of n words
takes on the order of n log n steps, however repetitive it is.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rollcall.llm.words import Texts, map_slices, mix

cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPEATS = 4
SHORTEST = 6

_ODD = np.uint64(0xD6E8FEB86659FD93)


def _agreeing(words: np.ndarray, a: np.ndarray, b: np.ndarray, step: int, most: int) -> np.ndarray:
    """For each pair of places, how many words agree from there on, up to ``most``; ``step`` is 1 or -1."""
    moves = step * np.arange(most)
    left, right = a[:, None] + moves, b[:, None] + moves
    same = (np.minimum(left, right) >= 0) & (np.maximum(left, right) < len(words))
    same &= words.take(left, mode="clip") == words.take(right, mode="clip")
    return np.where(same.all(axis=1), most, np.argmin(same, axis=1))


def find_runs(words: np.ndarray, repeats: int = REPEATS, longest: int | None = None) -> np.ndarray:
    """All runs that hold their period ``repeats`` times or more: rows of start, length, period.

    ``words`` are 64-bit hashes; ``longest`` bounds the length of a run, if known.
    ``repeats`` is at least 4: shorter runs may hold only one complete block.
    """
    count = len(words)
    longest = count if longest is None else longest
    found = [np.zeros((0, 3), np.int64)]
    # Where the runs that are known so far end, by the last start at or before a word.
    reach = np.zeros(count, np.int64)
    suffixes, size = words, 1
    while repeats * size <= longest:
        # The suffix that begins at ``place + size`` meets the last complete block before it.
        caught = suffixes[size:] == np.repeat(suffixes[::size], size)[: max(0, len(suffixes) - size)]
        place = np.flatnonzero(caught)
        before = place[caught[place - size] & (place >= size)] if len(place) else place
        first = np.setdiff1d(place, before, assume_unique=True)
        last = np.setdiff1d(place, before - size, assume_unique=True)
        # First and last matches of a distance alternate, so sorting pairs them.
        first, last = (ends[np.lexsort((ends, ends % size))] for ends in (first, last))
        block, period = first // size * size, size + first % size
        new = (last > first) & (reach[block] < first + 2 * size)
        first, last, block, period = first[new], last[new], block[new], period[new]
        if len(first):
            stop = last // size * size + size
            start = block - _agreeing(words, block - 1, block - 1 + period, -1, size)
            end = stop + _agreeing(words, stop, stop + period, 1, size) + period
            kept = end - start >= repeats * period
            runs = np.stack((start, end - start, period), axis=1)[kept]
            found.append(runs)
            np.maximum.at(reach, runs[:, 0], runs[:, 0] + runs[:, 1])
            reach = np.maximum.accumulate(reach)
        suffixes = mix(suffixes[:-size] * _ODD + suffixes[size:])
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _without_repeats(texts: Texts, dropped: np.ndarray) -> pa.Array:
    """The texts' words that are not ``dropped``, joined by single spaces."""
    kept = ~dropped
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.first))
    cover = np.zeros(len(texts.data) + 1, np.int8)
    np.add.at(cover, texts.starts[kept], 1)
    np.add.at(cover, texts.ends[kept], -1)
    copied = np.cumsum(cover[:-1], dtype=np.int8) > 0
    # A kept word that another one follows has white space behind it, which becomes the single space.
    number = np.flatnonzero(kept)
    followed = number[:-1][owner[number[:-1]] == owner[number[1:]]]
    data = texts.data.copy()
    data[texts.ends[followed]] = 32
    copied[texts.ends[followed]] = True
    offsets = np.concatenate(([0], np.cumsum(copied)))[texts.bounds].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data[copied])).cast(pa.string())


def word_runs(docs: DataFrame, repeats: int = REPEATS, shortest: int = SHORTEST, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document its runs of words and its text with each run reduced to one period.

    Columns: the id; ``runs``, an array of ``start`` (word number from 0),
    ``length`` and ``period`` by start, then period; ``collapsed``, the remaining
    words joined by single spaces.  A run has at least ``shortest`` words and
    ``repeats`` periods.  A word goes if any run has it behind its first period.

    Every row gives a row, also repeated ones.  Null and empty texts have no run
    and an empty ``collapsed``.  Other columns are ignored.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = Texts(batch.column(1))
        counts = np.diff(texts.first)
        # Words of different texts never agree, so no run crosses from one to the next.
        words = mix(texts.hashes(texts.starts, texts.ends) ^ mix(np.repeat(np.arange(1, len(texts) + 1), counts).astype(np.uint64)))
        runs = find_runs(words, repeats, int(counts.max(initial=0)))
        runs = runs[runs[:, 1] >= shortest]
        start, length, period = runs.T
        cover = np.zeros(len(words) + 1, np.int64)
        np.add.at(cover, start + period, 1)
        np.add.at(cover, start + length, -1)
        collapsed = _without_repeats(texts, np.cumsum(cover[:-1]) > 0)
        first = np.searchsorted(start, texts.first)
        own = start - np.repeat(texts.first[:-1], np.diff(first))
        rows = pa.StructArray.from_arrays([pa.array(c) for c in (own, length, period)], ["start", "length", "period"])
        return pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(first, pa.int32()), rows), collapsed], [id_column, "runs", "collapsed"])

    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    schema = T.StructType([docs.schema[id_column], T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.StringType())])
    return map_slices(docs.select(id_column, text_column), text_column, work, schema)
