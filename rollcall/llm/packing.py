"""Pack tokenized documents into training sequences of a fixed length.

``token_pieces`` tokenizes documents and cuts those longer than a sequence;
``pack`` places pieces by minimum bin slack.  The pieces are dealt evenly into
groups of bounded size which are packed independently, so work spreads over the
cluster; a group of ``GROUP_PIECES`` wastes at most a sequence or so at its end.
"""

from __future__ import annotations

import sys
from bisect import bisect_right

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.tokens import Encoder
from rollcall.llm.words import map_slices, strings

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 40_000


def token_pieces(docs: DataFrame, ranks: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length``, ``ids``.

    A document is its token ids followed by ``end_id``; ``ids`` holds them as
    little-endian unsigned 32-bit numbers.  Documents longer than ``capacity``
    are cut into pieces of exactly that length, except that the first piece
    takes the remainder.  Null and empty texts are the end id alone.
    """
    encoder = Encoder(ranks)
    end = int(end_id).to_bytes(4, "little")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, pieces, starts, lengths, ids = [], [], [], [], []
        for row, text in enumerate(strings(batch.column(1))):
            tokens = encoder.ids(text).astype("<u4").tobytes() + end
            n = len(tokens) // 4
            start, stop, piece = 0, n % capacity or capacity, 0
            while start < n:
                rows.append(row)
                pieces.append(piece)
                starts.append(start)
                lengths.append(stop - start)
                ids.append(tokens[4 * start : 4 * stop])
                start, stop, piece = stop, stop + capacity, piece + 1
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())], names)

    names = [id_column, "piece", "start", "length", "ids"]
    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())])
    return map_slices(docs.select(id_column, text_column), text_column, work, schema)


def fullest(lengths: list[int], counts: dict[int, int], room: int) -> list[int]:
    """Lengths, each used at most its count, whose sum comes nearest to ``room``.

    ``lengths`` is ascending.  Bit ``s`` of ``reached`` says that some choice
    sums to ``s``; long pieces are offered first, and the search ends as soon
    as the room can be filled exactly.
    """
    within, reached, steps = (1 << (room + 1)) - 1, 1, []
    for at in range(bisect_right(lengths, room) - 1, -1, -1):
        length = lengths[at]
        steps.append((length, reached))
        for _ in range(min(counts[length], room // length)):
            grown = reached | (reached << length & within)
            if grown == reached:
                break
            reached = grown
        if reached >> room:
            break
    best, chosen = reached.bit_length() - 1, []
    for length, before in reversed(steps):
        while not before >> best & 1:
            best -= length
            chosen.append(length)
    return chosen


def slack_packing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each item, by minimum bin slack.

    Each bin starts with the longest item left and gets the fullest feasible
    combination of the others, which is then removed.
    """
    order = np.argsort(lengths, kind="stable")
    sizes, first, counted = np.unique(lengths[order], return_index=True, return_counts=True)
    left = sizes.tolist()
    counts = dict(zip(left, counted.tolist()))
    following = dict(zip(left, first.tolist()))
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    number = 0
    while left:
        seed = left[-1]
        counts[seed] -= 1
        offset = 0
        for length in [seed, *fullest(left, counts, capacity - seed)]:
            item = order[following[length]]
            following[length] += 1
            bins[item], offsets[item] = number, offset
            if offset:
                counts[length] -= 1
            offset += length
            if not counts[length]:
                at = bisect_right(left, length) - 1
                if at >= 0 and left[at] == length:
                    del left[at]
        number += 1
    return bins, offsets


def pack(pieces: DataFrame, groups: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that place them.

    ``length`` must lie between 1 and ``capacity``.  ``groups`` is the number of
    groups packed independently; rows are dealt to them by position, whatever
    their values, so repeated rows or one frequent id never meet in one group.
    Pass a frame that is read anew in the same order if a task is repeated, such
    as a table or row-wise steps on one.
    """
    if {"sequence_id", "offset"} & set(pieces.columns):
        raise ValueError("pieces already have a sequence_id or offset")

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = slack_packing(group["length"].to_numpy(), capacity)
        return group.drop(columns=["_group"]).assign(sequence_id=bins + (int(key[0]) << 32), offset=offsets)

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    dealt = pieces.withColumn("_group", F.pmod(F.monotonically_increasing_id(), F.lit(max(1, groups))))
    return dealt.groupBy("_group").applyInPandas(place, schema)


def pack_documents(docs: DataFrame, ranks: str, capacity: int = SEQUENCE_TOKENS, id_column: str = "doc_id") -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids.

    Columns: id, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset``.  The ids themselves stay out of the shuffle; a
    loader takes them from ``token_pieces`` by id and piece.  An empty table
    gives an empty result.
    """
    groups = -(-docs.count() // GROUP_PIECES)
    pieces = token_pieces(docs, ranks, capacity, id_column=id_column)
    return pack(pieces.select(id_column, "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), groups, capacity)
