"""Range-partition records into shards of nearly equal size.

Splitters come from a size-weighted sample of sort keys and cut the keys into
many small ranges.  Ranges that turn out overfull are subdivided by a further
sample of their own.  The exact sizes of the ranges then say where each shard
begins.  Records that alone are a notable part of a shard would spoil the
balance at its edges, so they are spread over the shards first; at most
``shards * HEAVY_PART`` records can be that large.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.tables import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARDS = 40
HEAVY_PART = 64
RANGE_ROWS = 1_000_000
RANGES_PER_SHARD = 4
SAMPLED_PER_RANGE = 40
OVERFULL = 2.0


def _position(bounds: list[float]) -> Callable[[Column], Column]:
    """How many of the ascending ``bounds`` lie at or below a value."""
    values = np.array(bounds)

    @F.pandas_udf("int")
    def position(value: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(values, value.to_numpy(), side="right").astype(np.int32))

    return position


def _sampled(records: DataFrame, size: int, ranges: int) -> list[int]:
    """Quantile boundaries of the keys, weighted by size, from a sample.

    A record is drawn with a chance in proportion to its size; a hash of its key
    decides, so a repeated run draws the same sample.  The sample has about
    ``ranges * SAMPLED_PER_RANGE`` keys.
    """
    draws = ranges * SAMPLED_PER_RANGE
    lot = F.pmod(F.xxhash64("_key", F.lit(ranges)), F.lit(1 << 30)) / float(1 << 30)
    keys = sorted(row[0] for row in records.where(lot * size < F.col("_size") * draws).select("_key").collect())
    return sorted({keys[len(keys) * k // ranges] for k in range(1, ranges)}) if keys else []


def _splitters(records: DataFrame, size: int, ranges: int) -> list[int]:
    """Splitters of the whole key space, with overfull ranges subdivided."""
    splitters = _sampled(records, size, ranges)
    mean = size / ranges
    for _ in range(3):
        numbered = records.withColumn("_range", _position(splitters)(F.col("_key")))
        full = numbered.groupBy("_range").agg(F.sum("_size").alias("size")).where(F.col("size") > OVERFULL * mean).collect()
        more = set(splitters)
        for row in full:
            more.update(_sampled(numbered.where(F.col("_range") == row["_range"]), row["size"], int(row["size"] / mean) + 1))
        if len(more) == len(splitters):
            break
        splitters = sorted(more)
    return splitters


def _spread(shards: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Puts each of the heavy records, largest first, into the emptiest shard."""

    def spread(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_size", "_key"], ascending=[False, True], kind="stable")
        filled = [(0, 0, shard) for shard in range(shards)]
        placed = []
        for size in rows["_size"]:
            taken, count, shard = heapq.heappop(filled)
            placed.append((shard, count))
            heapq.heappush(filled, (taken + size, count + 1, shard))
        return rows.assign(shard=np.array([p[0] for p in placed], np.int32), slot=np.array([p[1] for p in placed], np.int64))

    return spread


def shard_by_size(records: DataFrame, size: Column, key: Column, shards: int = SHARDS) -> DataFrame:
    """``records`` with a ``shard`` from 0 and a gapless ``slot`` in it.

    The shards' sums of ``size`` (null: 0) are nearly equal: they differ by
    about a ``HEAVY_PART``-th of a shard, unless a single record is larger than
    a shard.  ``key`` is the order in which ranges are cut (null: first), a long.
    All columns are shuffled, so pass narrow records and join the rest by id.
    """
    clash = {"shard", "slot", "_size", "_key"} & set(records.columns)
    if clash:
        raise ValueError(f"records already have columns {sorted(clash)}")
    records = stored(records.select("*", F.coalesce(size.cast("long"), F.lit(0)).alias("_size"), F.coalesce(key, F.lit(-1)).alias("_key")), "shards")
    total = records.agg(F.coalesce(F.sum("_size"), F.lit(0)).alias("size"), F.count("*").alias("rows")).first()

    limit = max(1, total["size"] // (shards * HEAVY_PART))
    placed = T.StructType([*records.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])
    heavy = stored(records.where(F.col("_size") > limit).groupBy().applyInPandas(_spread(shards), placed), "shards-heavy")
    taken = {row["shard"]: row for row in heavy.groupBy("shard").agg(F.sum("_size").alias("size"), F.count("*").alias("rows")).collect()}

    light = records.where(F.col("_size") <= limit)
    level = _level([taken[s]["size"] if s in taken else 0 for s in range(shards)], total["size"])
    ends = list(accumulate(level))
    ranges = max(shards * RANGES_PER_SHARD, total["rows"] // RANGE_ROWS)
    light = light.withColumn("_range", _position(_splitters(light, max(1, int(ends[-1])), ranges))(F.col("_key")))
    sizes = {row["_range"]: row["size"] for row in light.groupBy("_range").agg(F.sum("_size").alias("size")).collect()}
    before = np.concatenate(([0], np.cumsum([sizes.get(r, 0) for r in range(max(sizes, default=0) + 1)])))

    @F.pandas_udf("int")
    def shard_at(number: pd.Series, running: pd.Series, own: pd.Series) -> pd.Series:
        middle = before[number.to_numpy()] + running.to_numpy() - own.to_numpy() / 2
        return pd.Series(np.minimum(np.searchsorted(np.array(ends), middle, side="right"), shards - 1).astype(np.int32))

    order = Window.partitionBy("_range").orderBy("_key", *[c for c in records.columns if c not in ("_key",)])
    running = light.withColumn("_running", F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    cut = stored(running.withColumn("shard", shard_at("_range", "_running", "_size")).withColumn("_row", F.row_number().over(order)), "shards-light")

    # Ranges and shards follow one order: a shard's rows in a range come after those in earlier ranges.
    parts = cut.groupBy("shard", "_range").agg(F.count("*").alias("rows"), F.min("_row").alias("first")).orderBy("shard", "_range").collect()
    filled = {s: row["rows"] for s, row in taken.items()}
    shift = []
    for part in parts:
        start = filled.get(part["shard"], 0)
        shift.append((part["shard"], part["_range"], start - part["first"]))
        filled[part["shard"]] = start + part["rows"]
    shifts = records.sparkSession.createDataFrame(shift, "shard int, _range int, _shift long")
    light = cut.join(F.broadcast(shifts), ["shard", "_range"]).withColumn("slot", F.col("_row") + F.col("_shift"))
    return heavy.select(*placed.names).unionByName(light.select(*placed.names)).drop("_size", "_key")


def _level(taken: list[int], total: int) -> list[float]:
    """What each shard still takes so that all become as full as each other.

    Shards that are already fuller than the common level take nothing.
    """
    room, open_shards = float(total), len(taken)
    for size in sorted(taken, reverse=True):
        if size * open_shards <= room:
            break
        room, open_shards = room - size, open_shards - 1
    level = room / max(1, open_shards)
    return [max(0.0, level - size) for size in taken]
