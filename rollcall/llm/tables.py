"""Intermediate tables in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.session import work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps, and tasks that are repeated after a lost executor, read the
    files instead of computing the rows again.
    """
    path = f"{work_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Ids and spans up to this size are sent to all executors instead of shuffling texts.
BROADCAST_BYTES = 64 << 20


def small_side(df: DataFrame, row_bytes: int) -> DataFrame:
    """``df`` marked for broadcast if its counted rows fit, else as it is."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df
