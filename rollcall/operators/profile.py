"""Column width profile: how wide each column of a table renders.

Sizing spreadsheet columns needs, per column, the longest value written as
text.  All columns are measured in one aggregation pass (one ``max`` per
column), then turned into one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_width_profile(df: DataFrame, padding: int = 1) -> DataFrame:
    """(position, column_name, width): ``padding`` + max(header length, longest value).

    Lengths count characters.  Values are rendered by Spark's cast to
    string: integers plainly and booleans as ``true`` / ``false``.  Null
    cells are skipped; an all-null column takes its header's length.
    """
    names = df.columns
    aggs = [F.max(F.char_length(F.col(f"`{c}`").cast("string"))).alias(f"_w{i}") for i, c in enumerate(names)]
    stats = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c).alias("column_name"),
            (F.greatest(F.coalesce(F.col(f"_w{i}"), F.lit(0)), F.lit(len(c))) + padding).alias("width"),
        )
        for i, c in enumerate(names)
    ]
    return stats.select(F.explode(F.array(*entries)).alias("e")).select(
        F.col("e.position").cast("int").alias("position"),
        F.col("e.column_name").alias("column_name"),
        F.col("e.width").cast("int").alias("width"),
    )
