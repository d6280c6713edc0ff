"""Record versions: exports overlap, so one record arrives many times.

The current version of a record is the row with the latest ``modified``.  Where
different rows tie, the other columns decide in a fixed order, so the choice
depends neither on the order of rows nor on repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.counts import KEY

# Null is lowest and text compares by code point.
VERSION_ORDER = ("modified", "created", "name", "reported_by", "reported_by_email", "unit", "activity_date", "description")


def current_versions(records: DataFrame) -> DataFrame:
    """One whole row per (module, record_id); rows without an id are left out.

    The greatest row of each key is found map-side first, so a record that was
    exported very often still sends one row per task.  ``records`` may lack columns
    from the end of ``VERSION_ORDER``; the others come out the same.
    """
    order = [c for c in VERSION_ORDER if c in records.columns]
    latest = records.where("record_id IS NOT NULL").groupBy(*KEY).agg(F.max(F.struct(*order)).alias("latest"))
    return latest.select(*KEY, "latest.*").select(*records.columns)


def export_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Records whose rows differ between two exports.

    Columns: module, record_id, ``change`` (``added``, ``removed`` or
    ``changed``), ``rows_before``, ``rows_after`` and ``changed_columns``: those
    whose values differ between the record's current versions.  It is empty for
    added and removed records, and where only other versions or repeats differ.

    Both exports are read and shuffled once.  Rows count as equal if a 64-bit
    digest of all their columns is; the sums of digests tell whether a record has
    the same rows as often in both.
    """
    columns = before.columns
    digest = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20,0)")
    version = F.struct(*VERSION_ORDER)
    rows = None
    for side, export in (("before", before), ("after", after)):
        marked = export.where("record_id IS NOT NULL").select(*KEY, digest.alias("digest"), version.alias("version"), F.lit(side).alias("side"))
        rows = marked if rows is None else rows.unionByName(marked)
    sides = [F.col("side") == side for side in ("before", "after")]
    compared = rows.groupBy(*KEY).agg(
        *[F.count_if(own).alias(f"rows_{name}") for own, name in zip(sides, ("before", "after"))],
        F.sum(F.when(sides[0], F.col("digest")).otherwise(-F.col("digest"))).alias("balance"),
        *[F.max(F.when(own, F.col("version"))).alias(name) for own, name in zip(sides, ("before", "after"))],
    ).where("balance != 0 OR rows_before != rows_after")
    changed = [F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in columns if c in VERSION_ORDER]
    both = (F.col("rows_before") > 0) & (F.col("rows_after") > 0)
    return compared.select(
        *KEY,
        F.when(both, "changed").when(F.col("rows_before") > 0, "removed").otherwise("added").alias("change"),
        "rows_before",
        "rows_after",
        F.when(both, F.array_compact(F.array(*changed))).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
