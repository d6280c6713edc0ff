"""The module catalog: which record types exist, their labels and report order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ModuleSpec:
    module: int
    label: str
    id_column: str | None = None


def load_modules(catalog: DataFrame) -> tuple[ModuleSpec, ...]:
    """Bring the catalog to the driver, in module order.

    Report headers are part of the query plan, so the labels must be known when
    the plan is built.  The catalog is configuration: a row per record type.
    """
    listed = catalog.select("module", "label", "id_column").where(F.col("module").isNotNull())
    rows = sorted(listed.collect(), key=lambda r: r["module"])
    seen: set[int] = set()
    specs = []
    for r in rows:
        if r["module"] in seen:
            raise ValueError(f"module {r['module']} is listed twice in the catalog")
        seen.add(r["module"])
        specs.append(ModuleSpec(int(r["module"]), r["label"], r["id_column"]))
    return tuple(specs)


def label_of(modules: tuple[ModuleSpec, ...], module_col: str = "module"):
    """Column mapping a module number to its catalog label (null if unlisted)."""
    pairs = []
    for m in modules:
        pairs += [F.lit(m.module), F.lit(m.label)]
    return F.element_at(F.create_map(*pairs), F.col(module_col)) if pairs else F.lit(None).cast("string")


def module_catalog_scan(catalog: DataFrame, records: DataFrame, collaborators: DataFrame) -> DataFrame:
    """Records and collaborators of every catalog module as one long table.

    ``kind`` tells the two apart; record-only columns are null on collaborator
    rows and vice versa.  Values stay as stored.  Rows of modules the catalog
    does not list drop out.  The checked catalog becomes a literal lookup, so
    the scan needs no join.
    """
    modules = load_modules(catalog)
    ids = [m.module for m in modules]
    rec = records.select(
        F.lit("record").alias("kind"),
        "module",
        "record_id",
        F.col("reported_by_email").alias("email"),
        F.lit(None).cast("string").alias("user"),
        "created",
        "modified",
    )
    col = collaborators.select(
        F.lit("collaborator").alias("kind"),
        "module",
        "record_id",
        F.lit(None).cast("string").alias("email"),
        F.col("user"),
        F.lit(None).cast("timestamp_ntz").alias("created"),
        F.lit(None).cast("timestamp_ntz").alias("modified"),
    )
    return (
        rec.unionByName(col)
        .where(F.col("module").isin(ids))
        .select(
            "kind",
            "module",
            label_of(modules).alias("label"),
            "record_id",
            "email",
            "user",
            "created",
            "modified",
        )
    )
