"""Report assembly: roster rows, totals, the zero-activity flag and the layout.

Column names inside a plan are stable working names (``created_3``,
``collab_created_ytd``); display headers, which embed the report month and
module labels, are applied by the last ``select`` only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.counts import total_sql, zero_flag_sql
from rollcall.sources.tables import quote
from rollcall.sources.catalog import ModuleSpec
from rollcall.specs import FLAG_HEADER, METRICS, TOTAL_PREFIX, AgencySpec, Period, metric_column

FLAG = "zero_entries"


def module_columns(modules: Sequence[ModuleSpec]) -> list[str]:
    """Working names of the per-module metric columns, module-major."""
    return [metric_column(m, spec.module) for spec in modules for m in METRICS]


def metric_headers(modules: Sequence[ModuleSpec], period: Period) -> dict[str, str]:
    """Display header of each per-module metric column, e.g. ``PSE Created Oct-2026``."""
    return {
        metric_column(m, spec.module): f"{spec.label} {period.suffix(m)}"
        for spec in modules
        for m in METRICS
    }


def total_headers(period: Period) -> dict[str, str]:
    return {m: f"{TOTAL_PREFIX} {period.suffix(m)}" for m in METRICS}


def layout(spec: AgencySpec, modules: Sequence[ModuleSpec], period: Period) -> list[tuple[str, str]]:
    """(working name, header) of every report column, in report order.

    The flag goes before the identity column at ``spec.flag_position``, then
    come the six totals, then six columns per module.
    """
    ident = list(zip(spec.identity, spec.headers))
    cols = ident[: spec.flag_position] + [(FLAG, FLAG_HEADER)] + ident[spec.flag_position :]
    cols += list(total_headers(period).items())
    cols += list(metric_headers(modules, period).items())
    return cols


def sort_columns(spec: AgencySpec) -> list[Column]:
    """Ascending sort keys; numeric-looking values of ``numeric_sort`` keys sort as numbers first."""
    keys: list[Column] = []
    for k in spec.sort_keys:
        if k in spec.numeric_sort:
            keys.append(F.col(k).try_cast("double").asc_nulls_last())
        keys.append(F.col(k).asc_nulls_first())
    return keys


def roster_counts(roster: DataFrame, pivot: DataFrame, modules: Sequence[ModuleSpec]) -> DataFrame:
    """Each roster row with its zero-filled module counts, totals and flag (working names).

    ``pivot`` holds one row per e-mail, so roster rows never fan out, and a
    repeated roster row stays one report row per sheet row.  Filling, totals
    and the flag are one projection.
    """
    joined = roster.join(pivot, "email", "left")
    text = [f"coalesce({quote(c)}, '0') AS {quote(c)}" for c in roster.columns]
    cols = module_columns(modules)
    filled = [f"coalesce({c}, CAST(0 AS BIGINT)) AS {c}" for c in cols]
    totals = total_sql(modules)
    flag = zero_flag_sql(totals)
    return joined.selectExpr(
        *text,
        *[f"{totals[m]} AS {m}" for m in METRICS],
        f"{flag} AS {FLAG}",
        *filled,
    )


def compile_report(
    roster: DataFrame,
    pivot: DataFrame,
    modules: Sequence[ModuleSpec],
    period: Period,
    spec: AgencySpec,
    sort: bool = True,
) -> DataFrame:
    """The agency report with display headers, in report order."""
    rows = roster_counts(roster, pivot, modules)
    if sort:
        rows = rows.orderBy(*sort_columns(spec))
    return rows.selectExpr(*[f"{quote(w)} AS {quote(h)}" for w, h in layout(spec, modules, period)])
