"""Row- and column-level cleaning of sheets and exports.

Every operator is a function from DataFrame to DataFrame built from one
``select`` or ``where``, so Catalyst fuses a chain of them into the scan's
whole-stage-codegen stage and pushes the null checks into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.functions.text import NULL_TOKENS, strip_whitespace
from rollcall.sources.tables import quote

# Roster names that mark an open position rather than a person.  Compared
# after stripping, exactly and case-sensitively.
PLACEHOLDER_NAMES: tuple[str, ...] = ("N/A", "NEW", "OPEN")


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by an exact, case-sensitive mapping in one projection.

    Keys absent from ``df`` are ignored; each column is renamed at most once
    (no chaining), and column order is kept.  Columns are renamed by
    position, so headers that differ only in case stay distinct.
    """
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def project_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep the listed columns in the listed order; fail naming any that is absent."""
    columns = list(columns)
    absent = [c for c in columns if c not in df.columns]
    if absent:
        raise ValueError(f"columns not found: {absent}")
    return df.select(*[_q(c) for c in columns])


def drop_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null; empty strings are not missing."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & _q(c).isNotNull()
    return df.where(cond)


def active_users(users: DataFrame, flag: str = "is_active") -> DataFrame:
    """Keep accounts whose flag equals 1; 0, null and any other value drop out.

    ``try_cast`` to double accepts integer, boolean and numeric-text flags
    alike without failing on junk under ANSI mode.
    """
    return users.where(_q(flag).try_cast("double") == F.lit(1.0))


def exclude_placeholders(
    df: DataFrame, column: str = "name", values: Iterable[str] = PLACEHOLDER_NAMES
) -> DataFrame:
    """Strip ``column`` and drop rows whose stripped value is a placeholder.

    Null values are kept; removing them is ``drop_missing``'s job.
    """
    values = tuple(values)
    stripped = strip_whitespace(_q(column))
    out = df.select(*[(stripped.alias(c) if c == column else _q(c)) for c in df.columns])
    return out.where(_q(column).isNull() | ~_q(column).isin(*values))


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def scan_null_tokens(df: DataFrame, tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Turn string cells exactly equal to a null token into null; other types pass."""
    listed = ", ".join(_sql_string(t) for t in tokens)
    exprs = []
    for f in df.schema.fields:
        c = quote(f.name)
        if isinstance(f.dataType, T.StringType):
            exprs.append(f"CASE WHEN {c} IN ({listed}) THEN NULL ELSE {c} END AS {c}")
        else:
            exprs.append(c)
    return df.selectExpr(*exprs)


def fill_zero(df: DataFrame, text_fill: str = "0", number_fill: int = 0) -> DataFrame:
    """Replace every null with zero: ``'0'`` in text columns, ``0`` in numeric ones.

    Unlike ``DataFrame.fillna``, this reaches string columns too, so a missing
    roster attribute prints as ``0`` the way a missing count does.
    """
    exprs = []
    for f in df.schema.fields:
        c = quote(f.name)
        if isinstance(f.dataType, T.StringType):
            exprs.append(f"coalesce({c}, {_sql_string(text_fill)}) AS {c}")
        elif isinstance(f.dataType, T.NumericType):
            exprs.append(f"coalesce({c}, CAST({number_fill} AS {f.dataType.simpleString()})) AS {c}")
        else:
            exprs.append(c)
    return df.selectExpr(*exprs)
