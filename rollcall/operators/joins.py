"""Equi-joins of the activity model and the guard that decides broadcasts.

None of the join keys is unique: a name can belong to several accounts, a
record id can be exported twice and an e-mail can sit on two roster rows.
Every join therefore keeps ordinary join multiplicity unless stated.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.cleaning import active_users

# Largest side that may be broadcast, in rows and in bytes of its values.
# Above either bound the join is left to a shuffle join, where adaptive
# execution splits skewed partitions (or broadcasts a side it measures small).
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024


def measured_size(df: DataFrame) -> tuple[int, int]:
    """(rows, bytes of all values as text) of ``df``, from one distributed aggregation.

    Each task sums its own rows; only the two totals reach the driver.
    """
    lengths = [f"coalesce(octet_length(CAST(`{c}` AS STRING)), 0)" for c in df.columns] or ["0"]
    row = df.agg(F.expr("count(1) AS rows"), F.expr(f"CAST(sum({' + '.join(lengths)}) AS BIGINT) AS bytes")).first()
    return int(row["rows"]), int(row["bytes"] or 0)


def is_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    rows, size = measured_size(df)
    return rows <= max_rows and size <= max_bytes


def broadcast_if_bounded(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it is small.

    The proof is a measurement of its rows and bytes (``measured_size``),
    whose cost stays small however large ``df`` is, since only per-task
    totals travel.  Over either bound, ``df`` is returned as is and the join
    is left to a shuffle join.
    """
    return F.broadcast(df) if is_bounded(df, max_rows, max_bytes) else df


def user_directory(
    users: DataFrame, max_rows: int | None = DEFAULT_BROADCAST_ROWS, emails: DataFrame | None = None
) -> DataFrame:
    """Active accounts projected to the two columns joins need, broadcast if bounded.

    With ``emails`` (one column named ``email``), only those people's
    accounts are kept before the size check: a report needs only its roster's
    accounts, which stay small however large the whole directory grows, so
    collaborators can then be resolved without shuffling them by name.
    """
    active = active_users(users).select("full_name", "email")
    if emails is not None:
        active = active.join(emails, "email", "left_semi").select("full_name", "email")
    return broadcast_if_bounded(active, max_rows) if max_rows else active


def resolve_collaborator_email(collaborators: DataFrame, directory: DataFrame) -> DataFrame:
    """Attach to each collaborator row the e-mail of every active namesake.

    ``directory`` is ``user_directory(users)``.  Names match exactly and a
    null name matches a null name.  Rows without a match keep one row with a
    null e-mail.
    """
    d = directory.select(F.col("full_name").alias("_full_name"), F.col("email"))
    return (
        collaborators.join(d, collaborators["user"].eqNullSafe(d["_full_name"]), "left")
        .drop("_full_name")
    )


def record_dates(records: DataFrame) -> DataFrame:
    """Records projected to their key and dates, null ids removed (they never match)."""
    return records.where(F.col("record_id").isNotNull()).select(
        "module", "record_id", "created", "modified"
    )


def attach_record_dates(collaborators: DataFrame, records: DataFrame) -> DataFrame:
    """Give each collaboration the dates of every record with its (module, record_id).

    Ids are scoped to their module.  Collaborations without a parent record,
    including those with a null id, stay once with null dates.
    """
    return collaborators.join(record_dates(records), ["module", "record_id"], "left")


def collaborator_activity(collaborators: DataFrame, records: DataFrame, directory: DataFrame) -> DataFrame:
    """One row per credited collaboration: (module, record_id, user, email, created, modified)."""
    resolved = resolve_collaborator_email(
        collaborators.select("module", "record_id", "user"), directory
    )
    return attach_record_dates(resolved, records).select(
        "module", "record_id", "user", "email", "created", "modified"
    )


def roster_left_join(roster: DataFrame, counts: Sequence[DataFrame], key: str = "email") -> DataFrame:
    """Attach count tables to every roster row by ``key``, keeping idle staff.

    Count rows whose key no roster row holds drop out.  Each count table
    should be unique on ``key``; otherwise roster rows fan out.
    """
    out = roster
    for c in counts:
        out = out.join(c, key, "left")
    return out.select(*roster.columns, *[c for t in counts for c in t.columns if c != key])


def combine_module_reports(tables: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full-outer-join per-module tables on all identity columns.

    Rows repeated on the keys are numbered within each table and matched one to
    one, so a person listed twice stays two rows.  Null keys never match, so
    fill them before combining.
    """
    numbered = []
    for t in tables:
        values = [c for c in t.columns if c not in keys]
        order = Window.partitionBy(*keys).orderBy(*(values or keys))
        numbered.append(t.withColumn("_copy", F.row_number().over(order)))
    if not numbered:
        raise ValueError("no tables to combine")
    out = numbered[0]
    for t in numbered[1:]:
        out = out.join(t, [*keys, "_copy"], "full_outer")
    return out.drop("_copy")
