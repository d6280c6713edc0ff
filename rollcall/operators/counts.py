"""Activity counts: who created, modified or collaborated on how many records.

Semantics (all counts are plain, not distinct):

* An own row is a ``module_records`` row, credited to ``reported_by_email``
  exactly as stored.  A collaboration is a ``module_collaborators`` row
  credited to every active account with the collaborator's exact name, dated
  by every record with its (module, record_id); without a record it is an
  orphan with no dates.
* Only rows with a non-null record id are counted; a null e-mail forms no
  group.  "Window" counts need the calendar date in ``[lo, hi]``; the
  "ytd" counts have no date filter at all and cover the whole export.

Plan shape.  Joining every collaboration to every copy of its record and then
grouping would shuffle the fanned-out rows twice.  Instead the records are
reduced to one row per key, ``(n, a, b)`` = (copies, copies created in the
window, copies modified in the window), and collaborations to one row per key
and person, ``m``.  A person's contribution from one key is then
``m * a``, ``m * b`` and ``m * max(n, 1)`` (an orphan counts once in ytd),
which equals the fan-out count exactly.  Every grouping combines map-side
before its shuffle, so copies of one record, repeated collaborator rows and
e-mails that hold a large share of all rows are reduced per task first; the
join of the two reductions on the record key is a shuffle join (or a
broadcast when adaptive execution measures one side small), whose skewed
partitions adaptive execution splits.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import in_window_sql, within
from rollcall.operators.joins import collaborator_activity, resolve_collaborator_email
from rollcall.sources.catalog import ModuleSpec
from rollcall.specs import METRICS, WINDOW_METRICS, metric_column

KEY = ["module", "record_id"]


def count_of(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def own_activity(records: DataFrame) -> DataFrame:
    """Each record once for its reporter: (module, role, record_id, email, created, modified)."""
    return records.select(
        "module",
        F.lit("reporter").alias("role"),
        "record_id",
        F.col("reported_by_email").alias("email"),
        "created",
        "modified",
    )


def activity_long_table(records: DataFrame, collaborators: DataFrame, directory: DataFrame) -> DataFrame:
    """All activity as one long table, tagged with role; nothing deduplicated."""
    collab = collaborator_activity(collaborators, records, directory).select(
        "module",
        F.lit("collaborator").alias("role"),
        "record_id",
        "email",
        "created",
        "modified",
    )
    return own_activity(records).unionByName(collab)


def count_in_window(
    activity: DataFrame, date_column: str, lo: _dt.date, hi: _dt.date, name: str = "n"
) -> DataFrame:
    """Per (module, email), rows whose ``date_column`` lies in the window.

    Filtering comes first, so a person with nothing in the window has no row;
    ``n`` counts the qualifying rows with a non-null record id.
    """
    return (
        activity.where(F.col("email").isNotNull() & within(date_column, lo, hi))
        .groupBy("module", "email")
        .agg(F.count("record_id").alias(name))
    )


def count_all(activity: DataFrame, name: str = "n") -> DataFrame:
    """Per (module, email), all rows with a non-null record id (no date filter)."""
    return (
        activity.where(F.col("email").isNotNull())
        .groupBy("module", "email")
        .agg(F.count("record_id").alias(name))
    )


def record_stats(records: DataFrame, lo: _dt.date, hi: _dt.date) -> DataFrame:
    """One row per (module, record_id): copies ``n``, in-window created ``a`` and modified ``b``."""
    return (
        records.where(F.col("record_id").isNotNull())
        .groupBy(*KEY)
        .agg(
            F.expr("count(1) AS n"),
            F.expr(f"CAST(sum(CASE WHEN {in_window_sql('created', lo, hi)} THEN 1 ELSE 0 END) AS BIGINT) AS a"),
            F.expr(f"CAST(sum(CASE WHEN {in_window_sql('modified', lo, hi)} THEN 1 ELSE 0 END) AS BIGINT) AS b"),
        )
    )


def collaborator_credits(
    collaborators: DataFrame, directory: DataFrame, emails: DataFrame | None = None
) -> DataFrame:
    """Credited collaborations per (module, record_id, email): ``m``.

    Unresolved names (null e-mail) are dropped here; they are credited to
    nobody.  With ``emails``, only those people are kept, before any shuffle.
    The grouping combines map-side first, so repeated rows of one record and
    person collapse before they are shuffled; a record with very many
    collaborators is then one row per person.
    """
    resolved = resolve_collaborator_email(collaborators.select("module", "record_id", "user"), directory)
    resolved = resolved.where(F.col("email").isNotNull())
    if emails is not None:
        resolved = resolved.join(emails, "email", "left_semi")
    return (
        resolved
        .groupBy("module", "record_id", "email")
        .agg(F.count(F.lit(1)).alias("m"))
    )


def collaboration_contributions(
    collaborators: DataFrame,
    records: DataFrame,
    directory: DataFrame,
    lo: _dt.date,
    hi: _dt.date,
    emails: DataFrame | None = None,
) -> DataFrame:
    """Per (module, record_id, email): the three collaboration counts it adds.

    Columns: module, record_id, email, collab_created, collab_modified,
    collab_created_ytd.  A null record id contributes zeros but keeps the
    person's row, so the person still appears in the counts.
    """
    return dated_credits(collaborator_credits(collaborators, directory, emails), record_stats(records, lo, hi))


def dated_credits(credits: DataFrame, stats: DataFrame) -> DataFrame:
    """``collaborator_credits`` times the copies of their records (``record_stats``)."""
    joined = credits.join(stats, KEY, "left")
    return joined.selectExpr(
        "module",
        "record_id",
        "email",
        "CAST(CASE WHEN record_id IS NOT NULL THEN m * coalesce(a, 0) ELSE 0 END AS BIGINT) AS collab_created",
        "CAST(CASE WHEN record_id IS NOT NULL THEN m * coalesce(b, 0) ELSE 0 END AS BIGINT) AS collab_modified",
        "CAST(CASE WHEN record_id IS NOT NULL THEN m * coalesce(n, 1) ELSE 0 END AS BIGINT) AS collab_created_ytd",
    )


def credited_in_window(
    collaborators: DataFrame, records: DataFrame, directory: DataFrame, date_column: str, lo: _dt.date, hi: _dt.date
) -> DataFrame:
    """Per (module, email), collaborations on records whose ``date_column`` lies in the window.

    Only records of the window are read and joined, so the cost is that of the
    window, however many years the exports hold.
    """
    copies = records.where(F.col("record_id").isNotNull() & within(date_column, lo, hi)).groupBy(*KEY).agg(F.count("*").alias("copies"))
    credits = collaborator_credits(collaborators.where("record_id IS NOT NULL"), directory)
    return credits.join(copies, KEY).groupBy("module", "email").agg(F.sum(F.col("m") * F.col("copies")).alias("n"))


def own_contributions(
    records: DataFrame, lo: _dt.date, hi: _dt.date, emails: DataFrame | None = None
) -> DataFrame:
    """Each own record as 0/1 indicators of the three own metrics."""
    rows = records.where(F.col("reported_by_email").isNotNull())
    if emails is not None:
        rows = rows.join(emails.withColumnRenamed("email", "reported_by_email"), "reported_by_email", "left_semi")
    return rows.selectExpr(
        "module",
        "reported_by_email AS email",
        f"CAST(record_id IS NOT NULL AND {in_window_sql('created', lo, hi)} AS BIGINT) AS created",
        f"CAST(record_id IS NOT NULL AND {in_window_sql('modified', lo, hi)} AS BIGINT) AS modified",
        "CAST(record_id IS NOT NULL AS BIGINT) AS created_ytd",
    )


def activity_contributions(
    records: DataFrame,
    collaborators: DataFrame,
    directory: DataFrame,
    lo: _dt.date,
    hi: _dt.date,
    emails: DataFrame | None = None,
) -> DataFrame:
    """Rows of (module, email, six metrics) whose sums per group are the counts.

    ``emails`` (one column named ``email``) restricts the people counted; it
    is applied to own records at the scan and to collaborations before the
    record join, so the shuffles carry only those people's rows.
    """
    zero = "CAST(0 AS BIGINT)"
    own = own_contributions(records, lo, hi, emails).selectExpr(
        "module",
        "email",
        "created",
        "modified",
        "created_ytd",
        f"{zero} AS collab_created",
        f"{zero} AS collab_modified",
        f"{zero} AS collab_created_ytd",
    )
    collab = collaboration_contributions(collaborators, records, directory, lo, hi, emails).selectExpr(
        "module",
        "email",
        f"{zero} AS created",
        f"{zero} AS modified",
        f"{zero} AS created_ytd",
        "collab_created",
        "collab_modified",
        "collab_created_ytd",
    )
    return own.unionByName(collab)


def activity_counts(contributions: DataFrame) -> DataFrame:
    """Six counts per (module, email), 0 where nothing qualifies."""
    return contributions.groupBy("module", "email").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in METRICS]
    )


def module_metric_pivot(contributions: DataFrame, modules: Sequence[ModuleSpec], by: Sequence[str] = ("email",)) -> DataFrame:
    """One row per e-mail (or other key) with ``metric_module`` columns, module-major.

    Built as a single aggregation of conditional sums straight from the
    contribution rows (no intermediate per-module table and no ``pivot``,
    which would plan two aggregations and leave absent cells null).  The 36
    aggregates are written as one list of SQL expressions.
    """
    aggs = [
        F.expr(
            f"CAST(sum(CASE WHEN module = {spec.module} THEN {metric} ELSE 0 END) AS BIGINT)"
            f" AS {metric_column(metric, spec.module)}"
        )
        for spec in modules
        for metric in METRICS
    ]
    return contributions.groupBy(*by).agg(*aggs)


def total_sql(modules: Sequence[ModuleSpec]) -> dict[str, str]:
    """SQL of each metric summed over the modules; own and collaborated never mix."""
    out = {}
    for metric in METRICS:
        parts = [f"coalesce({metric_column(metric, m.module)}, 0)" for m in modules] or ["0"]
        out[metric] = f"CAST({' + '.join(parts)} AS BIGINT)"
    return out


def row_totals(pivot: DataFrame, modules: Sequence[ModuleSpec], by: Sequence[str] = ("email",)) -> DataFrame:
    """Per e-mail (or other key), the six totals over all modules."""
    totals = total_sql(modules)
    return pivot.selectExpr(*by, *[f"{totals[m]} AS {m}" for m in METRICS])


def zero_flag_sql(totals: dict[str, str] | None = None) -> str:
    """SQL that is true when every in-window total is 0."""
    cols = totals or {m: m for m in METRICS}
    return "(" + " AND ".join(f"coalesce({cols[m]}, 0) = 0" for m in WINDOW_METRICS) + ")"


def zero_flag(totals: dict[str, Column] | None = None) -> Column:
    """True when every in-window total is 0; the whole-export totals are ignored."""
    cols = totals or {m: F.col(m) for m in METRICS}
    cond = F.lit(True)
    for m in WINDOW_METRICS:
        cond = cond & (F.coalesce(cols[m], F.lit(0)) == 0)
    return cond
