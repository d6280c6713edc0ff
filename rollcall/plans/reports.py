"""Agency reports and the monthly run.

``ReportRun`` ties one run's inputs and period together and builds every
shared piece once: the module list, the active-user directory, the activity
contributions and the per-person pivot.  Reports, diagnostics and drill-downs
are all derived from these, so a job that writes both reports counts activity
once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import counts as C
from rollcall.operators.joins import DEFAULT_BROADCAST_BYTES, DEFAULT_BROADCAST_ROWS, broadcast_if_bounded, is_bounded, user_directory
from rollcall.operators.report import FLAG, compile_report, layout, roster_counts
from rollcall.plans.rosters import name_roster, unit_roster
from rollcall.sinks.report_store import read_report, write_report
from rollcall.sources.catalog import ModuleSpec, load_modules
from rollcall.sources.tables import InputLocation, Inputs
from rollcall.functions import dates as D
from rollcall.specs import METRICS, NAME_AGENCY, UNIT_AGENCY, WINDOW_METRICS, AgencySpec, Period

# Rosters are hand-kept staff lists; above this many distinct e-mails the
# roster filter on activity is applied as a shuffle join instead of a broadcast.
ROSTER_BROADCAST_ROWS = 1_000_000


class ReportRun:
    """Inputs and period of one run, with the shared intermediate tables."""

    def __init__(
        self,
        spark: SparkSession,
        where: str | InputLocation,
        period: Period,
        broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
        check: bool = False,
    ):
        self.spark = spark
        self.inputs = Inputs(spark, where)
        if check:
            self.inputs.check()
        self.period = period
        self.broadcast_rows = broadcast_rows

    @cached_property
    def modules(self) -> tuple[ModuleSpec, ...]:
        return load_modules(self.inputs.catalog)

    @cached_property
    def directory(self) -> DataFrame:
        return user_directory(self.inputs.users, self.broadcast_rows)

    @cached_property
    def unit_roster(self) -> DataFrame:
        return unit_roster(self.inputs.unit_sheet)

    @cached_property
    def name_roster(self) -> DataFrame:
        return name_roster(self.inputs.name_sheet)

    def roster(self, spec: AgencySpec) -> DataFrame:
        if spec.name == UNIT_AGENCY.name:
            return self.unit_roster
        if spec.name == NAME_AGENCY.name:
            return self.name_roster
        raise ValueError(f"no roster for agency {spec.name!r}")

    def contributions(self, emails: DataFrame | None = None) -> DataFrame:
        """Contribution rows of everyone, or only of ``emails`` (see ``counts.activity_contributions``)."""
        directory = self.directory if emails is None else user_directory(self.inputs.users, self.broadcast_rows, emails)
        return C.activity_contributions(
            self.inputs.records,
            self.inputs.collaborators,
            directory,
            self.period.lo,
            self.period.hi,
            emails,
        )

    @property
    def pivot_broadcast_rows(self) -> int:
        """How many pivot rows (an e-mail and a number per module and metric) may be broadcast."""
        return DEFAULT_BROADCAST_BYTES // (8 * len(METRICS) * max(1, len(self.modules)) + 64)

    def roster_emails(self, rosters: Sequence[DataFrame]) -> tuple[DataFrame, bool]:
        """E-mails of ``rosters`` (one column) and whether their row count was proven bounded.

        Duplicates are kept: the e-mails only ever feed semi joins, where
        repeats change nothing, so no shuffle is spent removing them.
        """
        emails = rosters[0].select("email")
        for r in rosters[1:]:
            emails = emails.unionByName(r.select("email"))
        # An empty e-mail names nobody, so no activity belongs to it.
        emails = emails.where("email != ''")
        if is_bounded(emails, min(ROSTER_BROADCAST_ROWS, self.pivot_broadcast_rows)):
            return F.broadcast(emails), True
        return emails.distinct(), False

    def roster_pivot(self, rosters: Sequence[DataFrame]) -> DataFrame:
        """Per-person pivot restricted to the e-mails of ``rosters``.

        When the rosters are so small that a pivot with a row for each of their
        e-mails fits the bound, it is marked for broadcast into the roster join.
        """
        emails, bounded = self.roster_emails(rosters)
        pivot = C.module_metric_pivot(self.contributions(emails), self.modules)
        return F.broadcast(pivot) if bounded else pivot

    @cached_property
    def pivot(self) -> DataFrame:
        """Per-person pivot over everyone with activity."""
        return C.module_metric_pivot(self.contributions(), self.modules)

    def report(self, spec: AgencySpec, pivot: DataFrame | None = None, sort: bool = True) -> DataFrame:
        roster = self.roster(spec)
        if pivot is None:
            pivot = self.roster_pivot([roster])
        return compile_report(roster, pivot, self.modules, self.period, spec, sort=sort)

    def report_rows(self, spec: AgencySpec, pivot: DataFrame | None = None) -> DataFrame:
        """Report rows with working column names (identity, totals, flag, module columns)."""
        roster = self.roster(spec)
        if pivot is None:
            pivot = self.roster_pivot([roster])
        return roster_counts(roster, pivot, self.modules)

    def headers(self, spec: AgencySpec) -> list[str]:
        return [h for _, h in layout(spec, self.modules, self.period)]


def unit_staff_report(spark: SparkSession, where: str | InputLocation, period: Period) -> DataFrame:
    return ReportRun(spark, where, period).report(UNIT_AGENCY)


def name_staff_report(spark: SparkSession, where: str | InputLocation, period: Period) -> DataFrame:
    return ReportRun(spark, where, period).report(NAME_AGENCY)


def monthly_staff_reports(
    spark: SparkSession,
    where: str | InputLocation,
    output_roots: dict[str, str],
    period: Period,
) -> DataFrame:
    """The whole monthly run: both reports from one count of activity.

    Inputs are checked for required columns before anything is read.  The
    counts for both rosters are computed once and checkpointed into the
    shared checkpoint folder, which cuts lineage and lets a lost executor's
    work be read back instead of recomputed.  Each report is written as
    partition ``period=YYYY-MM`` of its agency's root.  Returns one summary
    row per agency, counted from what was written.
    """
    run = ReportRun(spark, where, period, check=True)
    specs = (UNIT_AGENCY, NAME_AGENCY)
    missing = [s.name for s in specs if s.name not in output_roots]
    if missing:
        raise ValueError(f"no output root for agencies {missing}")
    shared = run.roster_pivot([run.roster(s) for s in specs]).checkpoint(eager=True)
    for spec in specs:
        write_report(run.report(spec, pivot=shared), output_roots[spec.name], period.output_label)
    return written_summary(spark, output_roots, period)


def written_summary(spark: SparkSession, output_roots: dict[str, str], period: Period) -> DataFrame:
    """(agency, period, report_rows, zero_entry_rows) read back from written partitions."""
    parts = []
    for name, root in output_roots.items():
        df = read_report(spark, root, period.output_label)
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("report_rows"),
                F.count_if(F.col("`0 Entries`")).alias("zero_entry_rows"),
            ).select(
                F.lit(name).alias("agency"),
                F.lit(period.output_label).alias("period"),
                "report_rows",
                "zero_entry_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def totals_side_by_side(run: ReportRun, periods: Sequence[Period], emails: DataFrame, by: Sequence[str] = ("email",)) -> DataFrame:
    """A row per e-mail (or per ``module`` and ``email``) with the totals of many report months next to each other.

    Window totals end in the month's place in ``periods`` (``created_0``); the
    whole-export totals are the same in every month.  All are conditional sums
    of one count, so the exports are read, shuffled and joined once however many
    months there are.  ``emails`` (one column) limits the people counted.
    """
    records, collaborators = run.inputs.records, run.inputs.collaborators.where("record_id IS NOT NULL")
    window = {
        f"{metric}_{i}": D.in_window_sql(metric, p.lo, p.hi)
        for i, p in enumerate(periods)
        for metric in ("created", "modified")
    }
    copies = (
        records.where("record_id IS NOT NULL")
        .groupBy(*C.KEY)
        .agg(F.expr("count(1) AS ytd"), *[F.expr(f"count_if({test}) AS {name}") for name, test in window.items()])
    )
    directory = user_directory(run.inputs.users, run.broadcast_rows, emails)
    credits = C.collaborator_credits(collaborators, directory, emails)
    # An orphan collaboration counts once in the whole-export total and in no window.
    collab = credits.join(copies, C.KEY, "left").selectExpr(
        *by,
        "0L AS created_ytd",
        "m * coalesce(ytd, 1L) AS collab_created_ytd",
        *[f"0L AS {name}" for name in window],
        *[f"m * coalesce({name}, 0L) AS collab_{name}" for name in window],
    )
    own = (
        records.where("record_id IS NOT NULL")
        .join(emails.withColumnRenamed("email", "reported_by_email"), "reported_by_email", "left_semi")
        .withColumnRenamed("reported_by_email", "email")
        .selectExpr(
            *by,
            "1L AS created_ytd",
            "0L AS collab_created_ytd",
            *[f"CAST({test} AS BIGINT) AS {name}" for name, test in window.items()],
            *[f"0L AS collab_{name}" for name in window],
        )
    )
    sums = own.unionByName(collab)
    return sums.groupBy(*by).agg(*[F.sum(c).alias(c) for c in sums.columns if c not in by])


def totals_by_month(run: ReportRun, periods: Sequence[Period], emails: DataFrame, by: Sequence[str] = ("email",)) -> DataFrame:
    """(email, month, six metrics): ``totals_side_by_side`` with a row per month."""
    months = [
        f"DATE'{p.month.isoformat()}', " + ", ".join(f"{metric}_{i}" for metric in WINDOW_METRICS)
        for i, p in enumerate(periods)
    ]
    by_month = f"stack({len(periods)}, {', '.join(months)}) AS (month, {', '.join(WINDOW_METRICS)})"
    return totals_side_by_side(run, periods, emails, by).selectExpr(*by, "created_ytd", "collab_created_ytd", by_month)


def report_backfill(
    spark: SparkSession,
    where: str | InputLocation,
    periods: Sequence[Period],
    output_root: str | None = None,
) -> DataFrame:
    """Unit-agency report rows for many months from one count of activity.

    The result is a long table: period, unit, name, email, the six totals and
    the flag, one row per (month, roster row).  With ``output_root``, each month's
    full report is also written there as the month's partition, like the monthly
    run does; all are laid out from one checkpointed count.
    """
    if not periods:
        raise ValueError("no periods to backfill")
    periods = sorted({p.month: p for p in periods}.values(), key=lambda p: p.month)
    run = ReportRun(spark, where, periods[-1])
    roster = run.unit_roster
    emails, _ = run.roster_emails([roster])
    if output_root:
        counts = C.module_metric_pivot(totals_by_month(run, periods, emails, ("module", "email")), run.modules, ("email", "month")).checkpoint()
        for p in periods:
            pivot = counts.where(F.col("month") == p.month).drop("month")
            write_report(compile_report(roster, pivot, run.modules, p, UNIT_AGENCY), output_root, p.output_label)
        totals = C.row_totals(counts, run.modules, ("email", "month"))
    else:
        totals = totals_by_month(run, periods, emails)
    roster_months = roster.select(
        F.coalesce(F.col("unit"), F.lit("0")).alias("unit"),
        "name",
        "email",
        F.explode(F.array(*[F.lit(p.month) for p in periods])).alias("month"),
    )
    return (
        roster_months.join(totals, ["email", "month"], "left")
        .select(
            F.date_format("month", "yyyy-MM").alias("period"),
            "unit",
            "name",
            "email",
            *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in METRICS],
        )
        .withColumn(FLAG, C.zero_flag())
    )


def period_over_period(
    spark: SparkSession, where: str | InputLocation, previous: Period, current: Period
) -> DataFrame:
    """Each unit roster row's window totals in two reports and whether it newly dropped to zero.

    Both months are counted together; a roster row's values depend only on
    its e-mail, so each row is matched to itself in both reports.
    """
    run = ReportRun(spark, where, current)
    roster = run.unit_roster
    emails, _ = run.roster_emails([roster])
    joined = roster.join(totals_side_by_side(run, [previous, current], emails), "email", "left")
    was_zero, is_zero = (C.zero_flag({m: F.col(f"{m}_{i}") for m in WINDOW_METRICS}) for i in (0, 1))
    return joined.select(
        "name",
        "email",
        *[
            F.coalesce(f"{metric}_{i}", F.lit(0)).cast("bigint").alias(f"{metric}_{side}")
            for metric in ("created", "collab_created")
            for i, side in enumerate(("prev", "curr"))
        ],
        (~was_zero & is_zero).alias("newly_zero"),
    )


def roster_created_counts(roster: DataFrame, records: DataFrame, period: Period) -> DataFrame:
    """Per unit roster row: unit (null written '0'), name, email and records created in the window.

    The smallest useful report: who created how many records, and who none.
    Counts are grouped per e-mail before the roster join, so the join sees
    one row per person.
    """
    created = (
        records.where(
            F.col("reported_by_email").isNotNull()
            & F.col("record_id").isNotNull()
            & D.in_window("created", period.lo, period.hi)
        )
        .groupBy(F.col("reported_by_email").alias("email"))
        .agg(F.count(F.lit(1)).alias("created"))
    )
    emails = broadcast_if_bounded(roster.select("email").where(F.col("email").isNotNull()), ROSTER_BROADCAST_ROWS)
    created = created.join(emails, "email", "left_semi")
    return roster.join(created, "email", "left").select(
        F.coalesce(F.col("unit"), F.lit("0")).alias("unit"),
        "name",
        "email",
        F.coalesce(F.col("created"), F.lit(0)).cast("bigint").alias("created"),
    )
