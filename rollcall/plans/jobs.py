"""Named jobs over a folder of exports: each takes ``(spark, root)``.

``root`` holds one table per input (``module_catalog``, ``user_export``,
``unit_staff_sheet``, ``name_staff_sheet``, ``module_records``,
``module_collaborators``).  Jobs that depend on a run date use
``DEFAULT_PERIOD`` unless given another; jobs that write files write under a
fresh folder of the session's checkpoint folder unless given a destination.

Every job returns a lazy DataFrame; nothing is collected on the driver except
the module catalog, which is configuration.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions import dates as D
from rollcall.functions.text import full_name as full_name_of, strip_whitespace as strip_ws
from rollcall.operators import audits as A
from rollcall.operators import cleaning as CL
from rollcall.operators import counts as C
from rollcall.operators import joins as J
from rollcall.operators import people as P
from rollcall.operators.daily import daily_activity_counts as daily_counts
from rollcall.operators.profile import column_width_profile as width_profile
from rollcall.operators.report import FLAG, module_columns
from rollcall.operators.streaks import idle_streaks
from rollcall.operators.versions import current_versions
from rollcall.plans import reports as R
from rollcall.plans import rosters as RO
from rollcall.plans.reconcile import reconciled_staff_activity as reconcile
from rollcall.session import ensure_checkpoint_dir, work_dir
from rollcall.sinks.daily_store import read_daily_counts, write_daily_counts
from rollcall.sinks.report_store import read_report, read_reports, write_report
from rollcall.sources.catalog import module_catalog_scan as catalog_scan
from rollcall.sources.tables import REQUIRED, Inputs, raw_table
from rollcall.sources.workbook_exports import store_workbook_inputs
from rollcall.specs import METRICS, NAME_AGENCY, UNIT_AGENCY, Period

# Run date of the packaged job definitions: the November 2026 run, which
# reports October 2026 (window 2026-10-01 to 2026-11-10).
DEFAULT_PERIOD = Period.of("2026-11-15")


def _period(as_of: str | _dt.date | Period | None) -> Period:
    if as_of is None:
        return DEFAULT_PERIOD
    if isinstance(as_of, Period):
        return as_of
    return Period.of(as_of)


def _run(spark: SparkSession, root: str, as_of=None) -> R.ReportRun:
    return R.ReportRun(spark, root, _period(as_of))


# ---------------------------------------------------------------- sources


def module_catalog_scan(spark: SparkSession, root: str) -> DataFrame:
    """Records and collaborators of every catalog module as one tagged long table."""
    i = Inputs(spark, root)
    return catalog_scan(i.catalog, i.records, i.collaborators)


def scan_null_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The unit staff sheet with spreadsheet null tokens read as nulls."""
    return CL.scan_null_tokens(Inputs(spark, root).unit_sheet)


def input_validation(spark: SparkSession, root: str) -> DataFrame:
    """Presence and null count of every required input column; fails if any is missing."""
    tables = {name: raw_table(spark, root, name) for name in REQUIRED}
    report = A.input_validation(tables, REQUIRED)
    A.raise_if_missing(tables, REQUIRED)
    return report


# ---------------------------------------------------------------- cleaning


def rename_columns(spark: SparkSession, root: str) -> DataFrame:
    """The name staff sheet with ``email_address`` renamed to ``email``."""
    return CL.rename_columns(Inputs(spark, root).name_sheet, {"email_address": "email", "phone": "phone_number"})


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """The unit staff sheet reduced to the four columns the report uses."""
    return CL.project_columns(Inputs(spark, root).unit_sheet, ["unit_no", "job_class", "name", "e_mail"])


def drop_missing(spark: SparkSession, root: str) -> DataFrame:
    """Unit staff sheet rows that have both a name and an e-mail."""
    return CL.drop_missing(Inputs(spark, root).unit_sheet, ["name", "e_mail"])


def active_users(spark: SparkSession, root: str) -> DataFrame:
    """Active accounts of the user directory, all columns."""
    return CL.active_users(Inputs(spark, root).users)


def exclude_placeholders(spark: SparkSession, root: str) -> DataFrame:
    """Unit staff sheet without open-position placeholder rows (name stripped)."""
    return CL.exclude_placeholders(Inputs(spark, root).unit_sheet, "name")


def strip_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Unit staff names and e-mails before and after stripping white space."""
    s = Inputs(spark, root).unit_sheet
    return s.select(
        F.col("name").alias("raw_name"),
        strip_ws("name").alias("name"),
        F.col("e_mail").alias("raw_email"),
        strip_ws("e_mail").alias("email"),
    )


def full_name(spark: SparkSession, root: str) -> DataFrame:
    """Full names built from the name staff sheet's first and last names."""
    s = Inputs(spark, root).name_sheet
    return s.select("first_name", "last_name", full_name_of("first_name", "last_name").alias("full_name"))


def unit_roster(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned roster of the unit-based agency."""
    return RO.unit_roster(Inputs(spark, root).unit_sheet)


def name_roster(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned roster of the name-based agency."""
    return RO.name_roster(Inputs(spark, root).name_sheet)


def roster_cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows each roster cleaning rule removed, per agency."""
    i = Inputs(spark, root)
    return RO.roster_cleaning_audit(i.unit_sheet, i.name_sheet)


# ---------------------------------------------------------------- dates


def _run_dates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null activity dates, used as sample run dates."""
    return Inputs(spark, root).records.select(F.col("activity_date").alias("as_of")).where(
        F.col("as_of").isNotNull()
    ).distinct()


def parse_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Record timestamps reduced to calendar dates."""
    r = Inputs(spark, root).records
    return r.select(
        "module",
        "record_id",
        D.to_calendar_date("created").alias("created_date"),
        D.to_calendar_date("modified").alias("modified_date"),
    )


def report_month(spark: SparkSession, root: str) -> DataFrame:
    """Report month of every activity date taken as a run date."""
    return _run_dates(spark, root).select("as_of", D.report_month("as_of").alias("report_month"))


def report_window(spark: SparkSession, root: str) -> DataFrame:
    """Reporting window of every activity date taken as a run date."""
    return _run_dates(spark, root).select(
        "as_of", D.window_lo("as_of").alias("lo"), D.window_hi("as_of").alias("hi")
    )


def period_labels(spark: SparkSession, root: str) -> DataFrame:
    """Header and output labels of the report month of every activity date."""
    m = D.report_month("as_of")
    return _run_dates(spark, root).select(
        "as_of", D.header_label(m).alias("header_label"), D.output_label(m).alias("output_label")
    )


def date_window_filter(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Records created inside the reporting window, all columns."""
    p = _period(as_of)
    return Inputs(spark, root).records.where(D.within("created", p.lo, p.hi))


# ---------------------------------------------------------------- joins


def resolve_collaborator_email(spark: SparkSession, root: str) -> DataFrame:
    """Each collaborator row with the e-mail of every active namesake."""
    run = _run(spark, root)
    return J.resolve_collaborator_email(
        run.inputs.collaborators.select("module", "record_id", "user"), run.directory
    )


def attach_record_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each collaborator row with the dates of its parent record(s)."""
    i = Inputs(spark, root)
    return J.attach_record_dates(i.collaborators.select("module", "record_id", "user"), i.records)


def collaborator_activity(spark: SparkSession, root: str) -> DataFrame:
    """Credited collaborations with resolved e-mail and parent record dates."""
    run = _run(spark, root)
    return J.collaborator_activity(run.inputs.collaborators, run.inputs.records, run.directory)


def activity_long_table(spark: SparkSession, root: str) -> DataFrame:
    """All own records and credited collaborations as one long table."""
    run = _run(spark, root)
    return C.activity_long_table(run.inputs.records, run.inputs.collaborators, run.directory)


# ---------------------------------------------------------------- counts


def created_in_period(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per reporter and module, records created in the window."""
    p = _period(as_of)
    return C.count_in_window(C.own_activity(Inputs(spark, root).records), "created", p.lo, p.hi)


def modified_in_period(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per reporter and module, own records modified in the window."""
    p = _period(as_of)
    return C.count_in_window(C.own_activity(Inputs(spark, root).records), "modified", p.lo, p.hi)


def created_ytd(spark: SparkSession, root: str) -> DataFrame:
    """Per reporter and module, all own records in the export."""
    return C.count_all(C.own_activity(Inputs(spark, root).records))


def _credited_in_window(run: R.ReportRun, date_column: str) -> DataFrame:
    i, p = run.inputs, run.period
    return C.credited_in_window(i.collaborators, i.records, run.directory, date_column, p.lo, p.hi)


def collab_created_in_period(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per person and module, collaborations on records created in the window."""
    return _credited_in_window(_run(spark, root, as_of), "created")


def collab_modified_in_period(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per person and module, collaborations on records modified in the window."""
    return _credited_in_window(_run(spark, root, as_of), "modified")


def collab_ytd(spark: SparkSession, root: str) -> DataFrame:
    """Per person and module, all credited collaborations, orphans included."""
    run = _run(spark, root)
    c = C.collaboration_contributions(run.inputs.collaborators, run.inputs.records, run.directory, run.period.lo, run.period.hi)
    return c.groupBy("module", "email").agg(F.sum("collab_created_ytd").cast("bigint").alias("n"))


def activity_counts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Six activity counts per module and e-mail."""
    return C.activity_counts(_run(spark, root, as_of).contributions())


def module_metric_pivot(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """One wide row of module-by-metric counts per e-mail."""
    return _run(spark, root, as_of).pivot


def row_totals(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per e-mail, each metric summed over the modules."""
    run = _run(spark, root, as_of)
    return C.row_totals(run.pivot, run.modules)


def roster_left_join(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Unit roster rows with their module counts; null where a person has none."""
    run = _run(spark, root, as_of)
    roster = run.unit_roster
    return J.roster_left_join(roster, [run.roster_pivot([roster])])


def fill_zero(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """``roster_left_join`` with every null replaced by zero."""
    return CL.fill_zero(roster_left_join(spark, root, as_of))


def zero_activity_flag(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Unit roster rows flagged when they had no activity in the window."""
    rows = _run(spark, root, as_of).report_rows(UNIT_AGENCY)
    return rows.select("name", "email", F.col(FLAG).alias("zero_entries"))


def module_staff_entries(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per module and unit roster row, that module's six zero-filled counts."""
    run = _run(spark, root, as_of)
    emails, _ = run.roster_emails([run.unit_roster])
    counts = C.activity_counts(run.contributions(emails))
    return A.module_staff_entries(run.unit_roster, counts, run.modules)


def combine_module_reports(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per-module roster tables full-outer-joined on the roster columns.

    The counts are checkpointed, so all modules' tables read them instead of
    the exports.
    """
    ensure_checkpoint_dir(spark)
    entries = module_staff_entries(spark, root, as_of).checkpoint()
    run = _run(spark, root, as_of)
    keys = ["unit", "job_class", "name", "email"]
    tables = []
    for spec in run.modules:
        t = entries.where(F.col("module") == spec.module).select(
            *keys, *[F.col(m).alias(f"{m}_{spec.module}") for m in METRICS]
        )
        tables.append(t)
    return J.combine_module_reports(tables, keys).select(*keys, *module_columns(run.modules))


# ---------------------------------------------------------------- reports


def unit_staff_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The unit-based agency's report, display headers, sorted by unit and name."""
    return _run(spark, root, as_of).report(UNIT_AGENCY)


def name_staff_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The name-based agency's report, display headers, sorted by name."""
    return _run(spark, root, as_of).report(NAME_AGENCY)


def report_sort(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Report order of the unit report: 1-based position with the identity columns."""
    run = _run(spark, root, as_of)
    rows = run.report_rows(UNIT_AGENCY).select("unit", "job_class", "name", "email")
    return A.with_position(rows, UNIT_AGENCY)


def reports_from_workbooks(spark: SparkSession, workbooks: str, as_of=None) -> DataFrame:
    """Both agencies' report rows from a folder of original workbooks (see ``sources.workbook_exports``).

    The sheets are decoded once and stored in the session's checkpoint folder.
    Columns: ``agency``, the roster's columns, the flag, the totals and the counts
    per module, under their working names.
    """
    root = work_dir(spark, "workbook_inputs")
    store_workbook_inputs(spark, workbooks, root)
    return both_reports(spark, root, as_of)


def both_reports(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The rows of both agencies' reports in one table, counted once."""
    run = _run(spark, root, as_of)
    pivot = run.roster_pivot([run.unit_roster, run.name_roster])
    counts = (FLAG, *METRICS, *module_columns(run.modules))
    none = F.lit(None).cast("string")
    unit = run.report_rows(UNIT_AGENCY, pivot).select(F.lit("unit").alias("agency"), "unit", "job_class", "name", "email", *counts)
    named = run.report_rows(NAME_AGENCY, pivot)
    return unit.unionAll(named.select(F.lit("name"), none, none, "full_name", "email", *counts))


def metric_labels(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Display header of every module metric column for the report month."""
    p = _period(as_of)
    return A.metric_labels(Inputs(spark, root).catalog, p)


def report_layout(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Column order and display headers of both reports."""
    p = _period(as_of)
    return A.report_layout(Inputs(spark, root).catalog, p, (UNIT_AGENCY, NAME_AGENCY))


def select_by_pattern(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Own 'Created <month>' module columns picked by pattern from the report's headers."""
    p = _period(as_of)
    labels = A.metric_labels(Inputs(spark, root).catalog, p).select(
        F.col("header").alias("column_name"), "position"
    )
    include = f"Created {p.header_label}"
    return labels.where(
        F.col("column_name").contains(include) & ~F.col("column_name").contains("Collaborated ")
    )


def column_width_profile(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Display width of every unit report column."""
    return width_profile(unit_staff_report(spark, root, as_of))


def zero_entry_staff(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """People either report flags for no activity in the window."""
    run = _run(spark, root, as_of)
    shared = run.roster_pivot([run.unit_roster, run.name_roster])
    out = None
    for spec in (UNIT_AGENCY, NAME_AGENCY):
        rows = run.report_rows(spec, pivot=shared).where(F.col(FLAG)).select(
            F.lit(spec.name).alias("agency"),
            F.col(spec.name_column).alias("name"),
            F.col("email"),
            "created_ytd",
            "collab_created_ytd",
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def unit_activity_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per office: staff listed, staff without window activity and summed totals."""
    rows = _run(spark, root, as_of).report_rows(UNIT_AGENCY)
    return rows.groupBy("unit").agg(
        F.count(F.lit(1)).alias("staff_rows"),
        F.count_if(F.col(FLAG)).alias("zero_entry_rows"),
        *[F.sum(m).cast("bigint").alias(m) for m in METRICS],
    )


def module_activity_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Program-wide totals of the six counts per catalog module."""
    run = _run(spark, root, as_of)
    return A.module_activity_summary(run.contributions(), run.inputs.catalog)


def staff_activity_detail(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The records and collaborations behind each unit roster person's window counts."""
    run = _run(spark, root, as_of)
    long = C.activity_long_table(run.inputs.records, run.inputs.collaborators, run.directory)
    emails, _ = run.roster_emails([run.unit_roster])
    p = run.period
    in_c = D.in_window("created", p.lo, p.hi)
    in_m = D.in_window("modified", p.lo, p.hi)
    return (
        long.where(F.col("record_id").isNotNull() & (D.within("created", p.lo, p.hi) | D.within("modified", p.lo, p.hi)))
        .join(emails, "email", "left_semi")
        .select(
            "module", "role", "record_id", "email", "created", "modified",
            in_c.alias("in_created"), in_m.alias("in_modified"),
        )
    )


def period_over_period_change(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each unit roster row's window totals in this and the previous report, and who dropped to zero."""
    curr = _period(as_of).next() if as_of is None else _period(as_of)
    prev = curr.previous()
    return R.period_over_period(spark, root, prev, curr)


def approx_distinct_contributors(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Estimated distinct people active on records created in the window, per module."""
    run = _run(spark, root, as_of)
    return A.approx_distinct_contributors(
        run.inputs.records, _credited_in_window(run, "created"), run.inputs.catalog, run.period
    )


# ---------------------------------------------------------------- diagnostics


def unmatched_reporters(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Reporter e-mails no roster holds, so their records are in neither report."""
    run = _run(spark, root, as_of)
    return A.unmatched_reporters(run.inputs.records, run.unit_roster, run.name_roster, run.period)


def late_entries(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Records of the report month entered after the cut-off, per module and reporter."""
    return A.late_entries(Inputs(spark, root).records, _period(as_of))


def entry_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per module, days from activity to entry: count, approximate median and 90th percentile, maximum."""
    i = Inputs(spark, root)
    return A.entry_lag_profile(i.records, i.catalog)


def unresolved_collaborators(spark: SparkSession, root: str) -> DataFrame:
    """Collaborator names that match no active account."""
    i = Inputs(spark, root)
    return A.unresolved_collaborators(i.collaborators, i.users)


def namesake_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Names shared by several active accounts and the credits they multiply into."""
    i = Inputs(spark, root)
    return A.namesake_fanout(i.collaborators, i.users)


def orphan_collaborations(spark: SparkSession, root: str) -> DataFrame:
    """Per module, collaborations whose parent record is missing."""
    i = Inputs(spark, root)
    return A.orphan_collaborations(i.collaborators, i.records, i.catalog)


def duplicate_record_keys(spark: SparkSession, root: str) -> DataFrame:
    """Record keys exported more than once and the collaborations they multiply."""
    i = Inputs(spark, root)
    return A.duplicate_record_keys(i.records, i.collaborators)


def roster_email_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Unit roster e-mails listed on several rows."""
    return A.roster_email_conflicts(RO.unit_roster(Inputs(spark, root).unit_sheet))


def reporter_email_variants(spark: SparkSession, root: str) -> DataFrame:
    """Reporter e-mails that differ from their canonical form by case or white space."""
    run = _run(spark, root)
    return A.reporter_email_variants(run.inputs.records, run.unit_roster, run.name_roster)


def both_rosters_staff(spark: SparkSession, root: str) -> DataFrame:
    """E-mails on both agencies' rosters, with their row counts on each."""
    run = _run(spark, root)
    return A.both_rosters_staff(run.unit_roster, run.name_roster)


def current_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per record: its current version among all rows exported for it."""
    return current_versions(Inputs(spark, root).records)


def reconciled_staff_activity(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Unit staff's window activity with spelling differences ignored and each record counted once."""
    return reconcile(_run(spark, root, as_of))


def zero_entry_streaks(spark: SparkSession, root: str, last_as_of=None) -> DataFrame:
    """Over twelve monthly reports, how long each person on the unit roster had no activity."""
    return idle_streaks(R.report_backfill(spark, root, _year_of_periods(last_as_of)))


def person_identities(spark: SparkSession, root: str) -> DataFrame:
    """E-mails that may belong to one person, through any chain of shared names."""
    i = Inputs(spark, root)
    sheet = CL.scan_null_tokens(i.name_sheet.select("first_name", "last_name", "email_address"))
    unit = RO.unit_roster(i.unit_sheet)
    listings = [
        i.users.select(F.col("full_name").alias("name"), "email"),
        unit.select("name", "email"),
        sheet.selectExpr("concat(first_name, ' ', last_name) AS name", "email_address AS email"),
        i.records.select(F.col("reported_by").alias("name"), F.col("reported_by_email").alias("email")).distinct(),
    ]
    return P.person_identities(reduce(DataFrame.unionByName, listings))


def collaborator_name_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """For names that match no active account, the accounts with the nearest names."""
    return P.name_suggestions(unresolved_collaborators(spark, root), Inputs(spark, root).users)


def collaboration_network(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of staff who share records, and whether they belong to different agencies."""
    run = _run(spark, root)
    own = C.own_activity(run.inputs.records)
    credited = J.resolve_collaborator_email(run.inputs.collaborators.select("module", "record_id", "user"), run.directory)
    columns = ("module", "record_id", "email")
    return P.collaboration_network(own.select(*columns).unionByName(credited.select(*columns)), run.unit_roster, run.name_roster)


# ---------------------------------------------------------------- runs and output


def daily_activity_counts(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Activity counts per day in a stored table, from which any window's counts are a sum.

    Counts all days anew; a rerun replaces what the table under ``output_root`` holds.
    """
    run = _run(spark, root)
    target = output_root or work_dir(spark, "daily_activity_counts")
    counts = daily_counts(run.inputs.records, run.inputs.collaborators, run.directory)
    write_daily_counts(counts, target)
    return read_daily_counts(spark, target).drop("month")


def monthly_staff_reports(spark: SparkSession, root: str, output_root: str | None = None, as_of=None) -> DataFrame:
    """Both agency reports for the month, written under their own roots."""
    base = output_root or work_dir(spark, "monthly_staff_reports")
    roots = {"unit": f"{base}/unit", "name": f"{base}/name"}
    return R.monthly_staff_reports(spark, root, roots, _period(as_of))


def report_sink(spark: SparkSession, root: str, output_root: str | None = None, as_of=None) -> DataFrame:
    """Write the unit report as its month's partition and read that month back."""
    p = _period(as_of)
    base = output_root or work_dir(spark, "report_sink")
    write_report(unit_staff_report(spark, root, p), base, p.output_label)
    return read_report(spark, base, p.output_label)


def _year_of_periods(last_as_of=None) -> list[Period]:
    """Twelve consecutive periods up to that of ``last_as_of``."""
    periods = [_period(last_as_of) if last_as_of else DEFAULT_PERIOD.previous()]
    for _ in range(11):
        periods.insert(0, periods[0].previous())
    return periods


def report_backfill(spark: SparkSession, root: str, output_root: str | None = None, last_as_of=None) -> DataFrame:
    """Twelve monthly unit reports, ending with the month before ``last_as_of``'s, in one job."""
    base = output_root or work_dir(spark, "report_backfill")
    return R.report_backfill(spark, root, _year_of_periods(last_as_of), output_root=base)


def report_rerun_after_stop(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Restart drill: two months written, a rerun of the first stopped midway, then rerun.

    Returns (period, report_rows, zero_entry_rows) read back from the folder.
    """
    first = DEFAULT_PERIOD
    second = first.next()
    base = output_root or work_dir(spark, "report_rerun_after_stop")
    for p in (first, second):
        write_report(unit_staff_report(spark, root, p), base, p.output_label)
    _stopped_write(spark, unit_staff_report(spark, root, first), base, first.output_label)
    write_report(unit_staff_report(spark, root, first), base, first.output_label)
    df = read_reports(spark, base)
    return df.groupBy("period").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count_if(F.col("`0 Entries`")).alias("zero_entry_rows"),
    )


def _stopped_write(spark: SparkSession, report: DataFrame, root: str, label: str) -> None:
    """Start writing ``report`` and fail partway: a last row raises an error as it is written."""
    stopped = "stopped on purpose"
    first, *rest = report.schema.fields
    last = spark.range(1).select(F.raise_error(F.lit(stopped)).cast(first.dataType).alias(first.name), *[F.lit(None).cast(f.dataType).alias(f.name) for f in rest])
    try:
        write_report(report.union(last), root, label)
    except Exception as e:
        if stopped not in str(e):
            raise
    else:
        raise RuntimeError("the write was to be stopped but finished")


def workbook_scan(spark: SparkSession, root: str, sheet: str = "Sheet1", header_row: int = 0, table: str = "unit_staff_sheet") -> DataFrame:
    """The named sheet of every workbook under ``root`` read as ``table``'s declared schema."""
    from rollcall.sources.tables import SCHEMAS
    from rollcall.sources.workbook import read_workbooks

    return read_workbooks(spark, f"{root.rstrip('/')}/*.xlsx", sheet, SCHEMAS[table], header_row=header_row)


def streaming_activity_counts(
    spark: SparkSession,
    root: str,
    records_path: str,
    collaborators_path: str,
    work: str | None = None,
    as_of=None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Activity counts kept by a streaming job over arriving record and collaborator files.

    ``root`` holds the user directory, read once; the two paths are folders
    that export files arrive in.  Processes every file present, then returns
    the final counts.
    """
    from rollcall.streaming.activity_stream import run_to_completion

    users = Inputs(spark, root).users
    return run_to_completion(
        spark,
        records_path,
        collaborators_path,
        users,
        work or work_dir(spark, "streaming_activity_counts"),
        _period(as_of),
        max_files_per_trigger,
    )
