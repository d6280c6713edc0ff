"""Edge cases of periods, cleaning, validation, output and plan shape."""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rollcall.functions import dates as D
from rollcall.functions.text import NULL_TOKENS, WHITESPACE, strip_whitespace
from rollcall.operators.cleaning import active_users, rename_columns, scan_null_tokens
from rollcall.plans import jobs
from rollcall.plans.reports import ReportRun
from rollcall.sinks.report_store import read_reports, write_report
from rollcall.sources.tables import MissingColumnsError, read_input
from rollcall.specs import UNIT_AGENCY, Period

from tests.fixtures import golden_tables, unit_row, write_tables

PERIODS = [
    ("2022-06-15", "2022-05-01", "2022-06-10", "May-2022", "2022-05"),
    ("2022-01-05", "2021-12-01", "2022-01-10", "Dec-2021", "2021-12"),
    ("2022-03-31", "2022-02-01", "2022-03-10", "Feb-2022", "2022-02"),
    ("2024-03-31", "2024-02-01", "2024-03-10", "Feb-2024", "2024-02"),
]


@pytest.mark.parametrize("as_of,lo,hi,header,output", PERIODS)
def test_period_on_driver(as_of, lo, hi, header, output):
    p = Period.of(as_of)
    assert (p.lo.isoformat(), p.hi.isoformat(), p.header_label, p.output_label) == (lo, hi, header, output)


def test_period_columns_agree_with_driver(spark):
    df = spark.createDataFrame([(_dt.date.fromisoformat(a),) for a, *_ in PERIODS], "as_of date")
    m = D.report_month("as_of")
    rows = df.select(
        "as_of", D.window_lo("as_of").alias("lo"), D.window_hi("as_of").alias("hi"),
        D.header_label(m).alias("h"), D.output_label(m).alias("o"),
    ).collect()
    for r in rows:
        p = Period(r.as_of)
        assert (r.lo, r.hi, r.h, r.o) == (p.lo, p.hi, p.header_label, p.output_label)


def test_report_months_of_a_date(spark):
    df = spark.createDataFrame(
        [(_dt.datetime(2022, 5, 10, 23, 59),), (_dt.datetime(2022, 5, 11),), (None,)], "t timestamp_ntz"
    )
    got = [r.m for r in df.select(D.report_months_of("t").alias("m")).collect()]
    assert got == [[_dt.date(2022, 5, 1), _dt.date(2022, 4, 1)], [_dt.date(2022, 5, 1)], []]


def test_cutoff_day_is_checked():
    with pytest.raises(ValueError):
        Period.of("2022-06-15", cutoff_day=31)
    assert Period.of("2022-06-15", cutoff_day=5).hi == _dt.date(2022, 6, 5)


def test_null_tokens_exact_only(spark):
    # made-up cell values for the test
    values = list(NULL_TOKENS) + [" N/A ", "Null", "open", "x"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r.c for r in scan_null_tokens(df).collect()]
    assert got[: len(NULL_TOKENS)] == [None] * len(NULL_TOKENS)
    assert got[len(NULL_TOKENS):] == [" N/A ", "Null", "open", "x"]


def test_strip_whitespace_matches_python(spark):
    samples = [WHITESPACE + "a b" + WHITESPACE, " x\u3000", "e\u0301 ", "   ", None, "\u200bzero-width\u200b"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r.t for r in df.select(strip_whitespace("s").alias("t")).collect()]
    assert got == [None if s is None else s.strip() for s in samples]


def test_rename_is_exact_and_not_chained(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, A int")
    out = rename_columns(df, {"a": "b", "b": "c", "phone": "x"})
    assert out.columns == ["b", "c", "A"]


def test_active_flag_variants(spark):
    df = spark.createDataFrame([("1",), ("1.0",), ("2",), (None,), ("true",), ("0",)], "is_active string")
    assert [r.is_active for r in active_users(df).collect()] == ["1", "1.0"]
    b = spark.createDataFrame([(True,), (False,), (None,)], "is_active boolean")
    assert [r.is_active for r in active_users(b).collect()] == [True]


def test_missing_required_columns_are_named(spark):
    root = tempfile.mkdtemp(prefix="rollcall-missing-")
    write_tables(spark, golden_tables(), root)
    spark.createDataFrame([(1, 0)], "record_id bigint, module int").write.mode("overwrite").parquet(
        f"{root}/module_collaborators.parquet"
    )
    with pytest.raises(MissingColumnsError) as e:
        read_input(spark, root, "module_collaborators")
    assert "user" in str(e.value)
    with pytest.raises(MissingColumnsError):
        jobs.input_validation(spark, root)
    with pytest.raises(MissingColumnsError):
        jobs.monthly_staff_reports(spark, root, output_root=tempfile.mkdtemp(prefix="rollcall-out-"))


def test_header_case_matters(spark):
    root = tempfile.mkdtemp(prefix="rollcall-case-")
    write_tables(spark, golden_tables(), root)
    spark.createDataFrame([(1, 0, "x")], "record_id bigint, module int, User string").write.mode(
        "overwrite"
    ).parquet(f"{root}/module_collaborators.parquet")
    with pytest.raises(MissingColumnsError):
        read_input(spark, root, "module_collaborators")


def test_repeated_roster_rows_stay_one_row_each(spark):
    t = golden_tables()
    t["unit_staff_sheet"] = [unit_row("1", "Worker", "Bo Park", "bo@example.org")] * 2
    root = write_tables(spark, t)
    df = jobs.unit_staff_report(spark, root, as_of="2022-06-15")
    rows = df.collect()
    assert len(rows) == 2
    assert rows[0].asDict() == rows[1].asDict()


def test_empty_roster_keeps_schema(spark):
    t = golden_tables()
    t["unit_staff_sheet"] = []
    root = write_tables(spark, t)
    df = jobs.unit_staff_report(spark, root, as_of="2022-06-15")
    assert df.count() == 0
    assert len(df.columns) == 47


def test_no_activity_flags_everyone(spark):
    t = golden_tables()
    t["module_records"] = []
    t["module_collaborators"] = []
    root = write_tables(spark, t)
    flags = [r["0 Entries"] for r in jobs.unit_staff_report(spark, root, as_of="2022-06-15").collect()]
    assert flags and all(flags)


def _digest(folder: str) -> dict[str, str]:
    out = {}
    for dirpath, _, files in os.walk(folder):
        for f in files:
            p = os.path.join(dirpath, f)
            with open(p, "rb") as fh:
                out[os.path.relpath(p, folder)] = hashlib.sha256(fh.read()).hexdigest()
    return out


def test_rerun_replaces_only_its_period(spark):
    root = write_tables(spark, golden_tables())
    out = tempfile.mkdtemp(prefix="rollcall-sink-")
    may, june = Period.of("2022-06-15"), Period.of("2022-07-15")
    write_report(jobs.unit_staff_report(spark, root, may), out, may.output_label)
    write_report(jobs.unit_staff_report(spark, root, june), out, june.output_label)
    before = {k: v for k, v in _digest(out).items() if k.startswith("period=2022-06")}
    write_report(jobs.unit_staff_report(spark, root, may), out, may.output_label)
    write_report(jobs.unit_staff_report(spark, root, may), out, may.output_label)
    after = {k: v for k, v in _digest(out).items() if k.startswith("period=2022-06")}
    assert before == after
    counts = {r.period: r.n for r in read_reports(spark, out).groupBy("period").agg(F.count("*").alias("n")).collect()}
    assert counts == {"2022-05": 4, "2022-06": 4}


def test_report_plan_has_no_python_or_cartesian(spark):
    root = write_tables(spark, golden_tables())
    df = jobs.unit_staff_report(spark, root, as_of="2022-06-15")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_report_reads_only_needed_columns(spark):
    root = write_tables(spark, golden_tables())
    run = ReportRun(spark, root, Period.of("2022-06-15"))
    plan = run.report(UNIT_AGENCY)._jdf.queryExecution().executedPlan().toString()
    assert "description" not in plan
    assert "activity_date" not in plan


def test_per_module_route_equals_report_on_unique_roster(spark):
    root = write_tables(spark, golden_tables())
    combined = jobs.combine_module_reports(spark, root, as_of="2022-06-15")
    run = ReportRun(spark, root, Period.of("2022-06-15"))
    rows = run.report_rows(UNIT_AGENCY).select(*combined.columns)
    assert sorted(tuple(r) for r in combined.collect()) == sorted(tuple(r) for r in rows.collect())


def test_csv_inputs_give_the_same_report(spark):
    from rollcall.sources.tables import INPUT_NAMES, InputLocation

    root = write_tables(spark, golden_tables())
    csv_root = tempfile.mkdtemp(prefix="rollcall-csv-")
    for name in INPUT_NAMES:
        spark.read.parquet(f"{root}/{name}.parquet").write.option("header", "true").csv(f"{csv_root}/{name}.csv")
    want = jobs.unit_staff_report(spark, root, as_of="2022-06-15").collect()
    got = jobs.unit_staff_report(spark, InputLocation(csv_root, "csv"), as_of="2022-06-15").collect()
    assert got == want


def test_broadcast_only_when_measured_small(spark):
    from rollcall.operators.joins import broadcast_if_bounded, is_bounded, measured_size

    df = spark.createDataFrame([("ab", 1), ("cde", None)], "s string, n int")
    assert measured_size(df) == (2, 2 + 1 + 3)
    assert is_bounded(df, max_rows=2, max_bytes=6)
    assert not is_bounded(df, max_rows=1)
    assert not is_bounded(df, max_bytes=5)
    small = broadcast_if_bounded(spark.range(3))
    kept = broadcast_if_bounded(spark.range(3), max_rows=2)
    assert "strategy=broadcast" in small._jdf.queryExecution().analyzed().toString()
    assert "strategy=broadcast" not in kept._jdf.queryExecution().analyzed().toString()


def test_duplicated_roster_row_stays_two_rows_in_the_per_module_route(spark):
    t = golden_tables()
    t["unit_staff_sheet"] = [unit_row("1", "Worker", "Bo Park", "bo@example.org")] * 2
    root = write_tables(spark, t)
    assert jobs.combine_module_reports(spark, root, as_of="2022-06-15").count() == 2
    assert jobs.unit_staff_report(spark, root, as_of="2022-06-15").count() == 2


def test_roster_cleaning_cases(spark):
    t = golden_tables()
    # made-up roster rows for the test
    t["unit_staff_sheet"] = [
        unit_row("1", "Worker", "N/A", "a@example.org"),
        unit_row("1", "Worker", " N/A ", "b@example.org"),
        unit_row("1", "Worker", "open", "c@example.org"),
        unit_row("1", "Worker", "Blank Mail", " \t"),
        unit_row("1", "Worker", "Bo Park", "bo@example.org"),
        unit_row("3", "Lead", "Bo Park", "bo@example.org"),
    ]
    root = write_tables(spark, t)
    rows = jobs.unit_staff_report(spark, root, as_of="2022-06-15").collect()
    assert sorted((r["Name"], r["email"]) for r in rows) == [
        ("Blank Mail", ""), ("Bo Park", "bo@example.org"), ("Bo Park", "bo@example.org"), ("open", "c@example.org")
    ]
    bo = [r for r in rows if r["Name"] == "Bo Park"]
    assert bo[0]["Unit #"] != bo[1]["Unit #"]
    assert bo[0]["Total Entries Collaborated Modified May-2022"] == bo[1]["Total Entries Collaborated Modified May-2022"] == 3


def test_label_with_collaborated_does_not_change_totals(spark):
    t = golden_tables()
    t["module_catalog"] = [(i, f"Collaborated Kind {i}", f"id_{i}") for i in range(6)]
    root = write_tables(spark, t)
    rows = jobs.unit_staff_report(spark, root, as_of="2022-06-15").collect()
    ada = [r for r in rows if r["Name"] == "Ada Lin"][0]
    assert ada["Total Entries Created May-2022"] == 2
    assert ada["Total Entries Collaborated Created May-2022"] == 1


def test_unknown_agency_is_named():
    from rollcall.specs import agency

    with pytest.raises(ValueError, match="elsewhere"):
        agency("elsewhere")


def test_offset_timestamps_keep_their_written_date(spark):
    df = spark.createDataFrame([("2022-06-10T23:30:00-05:00",)], "t string")
    assert df.select(D.to_calendar_date("t").alias("d")).first().d == _dt.date(2022, 6, 10)
    assert df.select(D.in_window("t", _dt.date(2022, 5, 1), _dt.date(2022, 6, 10)).alias("w")).first().w


def test_groupings_combine_before_shuffling(spark):
    """Each aggregation over exported rows has a partial step below its exchange."""
    root = write_tables(spark, golden_tables())
    plan = jobs.activity_counts(spark, root, as_of="2022-06-15")._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    finals = [i for i, line in enumerate(lines) if "HashAggregate" in line and "partial_" not in line]
    assert finals
    for i in finals:
        below = "\n".join(lines[i + 1 : i + 4])
        if "Exchange" in below:
            assert "partial_" in "\n".join(lines[i + 1 : i + 6]), "\n".join(lines[i : i + 6])


def test_each_month_reads_back_under_its_own_headers(spark, tmp_path, sf0001):
    from rollcall.sinks.report_store import read_report

    out = str(tmp_path / "months")
    october, november = Period.of("2026-11-15"), Period.of("2026-12-15")
    reports = {p: jobs.unit_staff_report(spark, sf0001, p) for p in (october, november)}
    for period, report in reports.items():
        write_report(report, out, period.output_label)
    for period, report in reports.items():
        back = read_report(spark, out, period.output_label)
        assert back.columns == report.columns
        assert sorted(map(repr, back.collect())) == sorted(map(repr, report.collect()))
    write_report(reports[october].where("false"), out, october.output_label)
    assert read_report(spark, out, october.output_label).isEmpty()
    assert not read_report(spark, out, november.output_label).isEmpty()


def test_window_filters_reach_the_scan(spark, sf0001):
    for job in (jobs.date_window_filter, jobs.created_in_period, jobs.modified_in_period):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(" in plan.split("PushedFilters", 1)[1].split("]")[0], job


def test_pivot_broadcast_bound_shrinks_with_more_modules(spark):
    root = write_tables(spark, golden_tables())
    run = ReportRun(spark, root, Period.of("2022-06-15"))
    before = run.pivot_broadcast_rows
    run.modules = list(run.modules) * 100
    assert 50 * run.pivot_broadcast_rows < before


def test_duplicate_record_keys_shuffles_digests_instead_of_descriptions(spark):
    plan = jobs.duplicate_record_keys(spark, write_tables(spark, golden_tables()))._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "HashAggregate(keys=" in line]
    assert shuffles and not any("description" in line for line in shuffles)


def test_months_are_counted_together(spark, sf0001):
    """However many months, records are read once for their owners and once for their collaborators."""
    from rollcall.plans.reports import report_backfill

    periods = [Period.of(f"2026-{month:02d}-15") for month in range(1, 13)]
    for df in (report_backfill(spark, sf0001, periods), jobs.period_over_period_change(spark, sf0001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert 1 <= sum("FileScan" in line and "module_records" in line for line in plan.splitlines()) <= 2
