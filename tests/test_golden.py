"""The golden case: exact report values, headers and row order on hand-built tables."""

from __future__ import annotations

import pytest

from rollcall.plans import jobs
from rollcall.specs import Period

from tests.fixtures import golden_tables, write_tables

AS_OF = "2022-06-15"
TOTALS = [
    "Total Entries Created May-2022",
    "Total Entries Modified May-2022",
    "Total Entries Created YTD",
    "Total Entries Collaborated Created May-2022",
    "Total Entries Collaborated Modified May-2022",
    "Total Entries Collaborated Created YTD",
]


@pytest.fixture(scope="module")
def golden(spark):
    return write_tables(spark, golden_tables())


def test_unit_report_values_and_order(spark, golden):
    df = jobs.unit_staff_report(spark, golden, as_of=AS_OF)
    assert len(df.columns) == 47
    assert df.columns[:5] == ["Unit #", "Job Class", "0 Entries", "Name", "email"]
    assert df.columns[5:11] == TOTALS
    assert df.columns[11] == "Program Activities Created May-2022"
    assert df.columns[-1] == "Success Stories Collaborated Created YTD"
    rows = [tuple(r[c] for c in ["Unit #", "Job Class", "Name", "0 Entries", *TOTALS]) for r in df.collect()]
    assert rows == [
        ("0", "0", "Cy Diaz", True, 0, 0, 1, 0, 0, 0),
        ("2", "Educator", "Ada Lin", False, 2, 3, 4, 1, 1, 1),
        ("10", "Worker", "Bo Park", False, 0, 0, 0, 2, 3, 3),
        ("State", "Admin", "Di Shah", True, 0, 0, 0, 0, 0, 1),
    ]


def test_unit_report_module_columns(spark, golden):
    df = jobs.unit_staff_report(spark, golden, as_of=AS_OF)
    ada = [r for r in df.collect() if r["Name"] == "Ada Lin"][0]
    assert ada["Program Activities Created May-2022"] == 2
    assert ada["Program Activities Modified May-2022"] == 2
    assert ada["Program Activities Created YTD"] == 3
    assert ada["Coalitions Modified May-2022"] == 1
    assert ada["Coalitions Created YTD"] == 1
    assert ada["Coalitions Created May-2022"] == 0
    bo = [r for r in df.collect() if r["Name"] == "Bo Park"][0]
    assert bo["Coalitions Collaborated Modified May-2022"] == 1
    assert bo["Coalitions Collaborated Created May-2022"] == 0


def test_name_report_values_and_order(spark, golden):
    df = jobs.name_staff_report(spark, golden, as_of=AS_OF)
    assert len(df.columns) == 45
    assert df.columns[:3] == ["0 Entries", "Name", "Email"]
    rows = [tuple(r[c] for c in ["Name", "0 Entries", *TOTALS]) for r in df.collect()]
    assert rows == [
        ("Bo Park", False, 0, 0, 0, 2, 3, 3),
        ("OPEN Slot", True, 0, 0, 0, 0, 0, 0),
        ("nan Roy", False, 0, 0, 0, 2, 3, 3),
    ]


def test_window_bounds_are_inclusive_dates(spark, golden):
    df = jobs.created_in_period(spark, golden, as_of=AS_OF)
    rows = {(r.module, r.email): r.n for r in df.collect()}
    assert rows[(0, "ada@example.org")] == 2
    # the null-id record forms a row with n = 0
    assert rows[(0, "bo@example.org")] == 0


def test_orphans_count_only_in_whole_export(spark, golden):
    rows = {(r.module, r.email): r for r in jobs.activity_counts(spark, golden, as_of=AS_OF).collect()}
    di = rows[(0, "di@example.org")]
    assert (di.collab_created, di.collab_modified, di.collab_created_ytd) == (0, 0, 1)
    # the upper-case reporter address is its own person
    assert rows[(0, "DI@example.org")].created == 1


def test_namesakes_are_each_credited(spark, golden):
    rows = jobs.resolve_collaborator_email(spark, golden).collect()
    bo = sorted(r.email for r in rows if r.user == "Bo Park" and r.module == 0)
    assert bo == ["bo@example.org", "bo@example.org", "roy@example.org", "roy@example.org"]
    nobody = [r.email for r in rows if r.user == "Nobody"]
    assert nobody == [None]
    # inactive accounts never match
    assert [r.email for r in rows if r.user == "Cy Diaz"] == [None]


def test_zero_entry_staff_lists_both_agencies(spark, golden):
    rows = sorted((r.agency, r.name) for r in jobs.zero_entry_staff(spark, golden, as_of=AS_OF).collect())
    assert rows == [("name", "OPEN Slot"), ("unit", "Cy Diaz"), ("unit", "Di Shah")]


def test_backfill_month_equals_single_report(spark, golden):
    from rollcall.plans.reports import report_backfill

    periods = [Period.of("2022-05-15"), Period.of("2022-06-15")]
    rows = report_backfill(spark, golden, periods).collect()
    june = sorted((r.name, r.created, r.modified, r.collab_created, r.collab_modified, r.zero_entries)
                  for r in rows if r.period == "2022-05")
    assert june == [
        ("Ada Lin", 2, 3, 1, 1, False),
        ("Bo Park", 0, 0, 2, 3, False),
        ("Cy Diaz", 0, 0, 0, 0, True),
        ("Di Shah", 0, 0, 0, 0, True),
    ]
    april = {r.name: r for r in rows if r.period == "2022-04"}
    # window 2022-04-01 .. 2022-05-10: records 1 (05-01) and 3 (04-30) were created in it,
    # and only record 1's edit (05-02) falls in it
    assert april["Ada Lin"].created == 2
    assert april["Ada Lin"].modified == 1
