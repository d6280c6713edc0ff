"""People, record versions and streaks on small tables; names and e-mails are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import unicodedata

import pytest

from rollcall.functions.text import matching_form
from rollcall.operators.people import _near_names, _shortened, name_suggestions, person_identities
from rollcall.operators.streaks import idle_streaks
from rollcall.operators.versions import current_versions, export_changes
from rollcall.plans import jobs
from rollcall.sources.tables import SCHEMAS

from tests.fixtures import collab, record, ts, unit_row, user, write_tables


def test_matching_form_ignores_case_space_and_accent_encoding(spark):
    texts = ["  Ana\tMaría  ", "ANA MARÍA", "ana maría", "", " \n", None, "Åsa", "Åsa"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(matching_form("t")).collect()
    assert [r[0] for r in rows] == ["ana maría"] * 3 + ["", "", None, "åsa", "åsa"]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_suggestions_equal_comparing_all_names(spark):
    pick = random.Random(6)
    alphabet = "abé "

    def name(size: int) -> str:
        return "".join(pick.choices(alphabet, k=size))

    def changed(text: str) -> str:
        for _ in range(pick.randint(0, 3)):
            at = pick.randint(0, len(text))
            text = text[:at] + pick.choice(["", "a", "x", "é"]) + text[at + pick.randint(0, 1) :]
        return text

    known = [name(pick.randint(0, 12)) for _ in range(150)]
    accounts = [(i, text, f"{i}@example.org", i % 7 > 0) for i, text in enumerate(known)] + [(900, None, "n@example.org", True)]
    users = spark.createDataFrame([(i, t, e, int(a)) for i, t, e, a in accounts], "user_id long, full_name string, email string, is_active int")
    sought = {changed(pick.choice(known)) for _ in range(120)} | {"", " ", "ab", "ÉA b"}
    unresolved = spark.createDataFrame([(t, 3) for t in sought], "user string, rows long")

    def form(text: str) -> str:
        return " ".join(unicodedata.normalize("NFC", text).lower().split())

    expected = set()
    for text in sought:
        near = [(edits(form(text), form(full)), i) for i, full, _, active in accounts if active and full and form(full) and form(text)]
        least = min((d for d, _ in near), default=9)
        expected |= {(text, i, d) for d, i in near if d == least <= 2}
    found = [(r["user"], r["user_id"], r["distance"]) for r in name_suggestions(unresolved, users).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 100


def test_suggestions_compare_few_names_though_many_share_a_first_name(spark):
    # Names made up for the test: one first name, and last names that are far apart.
    lasts = [hashlib.md5(str(k).encode()).hexdigest()[:12] for k in range(300)]
    long = "of the very long name that goes on and on"
    known = spark.createDataFrame([(f"maximiliane {last}",) for last in lasts] + [(f"{long} a",)], "known string")
    names = spark.createDataFrame([(f"maximiliane {last[1:]}",) for last in lasts] + [(f"{long}s",), (long[:-2],)], "name string")
    near = _near_names(names, known)
    assert sorted(tuple(r) for r in near.collect()) == sorted([(f"maximiliane {last[1:]}", f"maximiliane {last}", 1) for last in lasts] + [(f"{long}s", f"{long} a", 2)])
    forms = _shortened(names.where("length(name) < 40"), "name").join(_shortened(known.where("length(known) < 40"), "known"), "form")
    assert forms.select("name", "known").distinct().count() == len(lasts)


def test_people_are_connected_through_chains_of_names(spark):
    chain = [(f"name {i // 2}", f"m{(i + 1) // 2:02}@example.org") for i in range(40)]
    others = [("Solo", "SOLO@example.org "), ("solo", None), (None, "x@example.org"), ("", "y@example.org"), ("", "x@example.org"), ("name 3", "")]
    rows = person_identities(spark.createDataFrame([*chain, *others, *others], "name string, email string")).collect()
    found = {r["email"]: (r["person"], r["emails"], r["names"]) for r in rows}
    assert len(rows) == 24
    assert all(found[email] == ("m00@example.org", 21, 20) for _, email in chain)
    assert found["solo@example.org"] == ("solo@example.org", 1, 1)
    assert found["x@example.org"] == ("x@example.org", 1, 0) and found["y@example.org"] == ("y@example.org", 1, 0)


def test_streaks_equal_a_plain_loop(spark):
    pick = random.Random(7)
    people = {f"{i}@example.org": [pick.random() < 0.7 for _ in range(12)] for i in range(40)} | {"": [True] * 12, "a": [False] * 12}
    rows = [(f"2026-{n + 1:02}", email, idle) for email, flags in people.items() for n, idle in enumerate(flags)]
    found = idle_streaks(spark.createDataFrame(rows + rows[:30], "period string, email string, zero_entries boolean")).collect()
    for row in found:
        flags, longest, current = people[row["email"]], 0, 0
        for idle in flags:
            current = current + 1 if idle else 0
            longest = max(longest, current)
        active = [f"2026-{n + 1:02}" for n, idle in enumerate(flags) if not idle]
        assert tuple(row)[1:] == (sum(flags), longest, current, active[-1] if active else None)
    assert len(found) == len(people)


def full_record(module, number, modified, **values):
    """A record row of declared columns, by name."""
    row = {"record_id": number, "module": module, "created": ts("2026-01-01"), "modified": modified and ts(modified)} | values
    return tuple(row.get(f.name) for f in SCHEMAS["module_records"].fields)


def test_current_version_is_one_whole_row(spark):
    rows = [
        full_record(0, 1, "2026-02-01", name="old", unit="3"), full_record(0, 1, "2026-03-01", name="new"),
        full_record(0, 1, None, name="z"), full_record(1, 1, None), full_record(0, None, "2026-03-01"),
        full_record(0, 2, "2026-02-01", name="B"), full_record(0, 2, "2026-02-01", name="a"), full_record(0, 2, "2026-02-01"),
    ]
    pick = random.Random(8)
    for _ in range(3):
        pick.shuffle(rows)
        found = current_versions(spark.createDataFrame(rows + rows[:2], SCHEMAS["module_records"]).repartition(3)).collect()
        assert sorted((r.module, r.record_id, r.name, r.unit) for r in found if r.name) == [(0, 1, "new", None), (0, 2, "a", None)]
        assert len(found) == 3


def test_changes_between_exports(spark):
    before = [
        full_record(0, 1, "2026-02-01"), full_record(0, 2, "2026-02-01", name="x"), full_record(0, 3, None), full_record(0, 3, None),
        full_record(0, 4, "2026-02-01", name="a"), full_record(0, 5, None, name="q"), full_record(0, None, None), full_record(0, 6, "2026-02-01"),
    ]
    after = [
        full_record(0, 1, "2026-02-01"), full_record(0, 2, "2026-02-02", unit="x"), full_record(0, 3, None), full_record(0, 4, "2026-02-01", name="a"),
        full_record(0, 4, "2026-01-01", name="a"), full_record(0, 5, None, unit="q"), full_record(1, 1, None),
    ]
    frames = [spark.createDataFrame(rows, SCHEMAS["module_records"]) for rows in (before, after)]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in export_changes(*frames).collect()}
    assert found == {
        (0, 2): ("changed", 1, 1, ["name", "unit", "modified"]), (0, 3): ("changed", 2, 1, []), (0, 4): ("changed", 1, 2, []),
        (0, 5): ("changed", 1, 1, ["name", "unit"]), (0, 6): ("removed", 1, 0, []), (1, 1): ("added", 0, 1, []),
    }


@pytest.fixture(scope="module")
def nameless(spark):
    """A roster row with an empty e-mail, and activity with one."""
    return write_tables(spark, {
        "user_export": [user("Ann Lee", "", 1, 1)],
        "unit_staff_sheet": [unit_row("1", "Educator", "Bea Roe", " "), unit_row("1", "Educator", "Cal Poe", "cal@example.org")],
        "module_records": [record(0, 1, "", "2026-10-05", "2026-10-05"), record(0, 2, "cal@example.org", "2026-10-05", "2026-10-05")],
        "module_collaborators": [collab(0, 2, "Ann Lee")],
    })


def test_an_empty_email_gets_no_activity(spark, nameless):
    counts = {r.email: (r.created_0, r.collab_created_0) for r in jobs.roster_left_join(spark, nameless).collect()}
    assert counts == {"": (None, None), "cal@example.org": (1, 0)}
    assert {r.email: r.created_0 for r in jobs.fill_zero(spark, nameless).collect()} == {"": 0, "cal@example.org": 1}
    flags = {r.email: r.zero_entries for r in jobs.zero_activity_flag(spark, nameless).collect()}
    assert flags == {"": True, "cal@example.org": False}
    idle = {r.email: r.idle_periods for r in jobs.zero_entry_streaks(spark, nameless, last_as_of="2026-11-15").collect()}
    # 5 October lies in the windows of two reports.
    assert idle == {"": 12, "cal@example.org": 10}


@pytest.mark.parametrize("job", ["date_window_filter", "staff_activity_detail", "collab_created_in_period", "approx_distinct_contributors"])
def test_window_jobs_read_only_the_window(spark, sf0001, job):
    frame = getattr(jobs, job)(spark, sf0001)
    plan = frame._jdf.queryExecution().toString()
    scans = [line for line in plan.splitlines() if "PushedFilters" in line and "module_records" in line]
    assert any("GreaterThanOrEqual(created,2026-10-01" in line for line in scans), scans


def test_daily_counts_add_up_to_window_counts(spark, sf0001, tmp_path):
    from rollcall.operators.daily import counts_between
    from rollcall.sinks.daily_store import read_daily_counts, stored_months, write_daily_counts
    from rollcall.specs import WINDOW_METRICS, Period

    root = str(tmp_path / "daily")
    once = sorted(map(tuple, jobs.daily_activity_counts(spark, sf0001, root).collect()))
    assert sorted(map(tuple, jobs.daily_activity_counts(spark, sf0001, root).collect())) == once
    for as_of in ("2026-11-15", "2026-03-02"):
        period = Period.of(as_of)
        sums = counts_between(read_daily_counts(spark, root), period.lo, period.hi)
        counts = jobs.activity_counts(spark, sf0001, as_of=period).select("module", "email", *WINDOW_METRICS)
        active = counts.where(" + ".join(WINDOW_METRICS) + " > 0")
        assert sorted(map(tuple, sums.collect())) == sorted(map(tuple, active.collect()))
    # Counted anew without the rows of a month, that month is emptied and the others stay.
    kept = read_daily_counts(spark, root).where("month != '2026-10'").drop("month").checkpoint()
    write_daily_counts(kept, root, stored_months(spark, root))
    assert sorted(map(tuple, read_daily_counts(spark, root).drop("month").collect())) == [r for r in once if r[0].strftime("%Y-%m") != "2026-10"]


def test_backfill_writes_each_month_as_the_monthly_run_does(spark, sf0001, tmp_path):
    from rollcall.sinks.report_store import read_report
    from rollcall.specs import Period

    root = str(tmp_path / "unit")
    jobs.report_backfill(spark, sf0001, root).count()
    for as_of, label in (("2025-11-15", "2025-10"), ("2026-10-15", "2026-09")):
        report = jobs.unit_staff_report(spark, sf0001, as_of=Period.of(as_of))
        written = read_report(spark, root, label)
        assert written.columns == report.columns and len(written.columns) == 47
        assert sorted(map(str, written.collect())) == sorted(map(str, report.collect()))
