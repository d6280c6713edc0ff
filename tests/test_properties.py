"""Properties on random small inputs, against a brute-force computation.

The brute force follows the definitions literally: every collaborator row is
joined to every active namesake and every copy of its parent record, and the
counts are tallied row by row.  All names and addresses are made up.
"""

from __future__ import annotations

import datetime as _dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rollcall.plans import jobs
from rollcall.specs import Period

from tests.fixtures import collab, record, unit_row, user, write_tables

PERIOD = Period.of("2022-06-15")
NAMES = ["Ann Lee", "Bob Roe", "ann lee", None]
EMAILS = ["ann@example.org", "bob@example.org", "ANN@example.org", " bob@example.org", None]
TIMES = [
    None,
    "2022-04-30 23:59:59",
    "2022-05-01 00:00:00",
    "2022-06-10 23:59:59",
    "2022-06-11 00:00:00",
    "2021-01-01 12:00:00",
]

users_st = st.lists(
    st.tuples(st.sampled_from(NAMES), st.sampled_from(EMAILS), st.sampled_from([0, 1, None])), max_size=5
)
records_st = st.lists(
    st.tuples(
        st.sampled_from([0, 1]),
        st.sampled_from([None, 1, 2, 3]),
        st.sampled_from(EMAILS),
        st.sampled_from(TIMES),
        st.sampled_from(TIMES),
    ),
    max_size=10,
)
collabs_st = st.lists(
    st.tuples(st.sampled_from([0, 1]), st.sampled_from([None, 1, 2, 3, 9]), st.sampled_from(NAMES)), max_size=10
)
roster_st = st.lists(st.sampled_from(EMAILS[:4] + ["zed@example.org"]), max_size=4)


def _ts(s):
    return None if s is None else _dt.datetime.fromisoformat(s)


def brute_counts(users, records, collabs):
    lo, hi = PERIOD.lo, PERIOD.hi

    def inw(t):
        return t is not None and lo <= _ts(t).date() <= hi

    active = [(n, e) for n, e, a in users if a == 1]
    out = defaultdict(lambda: [0] * 6)
    for module, rid, email, created, modified in records:
        if email is None:
            continue
        c = out[(module, email)]
        if rid is not None:
            c[0] += inw(created)
            c[1] += inw(modified)
            c[2] += 1
    for module, rid, name in collabs:
        for n, e in active:
            if n != name or e is None:
                continue
            parents = [r for r in records if r[0] == module and rid is not None and r[1] == rid] or [None]
            for p in parents:
                c = out[(module, e)]
                if rid is not None:
                    c[3] += p is not None and inw(p[3])
                    c[4] += p is not None and inw(p[4])
                    c[5] += 1
    return {k: tuple(v) for k, v in out.items()}


def _write(spark, users, records, collabs, roster):
    return write_tables(
        spark,
        {
            "user_export": [user(n, e, a, i) for i, (n, e, a) in enumerate(users)],
            "module_records": [record(*r) for r in records],
            "module_collaborators": [collab(*c) for c in collabs],
            "unit_staff_sheet": [unit_row("1", "Worker", f"P{i}", e) for i, e in enumerate(roster)],
            "name_staff_sheet": [],
        },
    )


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(users_st, records_st, collabs_st, roster_st)
def test_counts_equal_brute_force(spark, users, records, collabs, roster):
    root = _write(spark, users, records, collabs, roster)
    got = {
        (r.module, r.email): (r.created, r.modified, r.created_ytd, r.collab_created, r.collab_modified, r.collab_created_ytd)
        for r in jobs.activity_counts(spark, root, as_of=PERIOD).collect()
    }
    assert got == brute_counts(users, records, collabs)

    report = jobs.unit_staff_report(spark, root, as_of=PERIOD).collect()
    assert len(report) == len(roster)
    expected = brute_counts(users, records, collabs)
    for row in report:
        d = row.asDict()
        totals = [v for k, v in d.items() if k.startswith("Total Entries")]
        modules = [v for k, v in d.items() if not k.startswith("Total Entries") and isinstance(v, int) and not isinstance(v, bool)]
        assert sum(totals) == sum(modules)
        email = d["email"]
        want = [sum(v[i] for (m, e), v in expected.items() if e == email) for i in range(6)]
        assert totals == want
        assert d["0 Entries"] == (want[0] == want[1] == want[3] == want[4] == 0)
        assert totals[0] <= totals[2] and totals[3] <= totals[5]
