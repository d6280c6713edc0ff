"""Every job that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from rollcall.plans import jobs
from rollcall.plans.oracle import reference_names, reference_sql
from tests.conftest import duckdb_views

# Fragments reused by other reference queries, and exact answers that
# approximate jobs are held to within a tolerance, not jobs of their own.
FRAGMENTS = {"activity_rows", "distinct_contributors", "entry_lags"}
# Jobs whose result is checked elsewhere (they write files under the session's
# checkpoint folder).
WRITING = {"monthly_staff_reports", "report_rerun_after_stop", "report_backfill"}

NAMES = [n for n in reference_names() if n not in FRAGMENTS]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request):
    from tests.conftest import data_dir

    root = str(data_dir() / request.param)
    return root, duckdb_views(root)


def test_entry_lag_quantiles_within_rank_error(spark, dataset):
    root, con = dataset
    lags: dict[int, list[int]] = {}
    for module, lag in con.sql(reference_sql("entry_lags")).fetchall():
        lags.setdefault(module, []).append(lag)
    rows = {r.module: r for r in jobs.entry_lag_profile(spark, root).collect()}
    for module, r in rows.items():
        values = sorted(lags.get(module, []))
        assert r.records == len(values)
        if not values:
            assert (r.median_lag_days, r.p90_lag_days, r.max_lag_days) == (0, 0, 0)
            continue
        assert r.max_lag_days == values[-1]
        n = len(values)
        for q, v in ((0.5, r.median_lag_days), (0.9, r.p90_lag_days)):
            at_most = sum(1 for x in values if x <= v)
            below = sum(1 for x in values if x < v)
            # v is a value whose rank brackets q * n within the sketch's error
            assert below <= q * n + n / 10000 + 1 and at_most >= q * n - n / 10000 - 1
