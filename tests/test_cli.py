"""The command line lists every job that takes an input folder."""

from __future__ import annotations

from rollcall.__main__ import _job_names, main


def test_list_names_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("unit_staff_report", "monthly_staff_reports", "late_entries"):
        assert name in out
    assert "streaming_activity_counts" not in _job_names()
