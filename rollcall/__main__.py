"""Command line: ``python -m rollcall {monthly,job,list} ...``."""

from __future__ import annotations

import argparse
import inspect
import sys

from rollcall.specs import Period

# Jobs that need more than the input folder and a run date.
_NOT_FROM_CLI = {"streaming_activity_counts", "workbook_scan"}


def _job_names() -> dict[str, object]:
    from rollcall.plans import jobs

    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__ or name in _NOT_FROM_CLI:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rollcall", description="Roster-based staff activity reports on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    m = sub.add_parser("monthly", help="write both agency reports for one month")
    m.add_argument("--inputs", required=True, help="folder holding the input tables")
    m.add_argument("--output", required=True, help="root folder; reports go to <output>/unit and <output>/name")
    m.add_argument("--as-of", help="run date (YYYY-MM-DD); default today")
    m.add_argument("--cutoff-day", type=int, default=10, help="day of the run month closing the window")

    j = sub.add_parser("job", help="run one named job")
    j.add_argument("name")
    j.add_argument("--inputs", required=True)
    j.add_argument("--as-of", help="run date (YYYY-MM-DD) for jobs that take one")
    j.add_argument("--show", type=int, default=0, help="print this many rows")
    j.add_argument("--write", help="write the result as Parquet to this folder")
    j.add_argument("--explain", action="store_true", help="print the formatted plan of the result instead of showing it (jobs that write files still write)")

    sub.add_parser("list", help="list the named jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(_job_names().items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0

    from rollcall.session import build_session

    spark = build_session()
    if args.command == "monthly":
        from rollcall.plans.reports import monthly_staff_reports

        period = Period.of(args.as_of, args.cutoff_day) if args.as_of else Period.today(args.cutoff_day)
        roots = {"unit": f"{args.output.rstrip('/')}/unit", "name": f"{args.output.rstrip('/')}/name"}
        monthly_staff_reports(spark, args.inputs, roots, period).show(truncate=False)
        return 0

    fns = _job_names()
    if args.name not in fns:
        print(f"unknown job {args.name!r}; see 'python -m rollcall list'", file=sys.stderr)
        return 2
    fn = fns[args.name]
    kwargs = {}
    if "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of or Period.today()
    df = fn(spark, args.inputs, **kwargs)
    if args.explain:
        df.explain("formatted")
        return 0
    if args.write:
        df.write.mode("overwrite").parquet(args.write)
    if args.show or not args.write:
        df.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
