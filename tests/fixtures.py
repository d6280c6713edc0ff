"""Small hand-built input tables written as a Parquet folder.

All names and e-mail addresses here are made up for the tests.
"""

from __future__ import annotations

import datetime as _dt
import tempfile

from pyspark.sql import SparkSession

from rollcall.sources.tables import SCHEMAS

LABELS = (
    "Program Activities",
    "Indirect Activities",
    "Coalitions",
    "Partnerships",
    "PSE",
    "Success Stories",
)


def ts(s: str) -> _dt.datetime:
    return _dt.datetime.fromisoformat(s)


def write_tables(spark: SparkSession, tables: dict[str, list[tuple]], root: str | None = None) -> str:
    """Write each table (rows in declared column order) as ``<root>/<name>.parquet``."""
    root = root or tempfile.mkdtemp(prefix="rollcall-fixture-")
    defaults = {
        "module_catalog": [(i, label, f"id_{i}") for i, label in enumerate(LABELS)],
        "user_export": [],
        "unit_staff_sheet": [],
        "name_staff_sheet": [],
        "module_records": [],
        "module_collaborators": [],
    }
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, defaults[name])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


def user(name, email, active=1, user_id=None):
    return (user_id, name, email, active, None, None, None, None)


def unit_row(unit, job_class, name, email):
    return (unit, job_class, name, email, None, None, None)


def name_row(first, last, email):
    return (last, first, email, None, None)


def record(module, record_id, email, created, modified):
    return (
        record_id, module, None, None, email, None, None,
        ts(created) if created else None, ts(modified) if modified else None, None,
    )


def collab(module, record_id, name):
    return (record_id, module, name)


def golden_tables() -> dict[str, list[tuple]]:
    """The golden case: run date 2022-06-15, window 2022-05-01 to 2022-06-10."""
    ada, bo, cy, di, roy = (f"{x}@example.org" for x in ("ada", "bo", "cy", "di", "roy"))
    users = [
        user("Ada Lin", ada, 1, 1),
        user("Bo Park", bo, 1, 2),
        user("Bo Park", roy, 1, 3),
        user("Cy Diaz", cy, 0, 4),
        user("Di Shah", di, 1, 5),
    ]
    unit = [
        unit_row("2", "Educator", " Ada Lin\t", ada + " "),
        unit_row("10", "Worker", "Bo Park", bo),
        unit_row(None, None, "Cy Diaz", cy),
        unit_row("State", "Admin", "Di Shah", di),
        unit_row("2", "Worker", " OPEN ", "open@example.org"),
        unit_row("2", "Worker", None, "x@example.org"),
        unit_row("2", "Worker", "Ed Wu", None),
    ]
    names = [
        name_row("Bo", "Park", " " + bo),
        name_row(None, "Roy", roy),
        name_row("Flo", "Ng", None),
        name_row("OPEN", "Slot", "open@example.org"),
    ]
    records = [
        record(0, 1, ada, "2022-05-01 00:00:00", "2022-05-02 00:00:00"),
        record(0, 2, ada, "2022-06-10 23:59:59", "2022-06-11 00:00:00"),
        record(0, 3, ada, "2022-04-30 23:59:59", "2022-05-15 00:00:00"),
        record(0, 4, cy, "2019-01-01 00:00:00", None),
        record(0, None, bo, "2022-05-05 00:00:00", "2022-05-05 00:00:00"),
        record(0, 5, None, "2022-05-05 00:00:00", "2022-05-05 00:00:00"),
        record(0, 6, "DI@example.org", "2022-05-05 00:00:00", "2022-05-05 00:00:00"),
        record(2, 1, ada, "2022-03-01 00:00:00", "2022-06-01 00:00:00"),
    ]
    collaborators = [
        collab(0, 1, "Bo Park"),
        collab(0, 1, "Bo Park"),
        collab(0, 3, "Cy Diaz"),
        collab(0, 99, "Di Shah"),
        collab(0, 5, "Ada Lin"),
        collab(0, 2, "Nobody"),
        collab(2, 1, "Bo Park"),
    ]
    return {
        "user_export": users,
        "unit_staff_sheet": unit,
        "name_staff_sheet": names,
        "module_records": records,
        "module_collaborators": collaborators,
    }
