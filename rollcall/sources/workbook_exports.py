"""The jobs' inputs straight from the original workbooks.

Staff lists, users and module exports arrive as spreadsheet files.
``store_workbook_inputs`` decodes them once, in parallel, and stores them as the
input tables that every job reads, so a report does not parse a sheet again each
time it needs its rows.

The folder holds:

* ``staff.xlsx``: a sheet per roster, each below a title row;
* ``modules.xlsx``: the module catalog;
* ``users/*.xlsx``: the user directory, in as many files as it needs;
* ``modules/<module>/*.xlsx``: a module's own export, in as many files as it needs.
  The sheet of its records is named by its label, that of their collaborators
  ``Collaborators``; both hold the record id in the column the catalog names.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.sources.catalog import ModuleSpec, load_modules
from rollcall.sources.tables import SCHEMAS
from rollcall.sources.workbook import read_workbooks

UNIT_HEADERS = {"unit_no": "UNIT #", "job_class": "JOB CLASS", "name": "NAME", "e_mail": "E-MAIL"}
NAME_HEADERS = {"last_name": "Last Name", "first_name": "First Name", "email_address": "Email Address"}
CATALOG_SHEET = "Modules"
USER_SHEET = "User Data"
UNIT_SHEET = "Unit Staff List"
NAME_SHEET = "Name Staff List"
COLLABORATOR_SHEET = "Collaborators"


def read_sheet(spark: SparkSession, paths: str, sheet: str, schema: T.StructType, headers: Mapping[str, str] | None = None, header_row: int = 0) -> DataFrame:
    """A sheet under the working names of ``schema``; ``headers`` gives the sheet's own names where they differ."""
    headers = headers or {}
    named = T.StructType([T.StructField(headers.get(f.name, f.name), f.dataType) for f in schema])
    return read_workbooks(spark, paths, sheet, named, header_row).toDF(*schema.names)


def read_module_exports(spark: SparkSession, root: str, modules: tuple[ModuleSpec, ...]) -> tuple[DataFrame, DataFrame]:
    """Records and collaborators of all modules, each from its own workbooks, as two tables tagged by module."""

    def table(name: str, sheet_of: Mapping[int, str]) -> DataFrame:
        columns = T.StructType([f for f in SCHEMAS[name] if f.name != "module"])
        exports = []
        for spec in modules:
            if not spec.id_column:
                raise ValueError(f"the catalog names no id column for module {spec.module}")
            rows = read_sheet(spark, f"{root}/modules/{spec.module}/*.xlsx", sheet_of[spec.module], columns, {"record_id": spec.id_column})
            exports.append(rows.withColumn("module", F.lit(spec.module)).select(*SCHEMAS[name].names))
        return reduce(DataFrame.unionByName, exports) if exports else spark.createDataFrame([], SCHEMAS[name])

    records = table("module_records", {spec.module: spec.label for spec in modules})
    return records, table("module_collaborators", dict.fromkeys([spec.module for spec in modules], COLLABORATOR_SHEET))


def store_workbook_inputs(spark: SparkSession, workbooks: str, root: str) -> None:
    """Writes every input table of the folder ``workbooks`` as ``<name>.parquet`` under ``root``.

    A missing sheet or column stops the job with an error that names it.
    """
    workbooks, root = workbooks.rstrip("/"), root.rstrip("/")
    catalog = read_sheet(spark, f"{workbooks}/modules.xlsx", CATALOG_SHEET, SCHEMAS["module_catalog"])
    records, collaborators = read_module_exports(spark, workbooks, load_modules(catalog))
    tables = {
        "module_catalog": catalog,
        "user_export": read_sheet(spark, f"{workbooks}/users/*.xlsx", USER_SHEET, SCHEMAS["user_export"]),
        "unit_staff_sheet": read_sheet(spark, f"{workbooks}/staff.xlsx", UNIT_SHEET, SCHEMAS["unit_staff_sheet"], UNIT_HEADERS, header_row=1),
        "name_staff_sheet": read_sheet(spark, f"{workbooks}/staff.xlsx", NAME_SHEET, SCHEMAS["name_staff_sheet"], NAME_HEADERS, header_row=1),
        "module_records": records,
        "module_collaborators": collaborators,
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{root}/{name}.parquet")
