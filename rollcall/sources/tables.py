"""The six input tables: declared schemas, required columns and validated reads.

Exports drift (columns are added, renamed or dropped between releases), so a
read never trusts inference alone.  ``read_input`` checks that every required
column exists under its exact name (Spark's own resolution ignores case, which
would hide a renamed header) and casts each declared column to its declared
type.  Columns the declaration does not list are dropped at the scan, so the
Parquet reader never decodes them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas of the inputs.  Required columns are those the reports
# depend on; the others are read when a job asks for them.
SCHEMAS: dict[str, T.StructType] = {
    "module_catalog": T.StructType(
        [
            T.StructField("module", T.IntegerType()),
            T.StructField("label", T.StringType()),
            T.StructField("id_column", T.StringType()),
        ]
    ),
    "user_export": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("full_name", T.StringType()),
            T.StructField("email", T.StringType()),
            T.StructField("is_active", T.IntegerType()),
            T.StructField("role", T.StringType()),
            T.StructField("unit", T.StringType()),
            T.StructField("created", T.TimestampNTZType()),
            T.StructField("last_login", T.TimestampNTZType()),
        ]
    ),
    "unit_staff_sheet": T.StructType(
        [
            T.StructField("unit_no", T.StringType()),
            T.StructField("job_class", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("e_mail", T.StringType()),
            T.StructField("fte", T.DoubleType()),
            T.StructField("start_date", T.DateType()),
            T.StructField("notes", T.StringType()),
        ]
    ),
    "name_staff_sheet": T.StructType(
        [
            T.StructField("last_name", T.StringType()),
            T.StructField("first_name", T.StringType()),
            T.StructField("email_address", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("site", T.StringType()),
        ]
    ),
    "module_records": T.StructType(
        [
            T.StructField("record_id", T.LongType()),
            T.StructField("module", T.IntegerType()),
            T.StructField("name", T.StringType()),
            T.StructField("reported_by", T.StringType()),
            T.StructField("reported_by_email", T.StringType()),
            T.StructField("unit", T.StringType()),
            T.StructField("activity_date", T.DateType()),
            T.StructField("created", T.TimestampNTZType()),
            T.StructField("modified", T.TimestampNTZType()),
            T.StructField("description", T.StringType()),
        ]
    ),
    "module_collaborators": T.StructType(
        [
            T.StructField("record_id", T.LongType()),
            T.StructField("module", T.IntegerType()),
            T.StructField("user", T.StringType()),
        ]
    ),
}

REQUIRED: dict[str, tuple[str, ...]] = {
    "module_catalog": ("module", "label"),
    "user_export": ("full_name", "email", "is_active"),
    "unit_staff_sheet": ("unit_no", "job_class", "name", "e_mail"),
    "name_staff_sheet": ("last_name", "first_name", "email_address"),
    "module_records": ("module", "record_id", "reported_by_email", "created", "modified"),
    "module_collaborators": ("module", "record_id", "user"),
}

INPUT_NAMES: tuple[str, ...] = tuple(SCHEMAS)


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


class MissingColumnsError(ValueError):
    """Raised before any work when inputs lack required columns."""

    def __init__(self, missing: dict[str, list[str]]):
        self.missing = missing
        listed = "; ".join(f"{t}: {', '.join(cols)}" for t, cols in missing.items())
        super().__init__(f"required columns missing: {listed}")


@dataclass(frozen=True)
class InputLocation:
    """Where the input tables live: ``{root}/{name}.{fmt}`` unless overridden."""

    root: str
    fmt: str = "parquet"
    overrides: tuple[tuple[str, str], ...] = ()

    def path(self, name: str) -> str:
        for key, value in self.overrides:
            if key == name:
                return value
        return f"{self.root.rstrip('/')}/{name}.{self.fmt}"


def _location(where: str | InputLocation) -> InputLocation:
    return where if isinstance(where, InputLocation) else InputLocation(where)


def raw_table(spark: SparkSession, where: str | InputLocation, name: str) -> DataFrame:
    """The table exactly as stored, every column and type as the file has them."""
    loc = _location(where)
    reader = spark.read.format(loc.fmt)
    if loc.fmt == "csv":
        reader = reader.option("header", "true").option("multiLine", "true").option("escape", '"')
    return reader.load(loc.path(name))


def missing_columns(df: DataFrame, name: str) -> list[str]:
    present = set(df.columns)
    return [c for c in REQUIRED[name] if c not in present]


def conform(df: DataFrame, name: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Project ``df`` to the declared schema of ``name`` (or a subset of it).

    A declared optional column absent from the file comes back as a typed
    null, so downstream code sees one shape whatever the export's vintage.
    """
    schema = SCHEMAS[name]
    wanted = columns or tuple(f.name for f in schema.fields)
    types = {f.name: f.dataType for f in schema.fields}
    present = set(df.columns)
    exprs = []
    for c in wanted:
        t = types[c].simpleString()
        source = quote(c) if c in present else "NULL"
        exprs.append(f"CAST({source} AS {t}) AS {quote(c)}")
    return df.selectExpr(*exprs)


def read_input(
    spark: SparkSession,
    where: str | InputLocation,
    name: str,
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """Read one input with its declared schema after checking required columns."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown input table {name!r}; expected one of {list(SCHEMAS)}")
    raw = raw_table(spark, where, name)
    missing = missing_columns(raw, name)
    if missing:
        raise MissingColumnsError({name: missing})
    return conform(raw, name, columns)


class Inputs:
    """Lazily read, validated inputs of one run; each table's files are listed once."""

    def __init__(self, spark: SparkSession, where: str | InputLocation):
        self.spark = spark
        self.where = _location(where)
        self._raw: dict[str, DataFrame] = {}
        self._cache: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = raw_table(self.spark, self.where, name)
        return self._raw[name]

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise ValueError(f"unknown input table {name!r}; expected one of {list(SCHEMAS)}")
        if name not in self._cache:
            raw = self.raw(name)
            missing = missing_columns(raw, name)
            if missing:
                raise MissingColumnsError({name: missing})
            self._cache[name] = conform(raw, name)
        return self._cache[name]

    def check(self, names: tuple[str, ...] = INPUT_NAMES) -> "Inputs":
        """Fail before any work, naming every required column missing from any input."""
        missing = {n: cols for n in names if (cols := missing_columns(self.raw(n), n))}
        if missing:
            raise MissingColumnsError(missing)
        return self

    @property
    def catalog(self) -> DataFrame:
        return self.table("module_catalog")

    @property
    def users(self) -> DataFrame:
        return self.table("user_export")

    @property
    def unit_sheet(self) -> DataFrame:
        return self.table("unit_staff_sheet")

    @property
    def name_sheet(self) -> DataFrame:
        return self.table("name_staff_sheet")

    @property
    def records(self) -> DataFrame:
        return self.table("module_records")

    @property
    def collaborators(self) -> DataFrame:
        return self.table("module_collaborators")
