"""Report output: one root per agency, one ``period=YYYY-MM`` partition per month.

Writes use dynamic partition overwrite: a run replaces its own month and
leaves every other month's files untouched.  Spark stages the new files in a
hidden ``.spark-staging-*`` folder and moves them into place only when the
job commits, so a stopped or failed run leaves no visible partial partition,
and rerunning a month gives the same contents as running it once.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

PERIOD = "period"
MONTH_IN_HEADER = re.compile(r"\b[A-Z][a-z]{2}-[0-9]{4}\b")


def write_report(report: DataFrame, root: str, period_label: str, fmt: str = "parquet") -> None:
    """Write ``report`` as partition ``period=period_label`` of ``root``, replacing only it.

    A dynamic overwrite leaves a month alone for which there are no rows, so an
    empty report is then written over the month itself.
    """
    if PERIOD in report.columns:
        raise ValueError(f"report already has a {PERIOD!r} column")
    counted = Observation()
    (
        report.observe(counted, F.count(F.lit(1)).alias("rows"))
        .withColumn(PERIOD, F.lit(period_label))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", "true")
        .partitionBy(PERIOD)
        .format(fmt)
        .save(root)
    )
    if not counted.get.get("rows") and report.isEmpty():
        report.limit(0).write.mode("overwrite").option("header", "true").format(fmt).save(_month(root, period_label))


def _month(root: str, period_label: str) -> str:
    return f"{root.rstrip('/')}/{PERIOD}={period_label}"


def read_reports(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """All written months of one agency, with ``period`` as a string column.

    Headers that name a month differ from month to month, so only the other
    columns are read; ``read_report`` gives a month with all of its columns.
    """
    df = spark.read.format(fmt).option("header", "true").option("basePath", root).load(root)
    lasting = [F.col(f"`{c}`") for c in df.columns if c != PERIOD and not MONTH_IN_HEADER.search(c)]
    return df.select(*lasting, F.col(PERIOD).cast("string"))


def read_report(spark: SparkSession, root: str, period_label: str, fmt: str = "parquet") -> DataFrame:
    """One month of one agency, under its own headers."""
    return spark.read.format(fmt).option("header", "true").load(_month(root, period_label))
