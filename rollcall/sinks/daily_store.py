"""The stored table of daily activity counts, one partition per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "day date, module int, email string, created long, modified long, collab_created long, collab_modified long, month string"


def read_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """All stored days; a range of ``day`` reads only its months if ``month`` is filtered too."""
    return spark.read.schema(SCHEMA).parquet(root).where("day IS NOT NULL")


def write_daily_counts(counts: DataFrame, root: str, stored_months: list[str] | None = None) -> None:
    """Replaces the months of ``counts`` in the table under ``root``; other months stay.

    To count everything anew, name the ``stored_months``: those that have no rows
    any more are then emptied.  A month keeps a row without a day, so that it can
    be emptied by writing it.
    """
    rows = counts.withColumn("month", F.date_format("day", "yyyy-MM"))
    if stored_months:
        blank = counts.sparkSession.createDataFrame([(month,) for month in stored_months], "month string")
        rows = rows.unionByName(blank, allowMissingColumns=True)
    # One writer per month and slice of people, so that files stay few and no month goes through one task.
    spread = rows.repartition("month", F.pmod(F.xxhash64("email"), F.lit(16)))
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(root)


def stored_months(spark: SparkSession, root: str) -> list[str]:
    """The months that the table under ``root`` holds."""
    return [row["month"] for row in spark.read.schema(SCHEMA).parquet(root).select("month").distinct().collect()]
