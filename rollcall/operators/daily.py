"""Activity counts per calendar day, from which any window's counts are a sum."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import date_lit
from rollcall.operators.counts import KEY, collaborator_credits
from rollcall.specs import WINDOW_METRICS

# Each row once for the day it was created and once for the day it was modified.
_BY_DAY = "stack(2, to_date(created), 1L, 0L, to_date(modified), 0L, 1L) AS (day, created, modified)"


def daily_activity_counts(records: DataFrame, collaborators: DataFrame, directory: DataFrame) -> DataFrame:
    """(day, module, email) and the four counts of that day, where any is above 0.

    Records are reduced to one row per key and day and collaborations to one per
    key and person before they are joined, so copies never fan out.
    """
    known = records.where("record_id IS NOT NULL")
    own = known.where("reported_by_email IS NOT NULL").selectExpr("module", "reported_by_email AS email", _BY_DAY)
    copies = known.selectExpr(*KEY, _BY_DAY).where("day IS NOT NULL").groupBy(*KEY, "day").agg(F.sum("created").alias("created"), F.sum("modified").alias("modified"))
    credits = collaborator_credits(collaborators.where("record_id IS NOT NULL"), directory)
    shared = credits.join(copies, KEY).selectExpr("module", "email", "day", "m * created AS collab_created", "m * modified AS collab_modified")
    rows = own.where("day IS NOT NULL").unionByName(shared, allowMissingColumns=True)
    return rows.groupBy("day", "module", "email").agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in WINDOW_METRICS])


def counts_between(daily: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Per (module, email), the four counts of all days from ``first`` to ``last``."""
    days = daily.where(F.col("day").between(date_lit(first), date_lit(last)))
    return days.groupBy("module", "email").agg(*[F.sum(m).cast("bigint").alias(m) for m in WINDOW_METRICS])
