"""How long people go without activity over a series of reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def idle_streaks(reports: DataFrame) -> DataFrame:
    """Per e-mail, its idle periods, longest and current streak and last active period.

    ``reports`` has ``period`` (labels in time order), ``email`` and
    ``zero_entries``; rows of one e-mail and period agree.  A person's periods are
    few, so they are brought together as one text with a 1 for each idle period.
    """
    periods = F.sort_array(F.collect_set(F.struct("period", "zero_entries")))
    person = reports.groupBy("email").agg(periods.alias("periods"), F.max(F.expr("if(zero_entries, NULL, period)")).alias("last_active_period"))
    marked = person.select("email", "last_active_period", F.expr("array_join(transform(periods, p -> if(p.zero_entries, '1', '0')), '')").alias("idle"))
    return marked.selectExpr(
        "email",
        "CAST(length(replace(idle, '0', '')) AS BIGINT) AS idle_periods",
        "CAST(array_max(transform(split(idle, '0'), s -> length(s))) AS BIGINT) AS longest_streak",
        "CAST(length(regexp_extract(idle, '1*$', 0)) AS BIGINT) AS current_streak",
        "last_active_period",
    )
