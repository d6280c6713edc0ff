"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """For each id in ``links`` (columns ``a`` and ``b``), the least id it is linked to, as ``_class``.

    Every round takes the least class among the neighbours and then the class of
    that class, so a chain of n links needs about log n rounds.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    classes = stored(both.groupBy(F.col("a").alias("_id")).agg(F.min("b").alias("b")).select("_id", F.least("_id", "b").alias("_class")), "classes")
    while True:
        heard = both.join(classes.withColumnRenamed("_id", "b"), "b").groupBy(F.col("a").alias("_id")).agg(F.min("_class").alias("_heard"))
        lower = classes.join(heard, "_id").select("_id", F.least("_class", "_heard").alias("_next"), F.col("_class").alias("_old"))
        jump = classes.select(F.col("_id").alias("_next"), F.col("_class").alias("_further"))
        following = stored(lower.join(jump, "_next").select("_id", F.least("_next", "_further").alias("_class"), "_old"), "classes")
        classes = following.select("_id", "_class")
        if following.where("_class < _old").isEmpty():
            return classes
