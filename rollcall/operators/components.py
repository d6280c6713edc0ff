"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns ``a`` and ``b``); a component is named by its least id.

    Every round, an id takes the least component among its neighbours, and then
    the component of that id, so a chain of n links takes about log n rounds.
    Each round is checkpointed, which bounds the plan and survives lost executors.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    found = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b")).select("id", F.least("id", "b").alias("component")).checkpoint()
    changed = True
    while changed:
        near = both.join(found.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = found.join(near, "id").select("id", F.least("component", "near").alias("through"), F.col("component").alias("before"))
        onward = found.select(F.col("id").alias("through"), F.col("component").alias("further"))
        step = lower.join(onward, "through").select("id", F.least("through", "further").alias("component"), "before").checkpoint()
        changed = not step.where("component < before").isEmpty()
        found = step.select("id", "component")
    return found
