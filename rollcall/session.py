"""Session settings and the shared working folder.

Intermediate tables and streaming checkpoints go under the folder the cluster
names in ``spark.checkpoint.dir``, which every executor can reach.  It is read
from the session; only a session without one (a laptop or a test) gets a fresh
local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job expects: adaptive execution (partition coalescing,
# skew-join splitting, and broadcast joins chosen from measured shuffle sizes),
# UTC session time and dynamic partition overwrite.  The planner's own
# estimate-based broadcast is off: a side is broadcast only when a job has
# proven its size or adaptive execution has measured it.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "rollcall", conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, "spark.ui.showConsoleProgress": "false", **(conf or {})}
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one only if none is set."""
    current = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors can reach")
        current = tempfile.mkdtemp(prefix="rollcall-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint folder for one job's own files."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/rollcall/{purpose}/{uuid.uuid4().hex}"
