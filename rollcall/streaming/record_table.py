"""The current version of every record, kept while overlapping exports arrive.

Each micro-batch of arriving files is reduced to one row per record and written as
its own part, ``arrived/batch=<n>``.  Every ``MERGE_EVERY`` batches, the parts since
the last merge and the table merged then become the next merged table,
``merged/upto=<n>``, so reading the table costs one merge and a few parts, and a
batch costs only its own rows.

Every folder's name and rows follow from the batch number.  A batch that is stopped
midway is run again from the checkpoint and writes the same folders anew, so no
record is lost, out of date or counted twice.  Merged tables are never changed after
their batch; older ones may be removed once no job reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rollcall.operators.versions import current_versions
from rollcall.sources.tables import SCHEMAS
from rollcall.streaming.activity_stream import read_export_stream

MERGE_EVERY = 16
PART_SCHEMA = T.StructType([*SCHEMAS["module_records"], T.StructField("batch", T.LongType())])


def _candidates(spark: SparkSession, root: str, upto: int, merge_every: int) -> DataFrame:
    """Rows that hold each record's current version after batch ``upto``."""
    merged = upto // merge_every * merge_every - 1
    arrived = spark.read.schema(PART_SCHEMA).parquet(f"{root}/arrived")
    parts = arrived.where((F.col("batch") > merged) & (F.col("batch") <= upto)).drop("batch")
    if merged < 0:
        return parts
    return spark.read.schema(SCHEMAS["module_records"]).parquet(f"{root}/merged/upto={merged}").unionByName(parts)


def merge_batch(batch: DataFrame, number: int, root: str, merge_every: int = MERGE_EVERY) -> None:
    """Adds one micro-batch of records to the table under ``root``."""
    current_versions(batch).write.mode("overwrite").parquet(f"{root}/arrived/batch={number}")
    if (number + 1) % merge_every == 0:
        table = current_versions(_candidates(batch.sparkSession, root, number, merge_every))
        table.write.mode("overwrite").parquet(f"{root}/merged/upto={number}")


def start_record_merge(
    spark: SparkSession, arriving: str, root: str, max_files_per_trigger: int | None = None, available_now: bool = True, merge_every: int = MERGE_EVERY
) -> StreamingQuery:
    """Starts the job on the folder that export files arrive in; the table and its checkpoint lie under ``root``."""
    records = read_export_stream(spark, arriving, "module_records", max_files_per_trigger)
    writer = records.writeStream.foreachBatch(lambda batch, number: merge_batch(batch, number, root, merge_every))
    writer = writer.option("checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")).start()


def current_records(spark: SparkSession, root: str, merge_every: int = MERGE_EVERY) -> DataFrame:
    """The table under ``root`` after the last batch: one row per record."""
    last = spark.read.parquet(f"{root}/arrived").agg(F.max("batch")).first()[0]
    return current_versions(_candidates(spark, root, -1 if last is None else int(last), merge_every))
