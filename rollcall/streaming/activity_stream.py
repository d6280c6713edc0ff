"""Activity counts maintained while record and collaborator exports arrive as files.

Records and collaborations arrive in any order: a collaboration may come before or
after its parent record, and a record may be exported again later.  So each
micro-batch is only reduced: to one row per record and person, with the number of
rows and how many of them were created and modified in the window.  These rows
are written as the batch's own part (``batch=<n>``), which is replaced if the batch
is run again after a stop, so no row is lost or counted twice.

The counts follow from the parts: their sums per record and person are what
``operators.counts`` computes from whole exports.  Collaborator names are resolved
against the user directory, read once as a static table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.dates import in_window
from rollcall.operators.counts import KEY, activity_counts, dated_credits
from rollcall.operators.joins import resolve_collaborator_email, user_directory
from rollcall.sources.tables import SCHEMAS
from rollcall.specs import METRICS, Period

PART_SCHEMA = "module int, record_id long, role string, email string, n long, a long, b long, batch long"


def read_export_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one export table with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def activity_events(records: DataFrame, collaborators: DataFrame, directory: DataFrame, period: Period) -> DataFrame:
    """One event per record for its reporter and per credited collaboration."""
    own = records.select(
        *KEY,
        F.lit("reporter").alias("role"),
        F.col("reported_by_email").alias("email"),
        in_window("created", period.lo, period.hi).cast("long").alias("a"),
        in_window("modified", period.lo, period.hi).cast("long").alias("b"),
    )
    credited = resolve_collaborator_email(collaborators.select(*KEY, "user"), directory).where("email IS NOT NULL")
    none = F.lit(0).cast("long")
    return own.unionByName(credited.select(*KEY, F.lit("collaborator").alias("role"), "email", none.alias("a"), none.alias("b")))


def start_activity_stream(
    spark: SparkSession,
    records_path: str,
    collaborators_path: str,
    users: DataFrame,
    work: str,
    period: Period,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming job; its checkpoint and parts live under ``work``."""
    records = read_export_stream(spark, records_path, "module_records", max_files_per_trigger)
    collaborators = read_export_stream(spark, collaborators_path, "module_collaborators", max_files_per_trigger)
    events = activity_events(records, collaborators, user_directory(users), period)

    def write_batch(batch: DataFrame, number: int) -> None:
        reduced = batch.groupBy(*KEY, "role", "email").agg(F.count("*").alias("n"), F.sum("a").alias("a"), F.sum("b").alias("b"))
        reduced.write.mode("overwrite").parquet(f"{work}/parts/batch={number}")

    writer = events.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{work}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def final_counts(spark: SparkSession, work: str) -> DataFrame:
    """The six counts per (module, email) after all parts written so far."""
    parts = spark.read.schema(PART_SCHEMA).parquet(f"{work}/parts")
    own = parts.where("role = 'reporter'")
    stats = own.where("record_id IS NOT NULL").groupBy(*KEY).agg(F.sum("n").alias("n"), F.sum("a").alias("a"), F.sum("b").alias("b"))
    credits = parts.where("role = 'collaborator'").groupBy(*KEY, "email").agg(F.sum("n").alias("m"))
    # A row without a record id counts nothing, but its person is listed.
    created = own.where("email IS NOT NULL").selectExpr(
        "module", "email", *[f"if(record_id IS NULL, 0L, {value}) AS {metric}" for value, metric in (("a", "created"), ("b", "modified"), ("n", "created_ytd"))]
    )
    contributions = created.unionByName(dated_credits(credits, stats).drop("record_id"), allowMissingColumns=True)
    return activity_counts(contributions.fillna(0, METRICS))


def run_to_completion(
    spark: SparkSession,
    records_path: str,
    collaborators_path: str,
    users: DataFrame,
    work: str,
    period: Period,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every file now present, then write and return the final counts table."""
    q = start_activity_stream(
        spark, records_path, collaborators_path, users, work, period, max_files_per_trigger, available_now=True
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"activity stream failed: {q.exception()}")
    final_counts(spark, work).write.mode("overwrite").parquet(f"{work}/counts")
    return spark.read.parquet(f"{work}/counts")
