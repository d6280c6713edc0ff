"""The streaming counts equal the batch counts, also across a stop and restart."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from rollcall.plans import jobs
from rollcall.sources.tables import read_input
from rollcall.specs import Period
from rollcall.streaming.activity_stream import final_counts, run_to_completion, start_activity_stream

from tests.fixtures import golden_tables, write_tables

PERIOD = Period.of("2022-06-15")


def _split(df, folder, files):
    """Append ``df`` to ``folder`` as ``files`` small files, each a consecutive run of rows."""
    parts = (
        df.withColumn("_row", F.monotonically_increasing_id())
        .repartitionByRange(files, "_row")
        .sortWithinPartitions("_row")
        .drop("_row")
    )
    parts.write.mode("append").parquet(folder)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_equals_batch_with_collaborators_first(spark, sf0001):
    work = tempfile.mkdtemp(prefix="rollcall-stream-")
    recs, cols = f"{work}/records", f"{work}/collaborators"
    records = read_input(spark, sf0001, "module_records")
    collaborators = read_input(spark, sf0001, "module_collaborators")
    users = read_input(spark, sf0001, "user_export")
    # collaborators arrive before any record
    _split(collaborators, cols, 4)
    spark.createDataFrame([], records.schema).write.mode("append").parquet(recs)
    first = start_activity_stream(spark, recs, cols, users, f"{work}/job", PERIOD, 2)
    first.awaitTermination()
    # stop, more files arrive, restart from the same checkpoint
    _split(records, recs, 5)
    _split(records.limit(50), recs, 1)
    got = run_to_completion(spark, recs, cols, users, f"{work}/job", PERIOD, 2)
    batch_root = tempfile.mkdtemp(prefix="rollcall-stream-batch-")
    all_records = records.unionByName(records.limit(50))
    all_records.write.parquet(f"{batch_root}/module_records.parquet")
    for name in ("module_catalog", "user_export", "unit_staff_sheet", "name_staff_sheet", "module_collaborators"):
        read_input(spark, sf0001, name).write.parquet(f"{batch_root}/{name}.parquet")
    want = jobs.activity_counts(spark, batch_root, as_of=PERIOD)
    assert _rows(got) == _rows(want)


def test_stream_replayed_batch_is_not_double_counted(spark):
    root = write_tables(spark, golden_tables())
    work = tempfile.mkdtemp(prefix="rollcall-stream-replay-")
    recs, cols = f"{work}/records", f"{work}/collaborators"
    read_input(spark, root, "module_records").write.parquet(recs)
    read_input(spark, root, "module_collaborators").write.parquet(cols)
    users = read_input(spark, root, "user_export")
    run_to_completion(spark, recs, cols, users, f"{work}/job", PERIOD)
    once = _rows(final_counts(spark, f"{work}/job"))
    # a second run with nothing new changes nothing
    again = _rows(run_to_completion(spark, recs, cols, users, f"{work}/job", PERIOD))
    assert once == again
    assert once == _rows(jobs.activity_counts(spark, root, as_of=PERIOD))


def test_current_records_survive_a_stop_in_mid_batch(spark, sf0001, monkeypatch):
    from rollcall.operators.versions import current_versions
    from rollcall.streaming import record_table

    work = tempfile.mkdtemp(prefix="rollcall-records-")
    records = read_input(spark, sf0001, "module_records")
    _split(records, f"{work}/arriving", 7)
    _split(records.limit(100), f"{work}/arriving", 1)

    written = []

    def stopped(rows):
        # The fourth merge is stopped after its batch was begun.
        written.append(rows)
        if len(written) == 4:
            raise RuntimeError("stopped on purpose")
        return current_versions(rows)

    monkeypatch.setattr(record_table, "current_versions", stopped)
    first = record_table.start_record_merge(spark, f"{work}/arriving", f"{work}/table", 1, merge_every=3)
    with pytest.raises(Exception, match="stopped on purpose"):
        first.awaitTermination()
    monkeypatch.undo()
    record_table.start_record_merge(spark, f"{work}/arriving", f"{work}/table", 1, merge_every=3).awaitTermination()
    found = record_table.current_records(spark, f"{work}/table", merge_every=3)
    assert _rows(found.na.fill("")) == _rows(current_versions(records).na.fill(""))
