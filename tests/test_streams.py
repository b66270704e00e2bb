"""Streams equal their batch jobs, also when stopped and restarted from the checkpoint."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from clinicflow.plans.changes import booking_notifications
from clinicflow.sources.schemas import SCHEMAS
from clinicflow.sources.tables import open_tables, read_table
from clinicflow.streaming import jobs as streams
from tests.oracle import rows_of


def _split(spark, data_dir, name, parts):
    """Write a table as `parts` files that keep the stored row order; return the folder and the files."""
    df = read_table(spark, data_dir, name).withColumn("_n", F.monotonically_increasing_id())
    base = tempfile.mkdtemp(prefix="clinicflow-stream-src-")
    df.repartitionByRange(parts, "_n").sortWithinPartitions("_n").drop("_n").write.parquet(f"{base}/all")
    files = sorted(glob.glob(f"{base}/all/part-*.parquet"))
    return base, files


def _two_phase(spark, data_dir, name, start, read_back, parts=4):
    """Run `start` on the first half of the parts, then on all of them with the same checkpoint."""
    base, files = _split(spark, data_dir, name, parts)
    src = f"{base}/src"
    os.makedirs(src)
    half = len(files) // 2
    for f in files[:half]:
        shutil.copy(f, src)
    out, ckpt = f"{base}/out", f"{base}/ckpt"
    start(src, out, ckpt).awaitTermination()
    for f in files[half:]:
        shutil.copy(f, src)
    start(src, out, ckpt).awaitTermination()
    return read_back(out)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_notification_stream_restarts_to_the_batch_result(spark, folder):
    got = _two_phase(spark, folder, "appointments",
                     lambda s, o, c: streams.start_notification_stream(spark, s, o, c, files_per_batch=1),
                     lambda o: spark.read.parquet(o).select("appointment_id", "recipient", "user_id", "message",
                                                            "is_read", "created_at"))
    want = booking_notifications(open_tables(spark, folder))
    assert rows_of(got) == rows_of(want)


def test_state_forgets_keys_but_late_copies_are_dropped(spark):
    """Made-up audit rows, each file a batch: copies come back after their keys have left the state."""
    at = [dt.datetime(2024, 1, 31, 23), dt.datetime(2024, 2, 1), dt.datetime(2090, 5, 5)]
    rows = [(i, "users", "UPDATE", None, at[i % 3], "{}") for i in range(30)]
    base = tempfile.mkdtemp(prefix="clinicflow-stream-src-")
    src, out, ckpt = f"{base}/src", f"{base}/out", f"{base}/ckpt"
    left = []
    for part in (rows[:20], rows[10:25], rows[:5], rows[20:] + rows[29:]):
        spark.createDataFrame(part, SCHEMAS["audit_logs_all"]).coalesce(1).write.mode("append").parquet(src)
        q = streams.start_audit_stream(spark, src, out, ckpt, memory="0 seconds")
        q.awaitTermination()
        left.append(q.lastProgress["stateOperators"][0]["numRowsTotal"])
    got = [(r.id, r.month) for r in spark.read.parquet(out).collect()]
    assert sorted(got) == [(i, f"{at[i % 3]:%Y_%m}") for i in range(30)]
    assert max(left) <= 20 and left[-1] <= 10


def test_state_holds_one_key_for_both_messages_and_late_copies_are_dropped(spark):
    """Made-up visits, each file a batch: copies come back in the same file and after their keys have left the state."""
    at = [dt.datetime(2024, 1, 31, 23), None, dt.datetime(2090, 5, 5)]
    rows = [(i * 70_000, f"p{i}", None if i == 7 else "d", at[0], 30, "scheduled", None, at[i % 3], None) for i in range(30)]
    base = tempfile.mkdtemp(prefix="clinicflow-stream-src-")
    src, out, ckpt = f"{base}/src", f"{base}/out", f"{base}/ckpt"
    taken = []
    for part in (rows[:20] + rows[:3], rows[10:25], rows[:5], rows[20:] + rows[29:]):
        spark.createDataFrame(part, SCHEMAS["appointments"]).coalesce(1).write.mode("append").parquet(src)
        q = streams.start_notification_stream(spark, src, out, ckpt, memory="0 seconds")
        q.awaitTermination()
        taken.append(max(p["stateOperators"][0]["numRowsTotal"] for p in q.recentProgress if p["stateOperators"]))
    want = booking_notifications(None, spark.createDataFrame(rows, SCHEMAS["appointments"]))
    assert rows_of(spark.read.parquet(out).select(*want.columns)) == rows_of(want)
    assert 0 < max(taken) <= 30


@pytest.mark.parametrize("name,run", [("audit_logs_all", streams.run_audit_stream), ("appointments", streams.run_notification_stream)])
def test_streams_of_empty_tables_are_empty(spark, name, run):
    base = tempfile.mkdtemp(prefix="clinicflow-stream-src-")
    spark.createDataFrame([], SCHEMAS[name]).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    assert run(spark, base).count() == 0


def test_unread_stream_restarts_to_the_batch_counts(spark, folder):
    got = _two_phase(spark, folder, "notifications",
                     lambda s, o, c: streams.start_unread_counts_stream(spark, s, o, c, files_per_batch=1),
                     lambda o: spark.read.parquet(o))
    n = open_tables(spark, folder).notifications
    want = n.groupBy("user_id").agg(F.count_if(F.col("is_read") == F.lit(False)).cast("bigint").alias("unread"))
    assert rows_of(got) == rows_of(want)


def test_log_stream_restarts_without_loss_or_repeats(spark, data_root):
    from clinicflow.streaming.log import latest_report
    folder = f"{data_root}/odd"
    base, files = _split(spark, folder, "write_requests", 2)
    src = f"{base}/src"
    os.makedirs(src)
    out, ckpt = f"{base}/out", f"{base}/ckpt"
    shutil.copy(files[0], src)
    streams.start_apply_requests_stream(spark, folder, src, out, ckpt, "fixture-key", files_per_batch=1).awaitTermination()
    shutil.copy(files[1], src)
    streams.start_apply_requests_stream(spark, folder, src, out, ckpt, "fixture-key", files_per_batch=1).awaitTermination()
    report = latest_report(spark, out)
    stored = open_tables(spark, folder).write_requests
    assert report.count() == stored.count()
    assert report.select("seq").distinct().count() == stored.count()
    # The second batch built on the first: its users snapshot holds the first batch's registrations.
    versions = sorted(d for d in os.listdir(out) if d.startswith("v"))
    assert versions == ["v0", "v1"]
    first = spark.read.parquet(f"{out}/v0/users.parquet").count()
    second = spark.read.parquet(f"{out}/v1/users.parquet").count()
    assert second >= first
