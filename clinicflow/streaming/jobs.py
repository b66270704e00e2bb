"""Structured Streaming versions of the change-driven jobs.

Each job has a `start_*` function that builds and starts the streaming query
(the caller owns sink, checkpoint and trigger), and a `run_*` function that
drains the available input with `trigger(availableNow=True)` into a fresh sink
under the session checkpoint folder and returns the sink read back. Sinks are
exactly-once: file sinks commit through their metadata log, and the
foreachBatch sinks overwrite per batch, so a replayed batch after a restart
writes the same files again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clinicflow.config import AS_OF
from clinicflow.plans.audit import AUDIT_COLUMNS, audit_month
from clinicflow.plans.changes import booking_notifications
from clinicflow.plans.requests import judged_requests
from clinicflow.sources.schemas import SCHEMAS
from clinicflow.sources.sinks import write_snapshot
from clinicflow.streaming.common import run_dirs, source_path, stream_table
from clinicflow.streaming.once import MEMORY, file_once


# ---------------------------------------------------------------- audit

def start_audit_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True, memory: str = MEMORY) -> StreamingQuery:
    """Stream audit rows into monthly partitions, one copy per (id, changed_at).

    A late row of any age is filed under its own month. State holds the keys of the last `memory` only; an older
    row is compared with what its month holds already.
    """
    rows = stream_table(spark, source, "audit_logs_all", files_per_batch).select("*", audit_month().alias("month"))
    w = file_once(rows, ["id", "changed_at"], "changed_at", "month", sink, memory).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def run_audit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ckpt = run_dirs(spark, "audit")
    start_audit_stream(spark, source_path(data_dir, "audit_logs_all"), sink, ckpt).awaitTermination()
    return spark.read.schema(T.StructType([*SCHEMAS["audit_logs_all"], T.StructField("month", T.StringType())])).parquet(
        sink).select(*AUDIT_COLUMNS, "month")


# ---------------------------------------------------------------- booking notifications

def start_notification_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                              files_per_batch: int | None = None, available_now: bool = True, memory: str = MEMORY) -> StreamingQuery:
    """Emit the two booking messages of each appointment id once, to an append-only sink.

    Messages are filed by blocks of a million appointment ids, where a copy that arrives after `memory` is found.
    """
    block = F.floor(F.col("appointment_id") / 1_000_000)

    def messages(new: DataFrame) -> DataFrame:
        return booking_notifications(None, new.withColumnRenamed("appointment_id", "id")).withColumn("block", block)

    # Copies are dropped before the messages are made: one short row an appointment is shuffled and kept in the state.
    a = stream_table(spark, source, "appointments", files_per_batch).select(
        F.col("id").alias("appointment_id"), "patient_id", "doctor_id", "appointment_time", "created_at").withColumn("block", block)
    w = file_once(a, ["appointment_id"], "created_at", "block", sink, memory, messages).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def run_notification_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ckpt = run_dirs(spark, "notifications")
    start_notification_stream(spark, source_path(data_dir, "appointments"), sink, ckpt).awaitTermination()
    return spark.read.schema("appointment_id long, recipient string, user_id string, message string, is_read boolean, "
                             "created_at timestamp_ntz").parquet(sink).select(
        "appointment_id", "recipient", "user_id", "message", "is_read", "created_at")


# ---------------------------------------------------------------- unread counts

def start_unread_counts_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                               files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Running unread count per user; each batch replaces the sink with the full current counts."""
    n = stream_table(spark, source, "notifications", files_per_batch).dropDuplicates(["id"])
    counts = n.groupBy("user_id").agg(F.count_if(F.col("is_read") == F.lit(False)).alias("unread"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("user_id", F.col("unread").cast("bigint").alias("unread")).write.mode(
            "overwrite").parquet(sink)

    w = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(publish))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def run_unread_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ckpt = run_dirs(spark, "unread")
    start_unread_counts_stream(spark, source_path(data_dir, "notifications"), sink, ckpt).awaitTermination()
    return spark.read.parquet(sink)


# ---------------------------------------------------------------- request validation

def start_validation_stream(spark: SparkSession, source: str, accepted_sink: str, quarantine_sink: str,
                            checkpoint: str, files_per_batch: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Judge each request as it arrives; valid ones to the accepted sink, others to quarantine with a reason.

    One query writes both sinks from foreachBatch; each batch writes into its
    own batch_id folder with overwrite, so a replayed batch replaces its files
    instead of adding copies.
    """
    r = stream_table(spark, source, "write_requests", files_per_batch)
    judged = judged_requests(r)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
            f"{accepted_sink}/batch_id={batch_id}")
        batch.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            f"{quarantine_sink}/batch_id={batch_id}")
        batch.unpersist()

    w = judged.writeStream.option("checkpointLocation", checkpoint).foreachBatch(route)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def validated_from_sinks(spark: SparkSession, accepted_sink: str, quarantine_sink: str) -> DataFrame:
    """seq, route, valid, reason from the two sinks."""
    schema = SCHEMAS["write_requests"]
    with_reason = T.StructType([*schema.fields, T.StructField("reason", T.StringType())])
    ok = spark.read.schema(schema).parquet(accepted_sink).select(
        "seq", "route", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
    bad = spark.read.schema(with_reason).parquet(quarantine_sink).select(
        "seq", "route", F.lit(False).alias("valid"), "reason")
    return ok.unionByName(bad)


def run_validation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ckpt = run_dirs(spark, "validate")
    accepted, quarantined = f"{sink}/accepted", f"{sink}/quarantine"
    q = start_validation_stream(spark, source_path(data_dir, "write_requests"), accepted, quarantined, ckpt)
    q.awaitTermination()
    return validated_from_sinks(spark, accepted, quarantined)


# ---------------------------------------------------------------- whole log

def start_apply_requests_stream(spark: SparkSession, data_dir: str, source: str, out_dir: str, checkpoint: str,
                                key: str, as_of: dt.datetime = AS_OF, files_per_batch: int | None = None,
                                available_now: bool = True) -> StreamingQuery:
    """Apply the write-request log micro-batch by micro-batch to the clinic tables.

    Each batch reads every table in its newest version, applies its requests in seq order, and
    writes new versions of the tables that they change.
    """
    from clinicflow.streaming.log import apply_batch
    r = stream_table(spark, source, "write_requests", files_per_batch)
    w = r.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: apply_batch(spark, data_dir, out_dir, batch, batch_id, key, as_of))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def run_apply_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinicflow.config import encryption_key
    from clinicflow.streaming.log import latest_report
    sink, ckpt = run_dirs(spark, "apply")
    q = start_apply_requests_stream(spark, data_dir, source_path(data_dir, "write_requests"), sink, ckpt,
                                    encryption_key(spark))
    q.awaitTermination()
    return latest_report(spark, sink)


# ---------------------------------------------------------------- appointment patches

def start_patch_stream(spark: SparkSession, data_dir: str, source: str, out_dir: str, checkpoint: str,
                       as_of: dt.datetime = AS_OF, files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Apply appointment patches as they arrive, each on the calendar that all earlier ones left.

    `source` holds requests in files that arrive in seq order. Where they are cut into
    micro-batches changes no outcome.
    """
    from clinicflow.streaming.log import patch_batch
    r = stream_table(spark, source, "write_requests", files_per_batch)
    w = r.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: patch_batch(spark, data_dir, out_dir, batch, batch_id, as_of))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def run_patch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all patches of the desk log; writes the new calendar and returns one row per patch."""
    from clinicflow.streaming.log import latest_report, patched_calendar
    sink, ckpt = run_dirs(spark, "patch")
    start_patch_stream(spark, data_dir, source_path(data_dir, "desk_requests"), sink, ckpt).awaitTermination()
    write_snapshot(patched_calendar(spark, data_dir, sink), f"{sink}/appointments.parquet")
    return latest_report(spark, sink)
