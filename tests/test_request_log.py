"""The whole request log equals a one-at-a-time model across all routes, however it is cut into batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clinicflow import jobs
from clinicflow.plans.reschedule import patch_appointments
from clinicflow.sources.schemas import SCHEMAS
from clinicflow.sources.tables import open_tables
from clinicflow.streaming import jobs as streams
from clinicflow.streaming import log
from tests.oracle import rows_of


def _patches(df):
    return sorted(map(tuple, df.select("seq", "accepted", "reason", "appointment_time", "duration_minutes", "notes",
                                       "status").collect()), key=lambda r: r[0])


def test_patch_stream_does_not_depend_on_its_batches(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(log, "MERGE_EVERY", 2)
    desk = spark.read.schema(SCHEMAS["write_requests"]).parquet(f"{sf001}/desk_requests.parquet")
    top = desk.agg(F.max("seq")).first()[0]
    source, out, checkpoint = (f"{scratch}/{x}" for x in ("in", "out", "checkpoint"))
    for part in range(3):  # each part arrives after the stream has stopped, and restarts it
        desk.where((F.col("seq") * 3 / (top + 1)).cast("int") == part).coalesce(1).write.mode("append").parquet(source)
        streams.start_patch_stream(spark, sf001, source, out, checkpoint).awaitTermination()
    whole = jobs.patch_appointments_stream(spark, sf001)
    assert _patches(log.latest_report(spark, out)) == _patches(whole)
    t = open_tables(spark, sf001)
    want = patch_appointments(t.with_tables({"write_requests": desk})).tables["appointments"]
    assert rows_of(log.patched_calendar(spark, sf001, out)) == rows_of(want)
    assert whole.count() == desk.where("route = 'PATCH /appointments/:id'").count()
