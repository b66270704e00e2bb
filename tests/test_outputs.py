"""Jobs that write: snapshots replace on rerun, schemas are enforced, encryption round-trips."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from clinicflow import jobs
from clinicflow.operators.materialize import materialize
from clinicflow.plans import quality
from clinicflow.sources.schemas import TABLES
from clinicflow.sources.tables import SchemaMismatch, open_tables
from tests.fixtures import clinic_dir, user


def test_load_tables_writes_copy_free_snapshots_and_rerun_replaces(spark, data_root):
    src = f"{data_root}/odd"
    out = tempfile.mkdtemp(prefix="clinicflow-load-")
    first = {r["table_name"]: (r["rows_read"], r["rows_kept"]) for r in jobs.load_tables(spark, src, out).collect()}
    again = {r["table_name"]: (r["rows_read"], r["rows_kept"]) for r in jobs.load_tables(spark, src, out).collect()}
    assert first == again
    assert set(first) == set(TABLES)
    for name, (read, kept) in first.items():
        assert kept <= read
        assert spark.read.parquet(f"{out}/{name}.parquet").count() == kept
    a = spark.read.parquet(f"{out}/appointments.parquet")
    assert a.count() == a.select("id").distinct().count()


def test_load_tables_fails_on_a_schema_mismatch(spark, data_root):
    src = tempfile.mkdtemp(prefix="clinicflow-bad-")
    for name in TABLES:
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", f"{src}/{name}.parquet")
    os.remove(f"{src}/files.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/files.parquet").withColumn(
        "id", F.col("id").cast("string")).coalesce(1).write.parquet(f"{src}/files.parquet")
    out = tempfile.mkdtemp(prefix="clinicflow-load-")
    with pytest.raises(SchemaMismatch):
        jobs.load_tables(spark, src, out)
    assert not os.path.exists(f"{out}/users.parquet")


def test_audit_monthly_sink_is_partitioned_and_rerun_adds_nothing(spark, sf001):
    out = tempfile.mkdtemp(prefix="clinicflow-audit-")
    jobs.audit_monthly_sink(spark, sf001, out)
    jobs.audit_monthly_sink(spark, sf001, out)
    months = [d for d in os.listdir(out) if d.startswith("month=")]
    assert months and all(len(m) == len("month=2023_01") for m in months)
    back = spark.read.parquet(out)
    assert back.count() == back.select("id", "changed_at").distinct().count()
    assert back.filter(F.date_format("changed_at", "yyyy_MM") != F.col("month")).count() == 0


def test_quality_report_quarantines_offending_rows(spark, data_root):
    src = f"{data_root}/odd"
    out = tempfile.mkdtemp(prefix="clinicflow-dq-")
    report = jobs.data_quality_report(spark, src, out)
    assert report.count() > 0
    for name in ("users", "appointments"):
        raw = open_tables(spark, src).raw(name).count()
        clean = spark.read.parquet(f"{out}/clean/{name}.parquet")
        bad = spark.read.parquet(f"{out}/quarantine/{name}.parquet")
        assert clean.count() < raw and bad.count() > 0
        assert clean.join(bad.select("id"), "id", "left_semi").count() == 0


@pytest.mark.parametrize("few", [0, 100])
def test_offending_rows_are_found_without_sorting_the_table(spark, monkeypatch, few):
    monkeypatch.setattr(quality, "FEW_VALUES", few)
    visit = lambda i, patient, doctor, status="scheduled": (i, patient, doctor, dt.datetime(2024, 1, 2), 30, status, None, None, None)
    good = [visit(1, "p", "d"), visit(None, "p", "d"), visit(None, "p", "d")]
    bad = {visit(2, "p", "d"): ["unique:id"], visit(3, "gone", "d"): ["fk:patient_id"], visit(None, "gone", "d"): ["fk:patient_id"],
           visit(4, "p", "p", "odd"): ["check:same_person", "check:status"]}
    t = open_tables(spark, clinic_dir(spark, users=[user("p"), user("d")], appointments=[*good, *bad, visit(2, "p", "d")]))
    report = materialize(quality.data_quality_report(t))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        clean, quarantined = quality.split_offending(t, "appointments", report)
        for part in (clean, quarantined):
            assert "SortMergeJoin" not in part._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(repr, map(tuple, clean.collect()))) == sorted(map(repr, good))
        assert {tuple(r)[:-1]: r.reasons for r in quarantined.collect()} == bad and quarantined.count() == len(bad)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_booking_job_writes_snapshots_and_rejections(spark, sf001):
    out = tempfile.mkdtemp(prefix="clinicflow-book-")
    rep = jobs.book_and_notify(spark, sf001, out)
    n_msgs = rep.count()
    a = spark.read.parquet(f"{out}/appointments.parquet")
    n = spark.read.parquet(f"{out}/notifications.parquet")
    stored = open_tables(spark, sf001)
    assert a.count() - stored.appointments.count() == n_msgs // 2
    assert n.count() - stored.notifications.count() == n_msgs
    assert n.count() == n.select("id").distinct().count()
    assert spark.read.parquet(f"{out}/rejected/book_and_notify.parquet").filter(F.col("reason").isNull()).count() == 0


def test_process_write_requests_accounts_for_every_request(spark, sf001):
    out = tempfile.mkdtemp(prefix="clinicflow-log-")
    rep = jobs.process_write_requests(spark, sf001, out)
    t = open_tables(spark, sf001)
    assert rep.count() == t.write_requests.count()
    rejected = spark.read.parquet(f"{out}/rejected/write_requests.parquet")
    assert rejected.select("seq").distinct().count() == rep.filter(~F.col("accepted")).count()
    audit = spark.read.parquet(f"{out}/new/audit_logs_all.parquet")
    assert audit.count() == audit.select("id").distinct().count()
    assert audit.filter(F.col("row_data").contains("password_hash")).count() == 0
    assert audit.agg(F.min("id")).first()[0] > t.audit_logs_all.agg(F.max("id")).first()[0]
    assert audit.filter(F.col("changed_at") != F.lit(dt.datetime(2024, 1, 15, 12)).cast("timestamp_ntz")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_patients_stay_within_bounds(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    exact = {r["doctor_id"]: r["total_patients"] for r in jobs.doctor_stats(spark, d).collect()}
    approx = {r["doctor_id"]: r["approx_patients"] for r in jobs.approx_total_patients(spark, d).collect()}
    assert set(exact) == set(approx)
    errors = []
    for doc, n in exact.items():
        if n == 0:
            assert approx[doc] == 0
        else:
            errors.append(abs(approx[doc] - n) / n)
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_copy_free_snapshots_give_the_same_reports(spark, data_root):
    from clinicflow.plans import reports
    from tests.oracle import rows_of
    src = f"{data_root}/odd"
    out = tempfile.mkdtemp(prefix="clinicflow-load-")
    jobs.load_tables(spark, src, out)
    raw = reports.doctor_dashboard(open_tables(spark, src))
    clean = reports.doctor_dashboard(open_tables(spark, out, copy_free=True))
    assert rows_of(raw) == rows_of(clean)
    plan = clean._jdf.queryExecution().optimizedPlan().toString()
    assert "Deduplicate" not in plan and "first(" not in plan
