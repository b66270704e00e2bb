"""What jobs write without an output folder, key rotation, and slots and patches with extreme values."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time

from pyspark.sql import functions as F

from clinicflow import jobs
from clinicflow.config import ensure_checkpoint_dir
from clinicflow.plans import reports, reschedule, scheduling
from clinicflow.sources.tables import open_tables
from tests import models
from tests.fixtures import clinic_dir, request, user

DOC, PAT = "d0000000-0000-0000-0000-000000000001", "a0000000-0000-0000-0000-000000000001"
MORNING = dt.datetime(2024, 1, 20, 9)


def appointment(i, when, minutes):
    return (i, PAT, DOC, when, minutes, "scheduled", "first visit", MORNING, None)


def newest(spark, job, name):
    """The table `name` that the last run of `job` wrote into the session's shared folder."""
    runs = glob.glob(f"{ensure_checkpoint_dir(spark).removeprefix('file:')}/streams/{job}-*")
    return spark.read.parquet(f"{max(runs, key=os.path.getmtime)}/out/{name}.parquet")


def test_jobs_write_snapshots_and_rejections_without_a_folder(spark):
    reqs = [request(1, "DELETE /appointments/:id", "{}", DOC, "1"), request(2, "DELETE /appointments/:id", "{}", PAT, "2"),
            request(3, "DELETE /appointments/:id", "[]", None, "x")]
    d = clinic_dir(spark, users=[user(DOC, "doctor"), user(PAT)], write_requests=reqs,
                   appointments=[appointment(1, MORNING, 30), appointment(2, MORNING, 30)])
    jobs.cancel_appointments(spark, d).collect()
    assert {r.id: r.status for r in newest(spark, "cancel_appointments", "appointments").collect()} == {1: "cancelled", 2: "scheduled"}
    assert {r.seq for r in newest(spark, "cancel_appointments", "rejected/*").collect()} == {2, 3}
    jobs.validate_requests(spark, d).collect()
    assert [r.seq for r in newest(spark, "validate_requests", "quarantined_requests").collect()] == [3]


def test_audit_entries_without_a_row_are_written_apart(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    log = [(1, "users", "INSERT", None, at(1), '{"id": "u1"}'), (2, "users", "DELETE", None, at(3), '{"id": "u1"}'),
           (3, "users", "UPDATE", None, at(3), '{"id": "u1", "x": 1}'), (4, "users", "DELETE", None, at(20), '{"id": "u1"}'),
           (5, "system_settings", "UPDATE", None, at(2), '{"id": 1}'), (6, "users", "UPDATE", None, at(2), None),
           (7, "system_settings", "DELETE", None, at(2), '{"key": "K"}')]
    got = jobs.restore_audited_rows(spark, clinic_dir(spark, audit_logs_all=log)).collect()
    assert sorted((r.table_name, r.row_key, r.present, r.since) for r in got) == [
        ("system_settings", "K", False, at(2)), ("users", "u1", True, at(3))]
    assert {r.id for r in newest(spark, "restore_audited_rows", "nameless_entries").collect()} == {5, 6}


def test_far_and_endless_requests_cost_no_more_than_others(spark):
    body = '{{"patient_id": "x", "appointment_time": "{}", "duration_minutes": {}}}'
    reqs = [request(1, "POST /appointments", body.format("9998-01-01T09:00:00", 30), DOC),
            request(2, "POST /appointments", body.format("2024-01-01T09:00:00", 2_000_000_000), DOC),
            request(3, "POST /appointments", body.format("2024-01-20T09:30:00", 30), DOC),
            request(4, "POST /appointments", body.format("2024-01-20T08:30:00", 30), DOC),
            request(5, "PATCH /appointments/:id", body.format("2024-01-20T09:10:00", 30), DOC, "1"),
            request(6, "POST /appointments", body.format("2024-01-20T09:10:00", 30), None)]
    appts = [appointment(1, MORNING, 30), appointment(2, MORNING + dt.timedelta(days=1), None), appointment(3, MORNING, 0)]
    t = open_tables(spark, clinic_dir(spark, users=[user(DOC, "doctor")], appointments=appts, write_requests=reqs))
    began = time.monotonic()
    got = {r.seq: r.conflicts for r in scheduling.slot_conflicts(t).select("seq", "conflicts").collect()}
    assert got == {1: 1, 2: 2, 3: 0, 4: 0, 5: 0, 6: 0}
    assert time.monotonic() - began < 60


def test_patches_with_zero_text_bad_times_and_negative_lengths(spark):
    patch = lambda seq, i, body: request(seq, "PATCH /appointments/:id", body, DOC, str(i))
    reqs = [patch(1, 1, '{"notes": "0"}'), patch(2, 1, '{"notes": 0}'), patch(3, 1, '{"appointment_time": "next Tuesday"}'),
            patch(4, 1, '{"appointment_time": "2024-01-22T09:00:00", "duration_minutes": -5}'),
            patch(5, 2, '{"appointment_time": "2024-01-22T09:00:00"}')]
    d = clinic_dir(spark, users=[user(DOC, "doctor"), user(PAT)], write_requests=reqs,
                   appointments=[appointment(1, MORNING, 30), appointment(2, MORNING + dt.timedelta(hours=3), 30)])
    got = {r.seq: (r.reason, r.notes) for r in reschedule.patch_appointments(open_tables(spark, d)).report.collect()}
    assert got == {1: (None, "0"), 2: (None, "0"), 3: ("bad_time", None), 4: ("bad_duration", None), 5: (None, "first visit")}
    assert {k: v[0] for k, v in models.model_patches(d).items()} == {k: v[0] for k, v in got.items()}


def test_patches_leave_a_null_status_alone(spark):
    reqs = [request(1, "PATCH /appointments/:id", '{"notes": "first", "notes": "last"}', DOC, "1"),
            request(2, "PATCH /appointments/:id", '{"status": "gone"}', DOC, "1"), request(3, "PATCH /appointments/:id", "{}", DOC, "1\n")]
    d = clinic_dir(spark, users=[user(DOC, "doctor"), user(PAT)], write_requests=reqs,
                   appointments=[(1, PAT, DOC, MORNING, 30, None, "first visit", MORNING, None)])
    got = {r.seq: (r.reason, r.notes, r.status) for r in reschedule.patch_appointments(open_tables(spark, d)).report.collect()}
    assert got == {1: (None, "last", None), 2: ("bad_status", None, None), 3: ("not_found", None, None)}


def test_dashboard_writes_its_three_parts(spark, sf001, scratch):
    got = jobs.doctor_dashboard(spark, sf001, scratch)
    for name in ("todays_agenda", "recent_patients"):
        assert sorted(map(str, spark.read.parquet(f"{scratch}/{name}.parquet").collect())) == sorted(
            map(str, getattr(jobs, name)(spark, sf001).collect()))
    assert sorted(map(str, got.collect())) == sorted(map(str, reports.doctor_dashboard(open_tables(spark, sf001)).collect()))
