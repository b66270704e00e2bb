"""Shared free slots on odd hours, and distinct patients of periods."""

from __future__ import annotations

import datetime as dt

import duckdb

from clinicflow import jobs
from tests.fixtures import clinic_dir, user


def test_doctors_with_odd_hours_and_without_any(spark):
    monday, soon = dt.date(2024, 1, 22), dt.datetime(2024, 3, 1, 9)
    visit = lambda i, patient, doctor, at=soon, minutes=30: (i, patient, doctor, at, minutes, "scheduled", None, None, None)
    hours = lambda i, doctor, start, end, day=1: (i, doctor, day, start, end, None)
    d = clinic_dir(spark, users=[user(x, "doctor") for x in "abcde"], doctor_availability=[
        hours(1, "a", 9 * 3600, 12 * 3600), hours(2, "b", 10 * 3600, 13 * 3600 + 60), hours(3, "c", 9 * 3600 + 900, 12 * 3600), hours(4, "a", 0, 86400)],
        appointments=[visit(1, "p", "a"), visit(2, "p", "b"), visit(2, "p", "b"), visit(3, "q", "a"), visit(4, "q", "c"), visit(5, "r", "a"), visit(6, "r", "d"),
                      visit(7, "s", "a"), visit(8, "p", "a", dt.datetime.combine(monday, dt.time(10, 15)), 20),
                      visit(9, "x", "b", dt.datetime.combine(monday, dt.time(11)), 0)])
    got = {r.patient_id: (r.doctors, r.shared_slots, r.first_slot) for r in jobs.shared_free_slots(spark, d).collect()}
    # On 22 January a is booked from 10:00 to 11:00; slots on the 15th are past before noon.
    assert got == {"p": (2, 2, dt.datetime.combine(monday, dt.time(11))), "q": (2, 0, None), "r": (2, 0, None)}


def test_patients_of_periods_are_close_to_exact_counts(spark, sf001, scratch):
    got = {(r.doctor_id, r.first_month, r.last_month): r.patients for r in jobs.patients_by_period(spark, sf001, scratch).collect()}
    want = duckdb.sql(f"""
        WITH a AS (SELECT doctor_id, patient_id, date_trunc('month', appointment_time)::DATE AS m
                   FROM '{sf001}/appointments.parquet' WHERE status <> 'cancelled'),
        p AS (SELECT DISTINCT x.doctor_id, x.m AS f, y.m AS l FROM (SELECT DISTINCT doctor_id, m FROM a) x
              JOIN (SELECT DISTINCT doctor_id, m FROM a) y ON x.doctor_id = y.doctor_id AND x.m <= y.m)
        SELECT p.doctor_id, f, l, count(DISTINCT patient_id) FROM p JOIN a ON a.doctor_id = p.doctor_id AND a.m BETWEEN f AND l GROUP BY 1, 2, 3""").fetchall()
    assert len(got) == len(want)
    off = sorted(abs(got[d, f, l] / n - 1) for d, f, l, n in want)
    assert off[int(len(off) * 0.95)] <= 0.05 and off[-1] <= 0.1
    assert set(spark.read.parquet(f"{scratch}/monthly_patients.parquet").columns) == {"doctor_id", "month", "patients"}
