"""Hand-worked cases of the documented semantics, on small made-up tables."""

from __future__ import annotations

import datetime as dt

from clinicflow.functions.text import contains_pattern
from clinicflow.plans import changes, directory, feeds, records, reports, scheduling
from clinicflow.sources.tables import open_tables
from tests.fixtures import clinic_dir, request, user

AS_OF = dt.datetime(2024, 1, 15, 12, 0)
DOC = "00000000-0000-0000-0002-000000000001"
DOC2 = "00000000-0000-0000-0002-000000000002"
ADMIN = "00000000-0000-0000-0003-000000000001"
PATIENTS = [f"00000000-0000-0000-0001-00000000000{i}" for i in range(2, 8)]


def appt(i, patient, when, minutes=30, status="scheduled", doctor=DOC, notes=None):
    return (i, patient, doctor, when, minutes, status, notes, when - dt.timedelta(days=1), None)


def test_visit_labels(spark):
    ago = [dt.timedelta(hours=23), dt.timedelta(hours=25), dt.timedelta(days=6), dt.timedelta(days=7),
           dt.timedelta(days=13), dt.timedelta(days=14)]
    appts = [appt(i + 1, p, AS_OF - d, status="completed") for i, (p, d) in enumerate(zip(PATIENTS, ago))]
    d = clinic_dir(spark, users=[user(DOC, "doctor")] + [user(p) for p in PATIENTS], appointments=appts)
    got = {r["patient_id"]: r["last_visit_label"]
           for r in reports.recent_patients(open_tables(spark, d), pick="recent").collect()}
    want = ["Today", "1 day ago", "6 days ago", "1 week ago", "1 week ago", "2 weeks ago"]
    assert [got.get(p) for p in PATIENTS] == want[:5] + [None]  # five kept: the latest visits


def test_lowest_ids_are_picked_by_default_and_future_visits_read_negative(spark):
    appts = [appt(i + 1, p, AS_OF + dt.timedelta(hours=1)) for i, p in enumerate(PATIENTS)]
    d = clinic_dir(spark, users=[user(DOC, "doctor")] + [user(p) for p in PATIENTS], appointments=appts)
    rows = reports.recent_patients(open_tables(spark, d)).collect()
    assert sorted(r["patient_id"] for r in rows) == PATIENTS[:5]
    assert {r["last_visit_label"] for r in rows} == {"-1 days ago"}
    assert {(r["condition"], r["status"]) for r in rows} == {("General", "review")}


def test_rates_round_half_away_from_zero_on_exact_values(spark):
    jan, dec = dt.datetime(2024, 1, 3, 9), dt.datetime(2023, 12, 3, 9)
    appts = [appt(1, PATIENTS[0], jan, status="completed")]
    appts += [appt(10 + i, PATIENTS[0], jan + dt.timedelta(hours=i)) for i in range(15)]
    appts += [appt(100 + i, PATIENTS[1], jan + dt.timedelta(days=1, minutes=i)) for i in range(103 - 16)]
    appts = [a[:5] + ("cancelled",) + a[6:] if a[0] >= 100 else a for a in appts]
    appts += [appt(1000 + i, PATIENTS[1], dec + dt.timedelta(minutes=i), status="cancelled") for i in range(80)]
    d = clinic_dir(spark, users=[user(DOC, "doctor"), user(DOC2, "doctor")] + [user(p) for p in PATIENTS[:2]],
                   appointments=appts)
    got = {r["doctor_id"]: r for r in reports.department_stats(open_tables(spark, d)).collect()}
    assert got[DOC]["recovery_rate"] == 6.3            # 1 of 16
    assert got[DOC]["monthly_growth_percent"] == 28.8  # 103 against 80
    assert got[DOC]["avg_consultation_minutes"] == 30
    assert got[DOC2]["recovery_rate"] == 0.0 and got[DOC2]["monthly_growth_percent"] is None
    stats = {r["doctor_id"]: r for r in reports.doctor_stats(open_tables(spark, d)).collect()}
    assert tuple(stats[DOC2])[1:] == (0, 0, 0, 0)


def test_zero_and_null_durations_in_conflicts_and_slots(spark):
    monday = dt.datetime(2024, 1, 22)
    appts = [appt(1, PATIENTS[0], monday.replace(hour=13, minute=10), minutes=0),
             appt(2, PATIENTS[1], monday.replace(hour=15), minutes=None),
             appt(3, PATIENTS[2], monday.replace(hour=9), status=None)]
    hours = [(1, DOC, 1, 12 * 3600, 14 * 3600 + 900, AS_OF), (2, DOC, 2, 9 * 3600, 9 * 3600 + 1200, AS_OF),
             (3, DOC, 3, 22 * 3600, 6 * 3600, AS_OF)]
    body = '{{"patient_id": "{p}", "appointment_time": "{t}"}}'
    reqs = [request(1, "POST /appointments", body.format(p=PATIENTS[0], t="2024-01-22T13:00:00"), DOC),
            request(2, "POST /appointments", body.format(p=PATIENTS[0], t="2024-01-22T16:00:00"), DOC),
            request(3, "POST /appointments", body.format(p=PATIENTS[0], t="2024-01-22T09:00:00"), DOC)]
    d = clinic_dir(spark, users=[user(DOC, "doctor")] + [user(p) for p in PATIENTS[:3]], appointments=appts,
                   doctor_availability=hours, write_requests=reqs)
    t = open_tables(spark, d)
    taken = {r["seq"]: r["taken"] for r in scheduling.slot_conflicts(t).collect()}
    assert taken == {1: False, 2: True, 3: False}
    slots = {r["slot_start"]: r["available"] for r in scheduling.available_slots(
        t, dt.date(2024, 1, 22), dt.date(2024, 1, 24)).collect()}
    at = lambda h, m: dt.datetime(2024, 1, 22, h, m)
    assert slots == {at(12, 0): True, at(12, 30): True, at(13, 0): False, at(13, 30): True}


def test_seed_slots_and_agenda(spark):
    appts = [appt(i + 1, p, AS_OF + dt.timedelta(hours=i + 1)) for i, p in enumerate(PATIENTS[:5])]
    hours = [(1, DOC, 1, 12 * 3600, 14 * 3600 + 900, AS_OF)]
    d = clinic_dir(spark, users=[user(DOC, "doctor", specialization_id=1)] + [user(p) for p in PATIENTS[:5]],
                   appointments=appts, doctor_availability=hours, specializations=[(1, "Cardiology", None)])
    t = open_tables(spark, d)
    slots = sorted((r["time_label"], r["available"]) for r in scheduling.available_slots(
        t, dt.date(2024, 1, 15), dt.date(2024, 1, 15)).collect())
    assert slots == [("01:00 PM", False), ("01:30 PM", True), ("12:00 PM", False), ("12:30 PM", True)]
    agenda = sorted((r["time"], r["badge"]) for r in feeds.todays_agenda(t).collect())
    assert agenda == [("01:00 PM", "confirmed"), ("02:00 PM", "confirmed"), ("03:00 PM", "confirmed"),
                      ("04:00 PM", "confirmed"), ("05:00 PM", "confirmed")]
    assert [tuple(r)[1:] for r in reports.doctor_stats(t).collect()] == [(5, 5, 0, 0)]
    directory_rows = feeds.doctor_directory(t).collect()
    assert [(r["specialization"], r["total_completed"], r["todays_count"]) for r in directory_rows] == [
        ("Cardiology", 0, 5)]


def test_null_status_counts_only_in_the_total(spark):
    appts = [appt(1, PATIENTS[0], AS_OF + dt.timedelta(hours=2), status=None)]
    d = clinic_dir(spark, users=[user(DOC, "doctor"), user(PATIENTS[0])], appointments=appts)
    t = open_tables(spark, d)
    s = reports.system_stats(t).first()
    assert (s["scheduled_appointments"], s["completed_appointments"], s["cancelled_appointments"],
            s["total_appointments"]) == (0, 0, 0, 1)
    assert feeds.todays_agenda(t).first()["badge"] == "pending"


def test_search_keeps_sql_wildcards():
    assert contains_pattern("s_r") == "%s_r%"
    assert contains_pattern("50\\%") == "%50\\%%"
    assert contains_pattern("a\\b") == "%ab%"


def test_search_matches_names_case_insensitively(spark):
    users = [user(PATIENTS[0], full_name="Sara Lind"), user(PATIENTS[1], full_name="Bo Sr"),
             user(PATIENTS[2], full_name="Ann")]
    d = clinic_dir(spark, users=users)
    got = {r["full_name"] for r in directory.user_search(open_tables(spark, d), search="s_r").collect()}
    assert got == {"Sara Lind"}


def test_nulls_sort_first_in_descending_lists(spark):
    users = [user(PATIENTS[0], created_at=dt.datetime(2024, 1, 1)), user(PATIENTS[1], created_at=None),
             user(PATIENTS[2], created_at=dt.datetime(2024, 1, 1))]
    d = clinic_dir(spark, users=users)
    rows = directory.user_search(open_tables(spark, d)).orderBy("rank").collect()
    assert [r["id"] for r in rows] == [PATIENTS[1], PATIENTS[2], PATIENTS[0]]
    assert rows[1]["joined"] == "Jan 1, 2024"


def test_age_counts_whole_years(spark):
    users = [user(PATIENTS[0], date_of_birth=dt.date(2000, 2, 29)), user(PATIENTS[1], date_of_birth=dt.date(2030, 1, 1)),
             user(PATIENTS[2])]
    d = clinic_dir(spark, users=users)
    got = {r["patient_id"]: r["age"] for r in records.patient_summary(
        open_tables(spark, d), "fixture-key", as_of=dt.datetime(2023, 2, 28, 12)).collect()}
    assert got == {PATIENTS[0]: 22, PATIENTS[1]: None, PATIENTS[2]: None}


def test_toggle_twice_restores_and_admins_cannot_be_toggled(spark):
    reqs = [request(1, "PATCH /admin/users/:id/toggle", "{}", ADMIN, PATIENTS[0]),
            request(2, "PATCH /admin/users/:id/toggle", "{}", ADMIN, PATIENTS[0]),
            request(3, "PATCH /admin/users/:id/toggle", "{}", ADMIN, ADMIN)]
    d = clinic_dir(spark, users=[user(ADMIN, "admin"), user(PATIENTS[0])], write_requests=reqs)
    res = changes.toggle_active(open_tables(spark, d))
    got = {r["seq"]: (r["accepted"], r["reason"], r["is_active_after"]) for r in res.report.collect()}
    assert got == {1: (True, None, False), 2: (True, None, True), 3: (False, "not_found", None)}
    assert {r["id"]: r["is_active"] for r in res.tables["users"].collect()} == {ADMIN: True, PATIENTS[0]: True}


def test_cascade_is_blocked_by_notifications(spark):
    gone, kept = PATIENTS[0], PATIENTS[1]
    users = [user(gone, is_deleted=True), user(kept, is_deleted=True), user(DOC, "doctor")]
    appts = [appt(1, kept, AS_OF), appt(2, kept, AS_OF + dt.timedelta(hours=1)), appt(3, gone, AS_OF)]
    recs = [(7, kept, DOC, "diagnosis", None, None, False, AS_OF, AS_OF, None, None)]
    files = [(1, 7, "made-up://file", "PDF", AS_OF), (2, 7, "made-up://file2", "PNG", AS_OF)]
    notes = [(1, gone, "hello", False, AS_OF)]
    d = clinic_dir(spark, users=users, appointments=appts, medical_records=recs, files=files, notifications=notes,
                   record_medications=[(7, 1, "1 pill", 3)])
    res = changes.cascade_delete(open_tables(spark, d))
    got = {r["user_id"]: tuple(r)[1:] for r in res.report.collect()}
    assert got == {gone: ("notifications", 0, 0, 0, 0, 0), kept: (None, 2, 1, 2, 1, 0)}
    assert res.tables["appointments"].count() == 1 and res.tables["files"].count() == 0


def test_past_appointments_change_only_as_backfill(spark):
    appts = [appt(1, PATIENTS[0], AS_OF - dt.timedelta(days=1))]
    reqs = [request(1, "PATCH /appointments/:id/status", '{"status": "completed"}', DOC, "1")]
    d = clinic_dir(spark, users=[user(DOC, "doctor"), user(PATIENTS[0])], appointments=appts, write_requests=reqs)
    t = open_tables(spark, d)
    assert changes.set_appointment_status(t).report.first()["reason"] == "past"
    res = changes.set_appointment_status(t, allow_past=True)
    assert res.report.first()["status_after"] == "completed"
    assert res.tables["appointments"].first()["status"] == "completed"
