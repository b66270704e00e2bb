"""Hand-over of visits, compared with a plain one-at-a-time model."""

from __future__ import annotations

import datetime as dt

from clinicflow import jobs
from clinicflow.config import AS_OF
from tests.fixtures import clinic_dir, user

MONDAY = dt.datetime(2024, 1, 22)
FAR = dt.datetime.max


def model(tables: dict[str, list]) -> dict[int, tuple[str, str | None]]:
    """{appointment: (old doctor, new doctor)}, by trying every colleague for one visit after another."""
    users = {u.id: u for u in tables["users"]}
    visits = {a.id: a for a in tables["appointments"]}.values()
    length = lambda a: dt.timedelta(minutes=a.duration_minutes or 30)
    staff = sorted(u.id for u in users.values() if u.role == "doctor" and u.is_active and u.is_deleted is False)
    hours: dict = {}
    for h in sorted(tables["doctor_availability"], key=lambda h: h.id):
        hours.setdefault((h.doctor_id, h.day_of_week), (h.start_time, h.end_time))
    calendar: dict = {doctor: [] for doctor in staff}
    for a in visits:
        if a.doctor_id in calendar and a.status not in (None, "cancelled") and (a.duration_minutes is None or a.duration_minutes > 0):
            calendar[a.doctor_id].append((a.appointment_time, FAR if a.duration_minutes is None else a.appointment_time + length(a)))
    out = {}
    for a in sorted(visits, key=lambda a: (a.appointment_time, a.id)):
        old = users.get(a.doctor_id)
        if a.status != "scheduled" or a.appointment_time < AS_OF or not old or not (old.is_active is False or old.is_deleted):
            continue
        start, end = a.appointment_time, a.appointment_time + length(a)
        midnight = dt.datetime.combine(start.date(), dt.time())
        out[a.id] = (a.doctor_id, None)
        for doctor in staff if end > start and old.specialization_id is not None else ():
            opens, closes = hours.get((doctor, start.isoweekday() % 7), (1, 0))
            if (users[doctor].specialization_id == old.specialization_id and doctor != a.patient_id
                    and midnight + dt.timedelta(seconds=opens) <= start and end <= midnight + dt.timedelta(seconds=closes)
                    and all(end <= s or e <= start for s, e in calendar[doctor])):
                calendar[doctor].append((start, end))
                out[a.id] = (a.doctor_id, doctor)
                break
    return out


def handed_over(spark, data_dir: str, out: str) -> tuple[dict, dict]:
    report = {r.appointment_id: (r.old_doctor_id, r.new_doctor_id) for r in jobs.cover_absent_doctors(spark, data_dir, out).collect()}
    names = ("users", "appointments", "doctor_availability")
    return report, model({n: spark.read.parquet(f"{data_dir}/{n}.parquet").collect() for n in names})


def test_each_visit_goes_to_the_first_free_colleague(spark, scratch):
    visit = lambda i, doctor, hour, minutes=30, patient="p", status="scheduled", day=0: (
        i, patient, doctor, MONDAY + dt.timedelta(days=day, hours=hour), minutes, status, None, None, None)
    doctors = [user(x, "doctor", specialization_id=s) for x, s in (("a", 1), ("b", 1), ("c", 2), ("d", None))]
    absent = [user("x", "doctor", specialization_id=1, is_active=False), user("y", "doctor", specialization_id=1, is_deleted=True),
              user("z", "doctor", is_active=False)]
    hours = [(i, x, day, 9 * 3600, 12 * 3600, None) for i, (x, day) in enumerate((x, day) for x in "abcd" for day in (1, 2, 3))]
    d = clinic_dir(spark, users=[*doctors, *absent, user("p")], doctor_availability=hours, appointments=[
        visit(1, "x", 9), visit(2, "y", 9), visit(3, "x", 9.25), visit(4, "x", 9.5), visit(4, "x", 9.5),  # 3 finds both colleagues taken
        visit(5, "a", 10, 60), visit(6, "x", 10.5, None), visit(7, "x", 10.75, 0, patient="b"), visit(8, "x", 11.5, patient="a"),
        visit(9, "x", 11.75), visit(10, "x", 11, -5), visit(11, "z", 11), visit(12, "x", 11, status="cancelled"),
        visit(13, "b", 23, 11 * 60), visit(14, "x", 9.5, day=1), visit(15, "x", 9.5, day=1), visit(16, "x", 10, day=1),
        visit(17, "a", 11, None, day=1), visit(18, "x", 9, day=2), visit(19, "x", 9, day=2), visit(20, "x", 9, 2_000_000_000, day=2)])
    got, want = handed_over(spark, d, scratch)
    assert got == want
    assert {i: new for i, (_, new) in got.items()} == {
        1: "a", 2: "b", 3: None, 4: "a", 6: "b", 7: None, 8: "b", 9: None, 10: None, 11: None,
        14: "a", 15: None, 16: "a", 18: "b", 19: None, 20: None}
    after = spark.read.parquet(f"{scratch}/appointments.parquet")
    assert {r.id: r.doctor_id for r in after.collect()} == {
        **{i: new or old for i, (old, new) in got.items()}, 5: "a", 12: "x", 13: "b", 17: "a"}


def test_hand_over_of_the_whole_clinic(spark, sf001, scratch):
    got, want = handed_over(spark, sf001, scratch)
    assert got == want and any(new for _, new in got.values())
    pairs = lambda folder: {(r.first_id, r.second_id) for r in jobs.double_bookings(spark, folder).collect()}
    moved = clinic_dir(spark)
    spark.read.parquet(f"{scratch}/appointments.parquet").write.mode("overwrite").parquet(f"{moved}/appointments.parquet")
    assert pairs(moved) <= pairs(sf001)
