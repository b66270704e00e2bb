"""Sequential changes equal applying the requests one at a time."""

from __future__ import annotations

import datetime as dt

import pytest

from clinicflow.plans import bookings
from clinicflow.sources.tables import open_tables
from tests import models
from tests.fixtures import clinic_dir, request, user

DOC = "00000000-0000-0000-0002-000000000001"
PAT = "00000000-0000-0000-0001-000000000002"


def _reasons(result):
    return {r["seq"]: r["reason"] for r in result.report.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bookings_equal_one_at_a_time(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = _reasons(bookings.book_appointments(open_tables(spark, d)))
    assert got == models.model_bookings(d)


def test_chained_bookings_accept_first_and_third(spark):
    # A overlaps B and B overlaps C: one at a time, A and C are accepted.
    body = '{{"patient_id": "{p}", "appointment_time": "2024-01-16T{t}"}}'
    reqs = [request(1, "POST /appointments", body.format(p=PAT, t="13:00:00"), DOC),
            request(2, "POST /appointments", body.format(p=PAT, t="13:20:00"), DOC),
            request(3, "POST /appointments", body.format(p=PAT, t="13:40:00"), DOC),
            request(4, "POST /appointments", body.format(p=PAT, t="09:00:00").replace("}", ', "duration_minutes": 0}'), DOC),
            request(5, "POST /appointments", body.format(p=PAT, t="09:10:00"), DOC),
            request(6, "POST /appointments", body.format(p=PAT, t="2024-01-01T10:00:00"[-8:]).replace("01-16", "01-01"), DOC),
            request(7, "POST /appointments", '{"patient_id": "", "appointment_time": "2024-01-16T15:00:00"}', DOC)]
    d = clinic_dir(spark, users=[user(DOC, "doctor", specialization_id=1), user(PAT)], write_requests=reqs)
    got = _reasons(bookings.book_appointments(open_tables(spark, d)))
    # A zero-minute booking is checked as 30 minutes but stored as 0, so it blocks nothing later.
    assert got == {1: None, 2: "slot_taken", 3: None, 4: None, 5: None, 6: "past", 7: "missing_field"}
    assert got == models.model_bookings(d)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_appointment_patches_equal_one_at_a_time(spark, data_root, folder):
    from clinicflow.plans import reschedule
    d = f"{data_root}/{folder}"
    rep = reschedule.patch_appointments(open_tables(spark, d)).report.collect()
    got = {r["seq"]: (r["reason"], r["appointment_time"], r["duration_minutes"], r["notes"], r["status"])
           for r in rep}
    assert got == models.model_patches(d)


def test_patches_see_earlier_moves_and_duration_changes(spark):
    import datetime as dt
    from clinicflow.plans import reschedule
    from clinicflow.sources.schemas import SCHEMAS
    day = lambda d, h: dt.datetime(2024, 1, d, h)

    def appt(i, when, minutes):
        return (i, PAT, DOC, when, minutes, "scheduled", None, day(10, 9), None)

    patch = lambda seq, i, body: request(seq, "PATCH /appointments/:id", body, DOC, str(i))
    reqs = [patch(1, 1, '{"appointment_time": "2024-01-21T10:00:00"}'),   # A2 holds it
            patch(2, 2, '{"appointment_time": "2024-01-25T09:00:00"}'),   # A3 has no end yet
            patch(3, 3, '{"duration_minutes": 30}'),                     # A3 now ends at 10:30
            patch(4, 2, '{"appointment_time": "2024-01-25T09:00:00"}'),   # free now
            patch(5, 1, '{"appointment_time": "2024-01-21T10:00:00"}'),   # A2 moved away
            patch(6, 9, '{"appointment_time": "2024-02-01T10:00:00", "status": "done"}'),
            patch(7, 4, '{"notes": "", "duration_minutes": 0, "status": "cancelled"}')]
    appts = [appt(1, day(20, 10), 30), appt(2, day(21, 10), 30), appt(3, day(22, 10), None),
             appt(9, day(28, 10), 30), appt(4, day(29, 10), 45)]
    assert len(appts[0]) == len(SCHEMAS["appointments"].fields)
    d = clinic_dir(spark, users=[user(DOC, "doctor"), user(PAT)], appointments=appts, write_requests=reqs)
    res = reschedule.patch_appointments(open_tables(spark, d))
    got = {r["seq"]: r["reason"] for r in res.report.collect()}
    assert got == {1: "slot_taken", 2: "slot_taken", 3: None, 4: None, 5: None, 6: "bad_status", 7: None}
    assert {k: v[0] for k, v in models.model_patches(d).items()} == got
    final = {r["id"]: (r["appointment_time"], r["duration_minutes"], r["status"])
             for r in res.tables["appointments"].collect()}
    assert final[1] == (day(21, 10), 30, "scheduled") and final[3] == (day(22, 10), 30, "scheduled")
    assert final[4] == (day(29, 10), 45, "cancelled")
