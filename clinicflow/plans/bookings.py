"""Booking requests applied in seq order, and the notifications of accepted bookings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clinicflow.config import AS_OF
from clinicflow.functions.requests import BOOK, body_map
from clinicflow.operators.materialize import materialize
from clinicflow.operators.versions import accepted_only
from clinicflow.plans.calendar import judge_calendar
from clinicflow.plans.changes import ChangeResult, append_notifications, booking_notifications
from clinicflow.plans.visits import changed_appointments, visit_requests
from clinicflow.sources.tables import ClinicTables


def book_appointments(t: ClinicTables, as_of: dt.datetime = AS_OF, allow_past: bool = False) -> ChangeResult:
    """Apply booking requests in seq order and insert accepted ones as scheduled appointments.

    allow_past accepts bookings before as_of (for backfills).
    """
    requests = t.write_requests.where(F.col("route") == BOOK).withColumn("b", body_map())
    visits = materialize(visit_requests(t, requests))
    judged = judge_calendar(visits.where("reason is null"), t.raw("appointments"), as_of, allow_past)
    outcome = materialize(visits.where("reason is not null").select("seq", "reason").unionByName(judged))
    new = materialize(changed_appointments(t, accepted_only(visits, outcome), as_of))
    report = outcome.join(new.select("seq", F.col("id").alias("appointment_id")), "seq", "left").select(
        "seq", F.col("reason").isNull().alias("accepted"), "reason", "appointment_id")
    table = t.appointments.unionByName(new.drop("seq"))
    rejected = t.write_requests.join(outcome.where("reason is not null"), "seq")
    return ChangeResult(report, {"appointments": table}, rejected, "book_appointments", new)


def book_and_notify(t: ClinicTables, as_of: dt.datetime = AS_OF) -> ChangeResult:
    """The booking job: accepted bookings stored, and two notifications appended per booking."""
    booked = book_appointments(t, as_of)
    new = booked.changed
    messages = booking_notifications(t, new).join(new.select("seq", F.col("id").alias("appointment_id")), "appointment_id")
    report = messages.select("seq", "recipient", "user_id", "message", "is_read")
    tables = {**booked.tables, "notifications": append_notifications(t, as_of, new).tables["notifications"]}
    return ChangeResult(report, tables, booked.rejected, "book_and_notify")
