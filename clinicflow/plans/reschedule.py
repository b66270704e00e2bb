"""Owner-only appointment patches applied in seq order, re-checking the slot on a move."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clinicflow.config import AS_OF
from clinicflow.functions.requests import PATCH_APPOINTMENT, body_map
from clinicflow.operators.materialize import materialize
from clinicflow.operators.versions import accepted_only, snapshot
from clinicflow.plans.calendar import judge_calendar
from clinicflow.plans.changes import ChangeResult
from clinicflow.plans.visits import changed_appointments, visit_requests
from clinicflow.sources.tables import ClinicTables

PATCHED = ("appointment_time", "duration_minutes", "notes", "status")


def patch_appointments(t: ClinicTables, as_of: dt.datetime = AS_OF, allow_past: bool = False) -> ChangeResult:
    """Apply owner-only partial updates of time, duration, notes and status in seq order.

    allow_past lets appointments end up before as_of (for backfills).
    """
    patches = t.write_requests.where(F.col("route") == PATCH_APPOINTMENT).withColumn("b", body_map())
    visits = materialize(visit_requests(t, patches))
    judged = judge_calendar(visits.where("reason is null"), t.raw("appointments"), as_of, allow_past)
    outcome = materialize(visits.where("reason is not null").select("seq", "reason").unionByName(judged))
    changed = materialize(changed_appointments(t, accepted_only(visits, outcome), as_of))
    report = outcome.join(changed, "seq", "left").select("seq", F.col("reason").isNull().alias("accepted"), "reason", *PATCHED)
    rejected = t.write_requests.join(outcome.where("reason is not null"), "seq")
    table = snapshot(t.appointments, changed, "id")
    return ChangeResult(report, {"appointments": table}, rejected, "patch_appointments", changed)
