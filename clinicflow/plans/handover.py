"""Coming visits of doctors who are gone, handed to free colleagues of the same specialty.

Each visit goes to the first colleague who works then and has nothing else, so earlier hand-overs decide later ones,
but only on the same day and in the same specialty, as working hours end at midnight. Those days are settled apart from each other.
A day streams through its task: first who works, then what they have to do, then the visits in order of
their time. A task holds the colleagues' calendar of one day, never the visits.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.config import AS_OF
from clinicflow.functions.dates import add_minutes, sunday_weekday, ts_lit
from clinicflow.functions.flags import active, live
from clinicflow.operators.fold import fold_in_order
from clinicflow.operators.materialize import materialize
from clinicflow.plans.scheduling import probe_minutes, stored_intervals, weekly_hours
from clinicflow.sources.tables import ClinicTables

SHIFT, BUSY, VISIT = 0, 1, 2


class Colleagues:
    """Who works on one day, by id, with hours and what is booked: sorted (start, end), none within another."""

    def __init__(self):
        self.hours: dict[str, tuple[dt.datetime, dt.datetime]] = {}
        self.booked: dict[str, list[tuple[dt.datetime, dt.datetime]]] = {}

    def book(self, doctor: str, start: dt.datetime, end: dt.datetime) -> None:
        """Add a booking, merged with those that it overlaps."""
        calendar = self.booked[doctor]
        while (at := self.clash(doctor, start, end)) is not None:
            other = calendar.pop(at)
            start, end = min(start, other[0]), max(end, other[1])
        insort(calendar, (start, end))

    def clash(self, doctor: str, start: dt.datetime, end: dt.datetime) -> int | None:
        """Place of a booking that overlaps [start, end), if any; the last one to start before `end` tells."""
        calendar = self.booked[doctor]
        at = bisect_left(calendar, (end,)) - 1
        return at if at >= 0 and calendar[at][1] > start else None

    def settle(self, row: tuple) -> str | None:
        """Take in one row of the day; for a visit, the colleague who takes it over."""
        if row.order["kind"] == SHIFT:
            self.hours[row.doctor_id], self.booked[row.doctor_id] = (row.start, row.end), []
        elif row.order["kind"] == BUSY:
            self.book(row.doctor_id, row.start, row.end)
        else:
            for doctor, (opens, closes) in self.hours.items():  # shifts arrive by id
                if opens <= row.start and row.end <= closes and doctor != row.patient_id and self.clash(doctor, row.start, row.end) is None:
                    self.book(doctor, row.start, row.end)
                    return doctor
        return None


def busy_times(shifts: DataFrame, appointments: DataFrame) -> DataFrame:
    """`shifts` (doctor_id, date) with the start and end of everything that the doctor has on that date.

    What ends on the day it starts meets the shifts by date. Of the visits without an end, only a doctor's first matters.
    """
    stored = stored_intervals(appointments).withColumn("date", F.col("_ss").cast("date"))
    midnight = lambda date: F.date_add(date, 1).cast("timestamp_ntz")
    short = F.col("_se") <= midnight(F.col("date"))
    within = shifts.join(stored.where(short), ["doctor_id", "date"])
    long = stored.where(~short).select("doctor_id", "_ss", "_se").unionByName(
        stored.where("_se is null").groupBy("doctor_id").agg(F.min("_ss").alias("_ss")).withColumn("_se", F.lit(None).cast("timestamp_ntz")))
    across = shifts.join(long, "doctor_id").where(
        (F.col("_ss") < midnight(F.col("date"))) & (F.col("_se").isNull() | (F.col("_se") > F.col("date").cast("timestamp_ntz"))))
    columns = [*shifts.columns, "_ss", F.coalesce("_se", midnight(F.col("date"))).alias("_se")]
    return within.select(*columns).unionByName(across.select(*columns))


def cover_absent_doctors(t: ClinicTables, as_of: dt.datetime = AS_OF) -> tuple[DataFrame, DataFrame]:
    """Who takes over each coming visit of a deleted or deactivated doctor, and all appointments after that.

    A visit without a length, or of length 0, takes half an hour of the colleague's time; one with a negative length
    finds nobody. Visits that find nobody stay with their doctor.
    """
    gone = t.users.where("not is_active or is_deleted").select(F.col("id").alias("doctor_id"), "specialization_id")
    minutes = probe_minutes(F.col("duration_minutes"))
    visits = materialize(t.appointments.where((F.col("status") == "scheduled") & (F.col("appointment_time") >= ts_lit(as_of))).join(
        gone, "doctor_id").select("id", "doctor_id", "patient_id", "specialization_id", F.col("appointment_time").cast("date").alias("date"),
                                  F.col("appointment_time").alias("start"), minutes.alias("minutes")))
    seeking = visits.where("minutes > 0 and specialization_id is not null").withColumn("end", add_minutes("start", F.col("minutes")))

    staff = t.users.where((F.col("role") == "doctor") & active() & live()).select(F.col("id").alias("doctor_id"), "specialization_id")
    at = lambda seconds: F.timestamp_add("SECOND", F.col(seconds), F.col("date").cast("timestamp_ntz"))
    dates = seeking.select("specialization_id", "date", sunday_weekday("date").alias("day_of_week")).distinct()
    shifts = materialize(weekly_hours(t).join(staff, "doctor_id").join(dates, ["specialization_id", "day_of_week"]).select(
        "specialization_id", "date", "doctor_id", at("start_time").alias("start"), at("end_time").alias("end")))
    busy = busy_times(shifts.select("specialization_id", "date", "doctor_id"), t.appointments)

    none = lambda kind: F.lit(None).cast(kind)
    day = F.struct("specialization_id", "date").alias("day")
    order = lambda kind, time, name: F.struct(F.lit(kind).alias("kind"), time.alias("time"), name.alias("name")).alias("order")
    others = [none("long").alias("seq"), "doctor_id", none("string").alias("patient_id")]
    log = shifts.select(day, order(SHIFT, none("timestamp_ntz"), F.col("doctor_id")), *others, "start", "end").union(
        busy.select(day, order(BUSY, none("timestamp_ntz"), none("string")), *others, "_ss", "_se")).union(
        seeking.select(day, order(VISIT, F.col("start"), F.lpad(F.col("id").cast("string"), 20, "0")), "id", "doctor_id", "patient_id", "start", "end"))
    taken = materialize(fold_in_order(log, "day", "order", Colleagues, Colleagues.settle).where("reason is not null").select(
        F.col("seq").alias("id"), F.col("reason").alias("new_doctor_id")))

    report = visits.join(taken, "id", "left").select(
        F.col("id").alias("appointment_id"), F.col("doctor_id").alias("old_doctor_id"), "new_doctor_id")
    stored = t.appointments
    after = stored.join(taken, "id", "left").withColumn("doctor_id", F.coalesce("new_doctor_id", "doctor_id")).select(*stored.columns)
    return report, after
