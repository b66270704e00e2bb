"""Free time that several doctors share, from one number per doctor and day.

Each bit of the number stands for a half-hour slot. Bookings switch bits off by `bit_or` of their masks, and what
a team of doctors has in common is the `bit_and` of their free slots, so slots are never joined with bookings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.config import AS_OF
from clinicflow.functions.dates import in_range, sunday_weekday, ts_lit
from clinicflow.functions.flags import active, live
from clinicflow.plans.scheduling import SLOT_MINUTES, calendar_days, holding, weekly_hours
from clinicflow.sources.tables import ClinicTables

SLOT_SECONDS = SLOT_MINUTES * 60
MOST_SLOTS = 62  # bits of a number that can be used; a day has 48 slots


def low_bits(n: Column) -> Column:
    """A number whose lowest n bits are set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), n.cast("int")) - 1


def day_seconds(ts: Column, day: Column) -> Column:
    return F.timestamp_diff("SECOND", day.cast("timestamp_ntz"), ts)


def free_slots(t: ClinicTables, start: dt.date, end: dt.date, as_of: dt.datetime = AS_OF) -> DataFrame:
    """(doctor_id, date, start_time, free): slot i of a day starts at start_time + i half-hours, and is free if bit i is set.

    Live, active doctors only; slots have to start after `as_of`. Bookings count on the day on which they start.
    """
    doctors = t.users.where((F.col("role") == "doctor") & live() & active()).select(F.col("id").alias("doctor_id"))
    n = F.least(F.floor((F.col("end_time") - F.col("start_time")) / SLOT_SECONDS), F.lit(MOST_SLOTS))
    hours = weekly_hours(t).join(doctors, "doctor_id").select("doctor_id", "day_of_week", "start_time", n.alias("n")).where("n > 0")

    day, begins = F.col("appointment_time").cast("date"), F.col("appointment_time")
    lo, hi = dt.datetime.combine(start, dt.time()), dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    visits = t.raw("appointments").where(in_range("appointment_time", lo, hi) & holding() & (F.col("duration_minutes") > -SLOT_MINUTES)).select(
        "doctor_id", day.alias("date"), sunday_weekday(day).alias("day_of_week"), day_seconds(begins, day).alias("from"),
        (day_seconds(begins, day) + F.col("duration_minutes").cast("bigint") * 60).alias("to")).join(hours, ["doctor_id", "day_of_week"])
    first = F.floor((F.col("from") - F.col("start_time")) / SLOT_SECONDS)  # the first slot that ends after the visit starts
    after = F.ceil((F.col("to") - F.col("start_time")) / SLOT_SECONDS)  # the first one that doesn't start before it ends
    within = lambda slot: F.greatest(F.lit(0), F.least(slot, F.col("n")))
    mask = F.when(first < after, low_bits(within(after)) - low_bits(within(first))).otherwise(F.lit(0))
    booked = visits.groupBy("doctor_id", "date").agg(F.bit_or(mask).alias("booked"))

    past = within(F.floor((day_seconds(ts_lit(as_of), F.col("date")) - F.col("start_time")) / SLOT_SECONDS) + 1)
    days = hours.join(calendar_days(t, start, end), "day_of_week").join(booked, ["doctor_id", "date"], "left")
    free = (low_bits(F.col("n")) - low_bits(past)).bitwiseAND(F.bitwise_not(F.coalesce("booked", F.lit(0).cast("bigint"))))
    return days.select("doctor_id", "date", "start_time", free.alias("free"))


def shared_free_slots(t: ClinicTables, as_of: dt.datetime = AS_OF, horizon_days: int = 14) -> DataFrame:
    """For every patient with coming visits to several doctors, how often and when first all of them are free at once."""
    first = as_of.date()
    doctors = t.users.where((F.col("role") == "doctor") & live() & active()).select(F.col("id").alias("doctor_id"))
    coming = t.raw("appointments").where((F.col("status") == "scheduled") & (F.col("appointment_time") >= ts_lit(as_of)))
    seen = coming.select("patient_id", "doctor_id").distinct().join(doctors, "doctor_id")
    teams = seen.groupBy("patient_id").agg(F.count("*").alias("doctors")).where("doctors > 1")
    free = free_slots(t, first, first + dt.timedelta(days=horizon_days - 1), as_of)
    # Days can start at odd times: slots are the same only if they start at the same second.
    shift = F.floor(F.col("start_time") / SLOT_SECONDS).cast("int")
    lined_up = free.where("free != 0").select("doctor_id", "date", (F.col("start_time") % SLOT_SECONDS).alias("second"),
                                              F.call_function("shiftleft", F.col("free"), shift).alias("free"))
    common = seen.join(teams, "patient_id").join(lined_up, "doctor_id").groupBy("patient_id", "doctors", "date", "second").agg(
        F.count("*").alias("n"), F.bit_and("free").alias("free")).where("n = doctors and free != 0")
    lowest = F.log2(F.col("free").bitwiseAND(-F.col("free")).cast("double")).cast("int")
    start = F.timestamp_add("SECOND", lowest * SLOT_SECONDS + F.col("second"), F.col("date").cast("timestamp_ntz"))
    found = common.groupBy("patient_id").agg(F.sum(F.bit_count("free")).alias("shared_slots"), F.min(start).alias("first_slot"))
    return teams.join(found, "patient_id", "left").select(
        "patient_id", "doctors", F.coalesce("shared_slots", F.lit(0)).cast("bigint").alias("shared_slots"), "first_slot")
