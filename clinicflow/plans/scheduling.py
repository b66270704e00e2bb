"""Slot conflicts, free slots and double bookings for every doctor.

All interval tests are half-open ([start, start + duration)). Conflicts are counted by
running totals per doctor and day; pairs are found per doctor and block of time. Both split
a doctor's calendar across tasks. Appointments with no duration have no end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.config import AS_OF
from clinicflow.functions.dates import add_minutes, in_range, sunday_weekday, ts_lit
from clinicflow.functions.flags import active, live
from clinicflow.functions.labels import time_label
from clinicflow.functions.requests import BOOK, PATCH_APPOINTMENT, body_map, target_int
from clinicflow.functions.dates import parse_iso_local
from clinicflow.operators.intervals import count_overlaps, overlap_pairs
from clinicflow.operators.materialize import materialize
from clinicflow.sources.tables import ClinicTables

# Length of a bookable slot, in minutes.
SLOT_MINUTES = 30
# Length assumed for a probe whose duration is absent, null or 0.
DEFAULT_MINUTES = 30


def holding(status: Column | None = None) -> Column:
    """Appointments that hold their time: status not null and not 'cancelled'."""
    s = F.col("status") if status is None else status
    return s.isNotNull() & (s != "cancelled")


def probe_minutes(raw: Column) -> Column:
    """The checked length of a requested interval: the given minutes, or 30 for absent, null or 0."""
    m = raw.try_cast("int")
    return F.when(m.isNull() | (m == 0), F.lit(DEFAULT_MINUTES)).otherwise(m)


def stored_intervals(appointments: DataFrame) -> DataFrame:
    """Holding appointments as intervals; one without a duration has no end (null).

    Zero or negative durations overlap nothing and are left out.
    """
    a = appointments.filter(holding() & (F.col("duration_minutes").isNull() | (F.col("duration_minutes") > 0)))
    return a.select("doctor_id", F.col("id").alias("_sid"), F.col("appointment_time").alias("_ss"),
                    add_minutes("appointment_time", F.col("duration_minutes")).alias("_se"))


def slot_probes(t: ClinicTables) -> DataFrame:
    """Booking and reschedule requests whose proposed time parses, as probes."""
    r = t.write_requests.filter(F.col("route").isin(BOOK, PATCH_APPOINTMENT)).withColumn("b", body_map())
    start = parse_iso_local(F.col("b").getItem("appointment_time"))
    minutes = probe_minutes(F.col("b").getItem("duration_minutes"))
    p = r.select("seq", F.col("actor_id").alias("doctor_id"), start.alias("probe_start"),
                 minutes.alias("probe_minutes"),
                 F.when(F.col("route") == PATCH_APPOINTMENT, target_int()).alias("exclude_id"))
    p = p.filter(F.col("probe_start").isNotNull() & (F.col("probe_minutes") >= 0))
    return p.withColumn("probe_end", add_minutes("probe_start", F.col("probe_minutes")))


def conflict_counts(probes: DataFrame, appointments: DataFrame, key: str = "seq", exclude: str = "exclude_id") -> DataFrame:
    """Probes with the number of holding appointments of their doctor that they overlap.

    `exclude` names the probes' column with the id of an appointment that does not count. Probes feed
    several joins, so they are checkpointed once instead of being recomputed for each.
    """
    probes = materialize(probes)
    stored = stored_intervals(appointments)
    out = probes.join(count_overlaps(probes, stored, "doctor_id", key, "probe_start", "probe_end", "_ss", "_se"), key, "left")
    own = probes.join(stored.withColumnRenamed("_sid", exclude), ["doctor_id", exclude]).where(
        (F.col("_ss") < F.col("probe_end")) & (F.col("_se").isNull() | (F.col("_se") > F.col("probe_start"))))
    out = out.join(own.select(key, F.lit(1).alias("_own")), key, "left")
    conflicts = F.coalesce("overlaps", F.lit(0)) - F.coalesce("_own", F.lit(0))
    return out.select(*probes.columns, conflicts.cast("bigint").alias("conflicts"))


def slot_conflicts(t: ClinicTables) -> DataFrame:
    """For every booking or reschedule request, whether its interval collides with stored appointments."""
    c = conflict_counts(slot_probes(t), t.appointments)
    return c.select("seq", "doctor_id", "probe_start", F.col("probe_minutes").cast("int").alias("probe_minutes"),
                    "conflicts", (F.col("conflicts") > 0).alias("taken"))


def double_bookings(t: ClinicTables) -> DataFrame:
    """Every pair of one doctor's holding appointments whose intervals overlap."""
    pairs = overlap_pairs(stored_intervals(t.appointments), "doctor_id", "_sid", "_ss", "_se")
    minutes = F.timestamp_diff("MINUTE", F.col("second.start"), F.least("first.end", "second.end"))
    return pairs.select("doctor_id", F.least("first.key", "second.key").alias("first_id"),
                        F.greatest("first.key", "second.key").alias("second_id"), minutes.cast("bigint").alias("overlap_minutes"))


def calendar_days(t: ClinicTables, start: dt.date, end: dt.date) -> DataFrame:
    """One row per date of an inclusive range (a parameter-sized calendar)."""
    n = (end - start).days + 1
    return t.spark.range(max(n, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date")).withColumn(
        "day_of_week", sunday_weekday("date"))


def weekly_hours(t: ClinicTables) -> DataFrame:
    """Hours of every doctor and weekday; of several entries, the one with the smallest id counts."""
    return (t.doctor_availability.filter(F.col("doctor_id").isNotNull())
            .groupBy("doctor_id", "day_of_week")
            .agg(F.min_by(F.struct("start_time", "end_time"), F.col("id")).alias("h"))
            .select("doctor_id", "day_of_week", "h.start_time", "h.end_time"))


def slots(t: ClinicTables, start: dt.date, end: dt.date, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Every 30-minute slot of every live, active doctor's hours over a date range, with booking state."""
    docs = t.users.filter((F.col("role") == "doctor") & live() & active()).select(F.col("id").alias("doctor_id"))
    hours = weekly_hours(t)
    cal = calendar_days(t, start, end)
    plan = docs.join(hours, "doctor_id").join(cal, "day_of_week")
    n = F.floor((F.col("end_time") - F.col("start_time")) / (SLOT_MINUTES * 60)).cast("int")
    plan = plan.withColumn("_n", n).filter(F.col("_n") > 0)
    sl = plan.select("doctor_id", "date", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("_i"),
                     "start_time")
    slot_start = F.timestamp_add("SECOND", F.col("start_time") + F.col("_i") * (SLOT_MINUTES * 60),
                                 F.col("date").cast("timestamp_ntz"))
    sl = sl.select("doctor_id", "date", slot_start.alias("slot_start")).withColumn(
        "slot_end", add_minutes("slot_start", F.lit(SLOT_MINUTES)))

    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    book = t.appointments.filter(in_range("appointment_time", lo, hi) & holding()
                                 & F.col("duration_minutes").isNotNull())
    book = book.select("doctor_id", F.col("appointment_time").cast("date").alias("date"),
                       F.col("appointment_time").alias("_bs"),
                       add_minutes("appointment_time", F.col("duration_minutes")).alias("_be"))
    taken = (sl.join(book, ["doctor_id", "date"])
             .filter((F.col("slot_start") < F.col("_be")) & (F.col("slot_end") > F.col("_bs")))
             .select("doctor_id", "slot_start").distinct().withColumn("booked", F.lit(True)))
    out = sl.join(taken, ["doctor_id", "slot_start"], "left")
    booked = F.coalesce(F.col("booked"), F.lit(False))
    return out.select("doctor_id", "slot_start", time_label("slot_start").alias("time_label"),
                      booked.alias("booked"), ((F.col("slot_start") > ts_lit(as_of)) & ~booked).alias("available"))


def available_slots(t: ClinicTables, start: dt.date = dt.date(2024, 1, 15), end: dt.date = dt.date(2024, 1, 21),
                    as_of: dt.datetime = AS_OF) -> DataFrame:
    """Every doctor's slots over a date range, each marked booked and available."""
    return slots(t, start, end, as_of)


def next_free_slot(t: ClinicTables, as_of: dt.datetime = AS_OF, horizon_days: int = 14) -> DataFrame:
    """Earliest available slot of every live, active doctor within the horizon, and the free-slot count."""
    first = as_of.date()
    s = slots(t, first, first + dt.timedelta(days=horizon_days - 1), as_of)
    agg = s.groupBy("doctor_id").agg(
        F.min(F.when(F.col("available"), F.col("slot_start"))).alias("slot_start"),
        F.count_if(F.col("available")).alias("free_slots"))
    docs = t.users.filter((F.col("role") == "doctor") & live() & active()).select(F.col("id").alias("doctor_id"))
    return docs.join(agg, "doctor_id", "left").select(
        "doctor_id", "slot_start", F.coalesce("free_slots", F.lit(0)).cast("bigint").alias("free_slots"))
