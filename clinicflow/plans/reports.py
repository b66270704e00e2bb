"""Dashboard reports for every doctor, patient and user at once.

Each report aggregates the fact tables first and only then joins the small
per-key results onto the key list (doctors or users), so the wide facts are
shuffled once, on the aggregation key, with map-side partial aggregation
absorbing hot doctors. Joins of a per-doctor aggregate onto the doctor list are
left to AQE, which broadcasts the aggregate only once its runtime size is known
to be under the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.config import AS_OF
from clinicflow.functions.dates import day_bounds, in_range, month_bounds, ts_lit
from clinicflow.functions.labels import initial, visit_label
from clinicflow.operators.topk import latest_per_key, top_k_per_key
from clinicflow.sources.tables import ClinicTables

# Fixed satisfaction score shown on the department dashboard (no survey data exists).
PATIENT_SATISFACTION = 92

ROLES = ("patient", "doctor", "admin")
STATUSES = ("scheduled", "completed", "cancelled")
RECORD_TYPES = ("diagnosis", "prescription", "test")


def _active_status(status: Column) -> Column:
    """Status not null and not 'cancelled'."""
    return status.isNotNull() & (status != "cancelled")


def doctors(t: ClinicTables) -> DataFrame:
    """Every user whose role is exactly 'doctor', live or not."""
    return t.users.filter(F.col("role") == "doctor").select(F.col("id").alias("doctor_id"))


def _round_half_up(num: Column, den: Column, scale: int) -> Column:
    """num / den rounded half away from zero on the exact decimal value; null if den is 0."""
    q = F.try_divide(num.cast("decimal(20,0)"), den.cast("decimal(20,0)"))
    return F.round(q, scale)


def appointment_figures(t: ClinicTables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """All per-doctor appointment counts of the dashboards in one pass.

    Unused columns are pruned by Catalyst, so each report pays only for what it reads.
    """
    today0, today1 = day_bounds(as_of)
    prev0, cur0, next0 = month_bounds(as_of)
    a = t.appointments
    status, when_ = F.col("status"), F.col("appointment_time")
    active = _active_status(status)
    return a.groupBy("doctor_id").agg(
        F.count_distinct(F.when(active, F.col("patient_id"))).alias("total_patients"),
        F.count_if((status == "scheduled") & in_range(when_, today0, today1)).alias("todays_appointments"),
        F.count_if((status == "scheduled") & (when_ < ts_lit(as_of))).alias("critical_cases"),
        F.count_if(status == "completed").alias("completed"),
        F.count_if(active).alias("active"),
        F.sum(F.when(status == "completed", F.col("duration_minutes"))).alias("completed_minutes"),
        F.count(F.when(status == "completed", F.col("duration_minutes"))).alias("completed_timed"),
        F.count_if(in_range(when_, cur0, next0)).alias("this_month"),
        F.count_if(in_range(when_, prev0, cur0)).alias("last_month"),
    )


def pending_reports(t: ClinicTables) -> DataFrame:
    """Live records without any file, counted per doctor."""
    live = t.medical_records.filter(F.col("is_deleted") == F.lit(False)).select("id", "doctor_id")
    with_files = t.files.select(F.col("record_id").alias("id"))
    return (live.join(with_files, "id", "left_anti")
            .groupBy("doctor_id").agg(F.count("*").alias("pending_reports")))


def doctor_stats(t: ClinicTables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The four dashboard counts of every doctor, zero when the doctor has no data."""
    figs = appointment_figures(t, as_of).select(
        "doctor_id", "total_patients", "todays_appointments", "critical_cases")
    out = (doctors(t).join(figs, "doctor_id", "left")
           .join(pending_reports(t), "doctor_id", "left"))
    return out.select(
        "doctor_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("total_patients", "todays_appointments", "pending_reports", "critical_cases")])


def _department_columns() -> list[Column]:
    recovery = F.coalesce(
        _round_half_up(F.col("completed") * 100, F.col("active"), 1), F.lit(0)).cast("double")
    avg_minutes = F.coalesce(
        _round_half_up(F.col("completed_minutes"), F.col("completed_timed"), 0), F.lit(0)).cast("bigint")
    growth = _round_half_up((F.col("this_month") - F.col("last_month")) * 100,
                            F.col("last_month"), 1).cast("double")
    return [recovery.alias("recovery_rate"), avg_minutes.alias("avg_consultation_minutes"),
            growth.alias("monthly_growth_percent"),
            F.lit(PATIENT_SATISFACTION).cast("int").alias("patient_satisfaction")]


def department_stats(t: ClinicTables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Recovery rate, average consultation, month-over-month growth and satisfaction per doctor."""
    figs = appointment_figures(t, as_of).select(
        "doctor_id", "completed", "active", "completed_minutes", "completed_timed",
        "this_month", "last_month")
    filled = doctors(t).join(figs, "doctor_id", "left").fillna(
        0, ["completed", "active", "completed_timed", "this_month", "last_month"])
    return filled.select("doctor_id", *_department_columns())


def doctor_dashboard(t: ClinicTables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """doctor_stats and department_stats side by side, from one pass over appointments."""
    figs = appointment_figures(t, as_of)
    counts = ["total_patients", "todays_appointments", "critical_cases", "completed", "active",
              "completed_timed", "this_month", "last_month"]
    base = (doctors(t).join(figs, "doctor_id", "left")
            .join(pending_reports(t), "doctor_id", "left")
            .fillna(0, counts + ["pending_reports"]))
    return base.select(
        "doctor_id",
        *[F.col(c).cast("bigint").alias(c)
          for c in ("total_patients", "todays_appointments", "pending_reports", "critical_cases")],
        *_department_columns())


def system_stats(t: ClinicTables) -> DataFrame:
    """One row of clinic-wide counts.

    Each table is aggregated once into a struct and read as a scalar subquery,
    so the five tables are scanned once each and no join is needed.
    """
    u, a = t.users, t.appointments
    live = F.col("is_deleted") == F.lit(False)
    users = u.select(F.struct(*[F.count_if(live & (F.col("role") == r)).alias(r) for r in ROLES]).alias("s"))
    appts = a.select(F.struct(*[F.count_if(F.col("status") == s).alias(s) for s in STATUSES],
                              F.count("*").alias("total")).alias("s"))
    recs = t.medical_records.select(F.count_if(live).alias("s"))
    unread = t.notifications.select(F.count_if(F.col("is_read") == F.lit(False)).alias("s"))
    specs = t.specializations.select(F.count("*").alias("s"))
    us, ap = users.scalar(), appts.scalar()
    one = t.spark.range(1)
    return one.select(
        us["doctor"].alias("total_doctors"),
        us["patient"].alias("total_patients"),
        us["admin"].alias("total_admins"),
        (us["doctor"] + us["patient"] + us["admin"]).alias("total_users"),
        ap["scheduled"].alias("scheduled_appointments"),
        ap["completed"].alias("completed_appointments"),
        ap["cancelled"].alias("cancelled_appointments"),
        ap["total"].alias("total_appointments"),
        recs.scalar().alias("total_records"),
        unread.scalar().alias("unread_notifications"),
        specs.scalar().alias("total_specializations"),
    )


def record_stats(t: ClinicTables) -> DataFrame:
    """Live records of every doctor by type; zeros for doctors without records."""
    r = t.medical_records.filter(F.col("is_deleted") == F.lit(False))
    rt = F.col("record_type")
    agg = r.groupBy("doctor_id").agg(
        F.count_if(rt == "diagnosis").alias("total_diagnoses"),
        F.count_if(rt == "prescription").alias("total_prescriptions"),
        F.count_if(rt == "test").alias("total_tests"),
        F.count("*").alias("total_records"))
    cols = ["total_diagnoses", "total_prescriptions", "total_tests", "total_records"]
    return doctors(t).join(agg, "doctor_id", "left").select(
        "doctor_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def unread_counts(t: ClinicTables) -> DataFrame:
    """Unread notifications of every user (0 when none)."""
    agg = t.notifications.groupBy("user_id").agg(
        F.count_if(F.col("is_read") == F.lit(False)).alias("unread"))
    return (t.users.select(F.col("id").alias("user_id"))
            .join(agg, "user_id", "left")
            .select("user_id", F.coalesce(F.col("unread"), F.lit(0)).cast("bigint").alias("unread")))


def latest_record_type(t: ClinicTables) -> DataFrame:
    """Type of the newest live record of each doctor and patient pair.

    Newest is the latest created_at with a null created_at counting as newest,
    ties by the larger id.
    """
    r = t.medical_records.filter(
        (F.col("is_deleted") == F.lit(False)) & F.col("doctor_id").isNotNull() & F.col("patient_id").isNotNull())
    r = r.select("doctor_id", "patient_id", F.col("id").alias("record_id"), "record_type", "created_at")
    return latest_per_key(
        r, ["doctor_id", "patient_id"],
        [F.col("created_at").isNull(), F.col("created_at"), F.col("record_id")],
        ["record_id", "record_type"])


def _visits(t: ClinicTables) -> DataFrame:
    """Last visit and visit count per (doctor, patient), any status."""
    return t.appointments.groupBy("doctor_id", "patient_id").agg(
        F.max("appointment_time").alias("last_visit"), F.count("*").alias("total_visits"))


def _live_patients(t: ClinicTables) -> DataFrame:
    return t.users.filter((F.col("role") == "patient") & (F.col("is_deleted") == F.lit(False)))


def recent_patients(t: ClinicTables, as_of: dt.datetime = AS_OF, pick: str = "lowest_id") -> DataFrame:
    """Five patients per doctor with a last-visit label, condition and review status.

    pick='lowest_id' keeps the five smallest patient ids, as the dashboard does;
    pick='recent' keeps the five latest visits.
    """
    pats = _live_patients(t).select(F.col("id").alias("patient_id"), F.col("full_name").alias("name"))
    cand = _visits(t).join(pats, "patient_id")
    if pick == "lowest_id":
        order = [F.col("patient_id").asc()]
    elif pick == "recent":
        order = [F.col("last_visit").desc(), F.col("patient_id").desc()]
    else:
        raise ValueError(f"unknown pick {pick!r}")
    kept = top_k_per_key(cand, ["doctor_id"], order, 5, rank_col="_pick").drop("_pick")
    ranked = top_k_per_key(kept, ["doctor_id"],
                           [F.col("last_visit").desc(), F.col("patient_id").desc()], 5)
    lrt = latest_record_type(t).select("doctor_id", "patient_id", "record_type")
    out = ranked.join(lrt, ["doctor_id", "patient_id"], "left")
    return out.select(
        "doctor_id", "rank", "patient_id", "name", initial("name").alias("initial"), "last_visit",
        visit_label("last_visit", as_of).alias("last_visit_label"),
        F.coalesce(F.col("record_type"), F.lit("General")).alias("condition"),
        F.when(F.col("record_type") == "diagnosis", "stable").otherwise("review").alias("status"))


def patient_roster(t: ClinicTables, search: str = "", k: int = 50) -> DataFrame:
    """Each doctor's k most recently seen live patients with last visit and visit count."""
    from clinicflow.functions.text import matches_any
    pats = _live_patients(t).filter(matches_any(search, "full_name", "phone")).select(
        F.col("id").alias("patient_id"), "full_name", "phone", "email", "created_at")
    cand = _visits(t).join(pats, "patient_id")
    top = top_k_per_key(cand, ["doctor_id"], [F.col("last_visit").desc(), F.col("patient_id").desc()], k)
    return top.select("doctor_id", "rank", "patient_id", "full_name", initial("full_name").alias("initial"),
                      "phone", "email", "created_at", "last_visit", "total_visits")


def doctor_monthly_volume(t: ClinicTables) -> DataFrame:
    """Appointments per doctor and calendar month, with growth over the preceding month."""
    monthly = t.appointments.groupBy(
        "doctor_id", F.trunc(F.col("appointment_time").cast("date"), "month").alias("month")
    ).agg(F.count("*").alias("appointments"))
    prev = monthly.select("doctor_id", F.add_months("month", 1).alias("month"),
                          F.col("appointments").alias("previous"))
    out = monthly.join(prev, ["doctor_id", "month"], "left").fillna(0, ["previous"])
    return out.select(
        "doctor_id", "month", "appointments", F.col("previous").cast("bigint").alias("previous"),
        _round_half_up((F.col("appointments") - F.col("previous")) * 100, F.col("previous"), 1)
        .cast("double").alias("growth_percent"))


def approx_total_patients(t: ClinicTables, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct active patients per doctor.

    Reads the stored rows without removing copies (a sketch is unchanged by
    repeats), so the whole job is one partially aggregated shuffle by doctor.
    """
    a = t.raw("appointments")
    est = a.filter(_active_status(F.col("status"))).groupBy("doctor_id").agg(
        F.approx_count_distinct("patient_id", rsd).alias("approx_patients"))
    return doctors(t).join(est, "doctor_id", "left").select(
        "doctor_id", F.coalesce(F.col("approx_patients"), F.lit(0)).cast("bigint").alias("approx_patients"))


def doctor_utilization(t: ClinicTables) -> DataFrame:
    """Booked over available minutes of each doctor and week (from Monday), from the first booked week to the last.

    Weekly hours count the row with the smallest id of each weekday. The ratio is null without available minutes.
    """
    booked = t.appointments.where(_active_status(F.col("status")) & (F.col("duration_minutes") > 0)).groupBy(
        "doctor_id", F.trunc(F.col("appointment_time").cast("date"), "week").alias("_week")).agg(
        F.sum("duration_minutes").alias("_booked"))
    following = F.lead("_week").over(Window.partitionBy("doctor_id").orderBy("_week"))
    # Each booked week also stands for the idle weeks between it and the next booked one.
    weeks = booked.withColumn("_last", F.coalesce(F.date_sub(following, 7), "_week")).withColumn(
        "week_start", F.explode(F.expr("sequence(_week, _last, interval 7 days)")))
    days = t.doctor_availability.where(F.col("day_of_week").between(0, 6)).groupBy("doctor_id", "day_of_week").agg(
        F.min_by(F.col("end_time").cast("long") - F.col("start_time"), "id").alias("_seconds"))
    hours = days.groupBy("doctor_id").agg(F.sum(F.greatest("_seconds", F.lit(0))).alias("_seconds"))
    available = F.coalesce(F.col("_seconds") / 60, F.lit(0.0))
    minutes = F.when(F.col("week_start") == F.col("_week"), F.col("_booked")).otherwise(0).cast("bigint")
    return weeks.join(hours, "doctor_id", "left").select(
        "doctor_id", "week_start", minutes.alias("booked_minutes"), available.alias("available_minutes"),
        (minutes / F.nullif(available, F.lit(0.0))).alias("utilization"))


def active_medications(t: ClinicTables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Medicines that each patient takes at `as_of`; `courses` above 1 shows one that is prescribed more than once.

    A course starts with its record and lasts duration_days days; without a duration it has no end.
    """
    r = t.medical_records.where((~F.col("is_deleted")) & F.col("patient_id").isNotNull()
                                & (F.col("created_at") <= ts_lit(as_of)))
    end = F.timestamp_add("DAY", F.col("duration_days"), F.col("created_at"))
    courses = t.record_medications.select("record_id", "medication_id", "duration_days").join(
        r.select(F.col("id").alias("record_id"), "patient_id", "doctor_id", "created_at"), "record_id").withColumn("_end", end)
    running = courses.where(F.col("_end").isNull() | (F.col("_end") > ts_lit(as_of)))
    taken = running.groupBy("patient_id", "medication_id").agg(
        F.count("*").alias("courses"), F.count_distinct("doctor_id").alias("doctors"), F.min("created_at").alias("started_at"),
        F.when(F.count("_end") == F.count("*"), F.max("_end")).alias("ends_at"))
    names = t.medications.select(F.col("id").alias("medication_id"), F.col("name").alias("medication"))
    return taken.join(names, "medication_id", "left").select(
        "patient_id", "medication_id", "medication", "courses", "doctors", "started_at", "ends_at")
