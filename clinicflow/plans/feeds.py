"""Appointment lists, agendas, inboxes and activity feeds for every owner at once.

Pages per owner are top-k per key (`row_number() <= k`, planned as a
WindowGroupLimit that trims each map task before the shuffle). Joins that only
drop rows without a parent run as semi joins on the id columns before ranking,
and display columns are joined on after the page is cut.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.config import AS_OF
from clinicflow.functions.dates import day_bounds, in_range
from clinicflow.functions.labels import date_label, initial, status_badge, time_label
from clinicflow.functions.requests import CANCEL, PATCH_APPOINTMENT, SET_STATUS, target_int
from clinicflow.operators.ranking import global_rank
from clinicflow.operators.topk import top_k, top_k_per_key
from clinicflow.sources.tables import ClinicTables


def _filter_status_date(a: DataFrame, status: str | None, date: dt.date | None) -> DataFrame:
    if status is not None:
        a = a.filter(F.col("status") == status)
    if date is not None:
        start = dt.datetime.combine(date, dt.time())
        a = a.filter(in_range("appointment_time", start, start + dt.timedelta(days=1)))
    return a


def _person(t: ClinicTables, prefix: str, key: str) -> DataFrame:
    return t.users.select(F.col("id").alias(key), F.col("full_name").alias(f"{prefix}_name"),
                          F.col("phone").alias(f"{prefix}_phone"), F.col("email").alias(f"{prefix}_email"))


def doctor_appointments(t: ClinicTables, status: str | None = None, date: dt.date | None = None,
                        limit: int = 20, offset: int = 0) -> DataFrame:
    """Each doctor's appointments, earliest first, one page, with labels and patient contact."""
    a = _filter_status_date(t.appointments, status, date)
    a = a.join(t.users.select(F.col("id").alias("patient_id")), "patient_id", "left_semi")
    page = top_k_per_key(a, ["doctor_id"], [F.col("appointment_time").asc(), F.col("id").asc()],
                         limit, offset)
    return page.join(_person(t, "patient", "patient_id"), "patient_id").select(
        "doctor_id", "rank", "id", "appointment_time", date_label("appointment_time").alias("date"),
        time_label("appointment_time").alias("time"), "duration_minutes", "status",
        F.coalesce(F.col("notes"), F.lit("")).alias("notes"), "patient_id", "patient_name",
        "patient_phone", initial("patient_name").alias("patient_initial"))


def appointment_detail(t: ClinicTables) -> DataFrame:
    """For each appointment change request, the target appointment when the caller owns it."""
    r = t.write_requests.filter(F.col("route").isin(PATCH_APPOINTMENT, SET_STATUS, CANCEL))
    r = r.select("seq", target_int().alias("id"), F.col("actor_id").alias("doctor_id")).filter(
        F.col("id").isNotNull())
    a = t.appointments.select("id", "doctor_id", "appointment_time", "duration_minutes", "status",
                              "notes", "created_at", "patient_id")
    j = r.join(a, ["id", "doctor_id"]).join(_person(t, "patient", "patient_id"), "patient_id")
    return j.select("seq", "id", "appointment_time", "duration_minutes", "status", "notes", "created_at",
                    "patient_id", "patient_name", "patient_phone", "patient_email")


def all_appointments(t: ClinicTables, status: str | None = None, date: dt.date | None = None,
                     limit: int = 50, offset: int = 0) -> DataFrame:
    """Admin list of all appointments, latest first, one page, with both names."""
    a = _filter_status_date(t.appointments, status, date)
    ids = t.users.select("id")
    a = (a.join(ids.withColumnRenamed("id", "patient_id"), "patient_id", "left_semi")
         .join(ids.withColumnRenamed("id", "doctor_id"), "doctor_id", "left_semi"))
    page = top_k(a, [F.col("appointment_time").desc(), F.col("id").desc()], limit, offset)
    names = t.users.select("id", "full_name", "phone")
    page = (page.join(names.select(F.col("id").alias("doctor_id"), F.col("full_name").alias("doctor_name")),
                      "doctor_id")
            .join(names.select(F.col("id").alias("patient_id"), F.col("full_name").alias("patient_name"),
                               F.col("phone").alias("patient_phone")), "patient_id"))
    return page.select(
        "rank", "id", "appointment_time", date_label("appointment_time").alias("date"),
        time_label("appointment_time").alias("time"), "duration_minutes", "status",
        F.coalesce(F.col("notes"), F.lit("")).alias("notes"), "doctor_id", "doctor_name",
        initial("doctor_name").alias("doctor_initial"), "patient_id", "patient_name",
        initial("patient_name").alias("patient_initial"), "patient_phone")


def todays_agenda(t: ClinicTables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Each doctor's appointments on the as_of date, by time, with a status badge."""
    d0, d1 = day_bounds(as_of)
    a = t.appointments.filter(in_range("appointment_time", d0, d1))
    a = a.join(_person(t, "patient", "patient_id"), "patient_id")
    by_time = Window.partitionBy("doctor_id").orderBy("appointment_time", "id")
    ranked = a.withColumn("position", F.row_number().over(by_time))
    return ranked.select(
        "doctor_id", "id", "position", "appointment_time", time_label("appointment_time").alias("time"),
        "duration_minutes", "status", status_badge("status").alias("badge"),
        F.coalesce(F.col("notes"), F.lit("")).alias("notes"), "patient_id", "patient_name",
        initial("patient_name").alias("initial"))


def doctor_directory(t: ClinicTables, specialization_id: int | None = None, search: str | None = None,
                     as_of: dt.datetime = AS_OF) -> DataFrame:
    """Public directory of live, active doctors by name, with specialty and visit counts."""
    from clinicflow.functions.text import matches_any
    d0, d1 = day_bounds(as_of)
    docs = t.users.filter((F.col("role") == "doctor") & (F.col("is_deleted") == F.lit(False))
                          & (F.col("is_active") == F.lit(True)))
    if specialization_id is not None:
        docs = docs.filter(F.col("specialization_id") == specialization_id)
    docs = docs.filter(matches_any(search, "full_name")).select(
        "id", "full_name", "phone", F.col("specialization_id").alias("_sid"))
    spec = t.specializations.select(F.col("id").alias("_sid"), F.col("id").alias("specialization_id"),
                                    F.col("name").alias("_sname"))
    counts = t.appointments.groupBy(F.col("doctor_id").alias("id")).agg(
        F.count_if(F.col("status") == "completed").alias("total_completed"),
        F.count_if((F.col("status") == "scheduled") & in_range("appointment_time", d0, d1)).alias("todays_count"))
    j = docs.join(spec, "_sid", "left").join(counts, "id", "left")
    ranked = global_rank(j, [F.col("full_name").asc(), F.col("id").asc()], rank_col="position")
    return ranked.select(
        F.col("position").cast("int").alias("position"), "id", "full_name", "phone",
        F.when(F.col("_sname").isNull() | (F.col("_sname") == ""), F.lit("General"))
        .otherwise(F.col("_sname")).alias("specialization"),
        "specialization_id",
        F.coalesce(F.col("total_completed"), F.lit(0)).cast("bigint").alias("total_completed"),
        F.coalesce(F.col("todays_count"), F.lit(0)).cast("bigint").alias("todays_count"))


def patient_details(t: ClinicTables, k: int = 5) -> DataFrame:
    """For every doctor and live patient they have seen: profile plus the k latest visits together."""
    pats = t.users.filter((F.col("role") == "patient") & (F.col("is_deleted") == F.lit(False))).select(
        F.col("id").alias("patient_id"), "full_name", "phone", "email", "date_of_birth", "created_at")
    a = t.appointments.join(pats.select("patient_id"), "patient_id", "left_semi")
    top = top_k_per_key(a, ["doctor_id", "patient_id"],
                        [F.col("appointment_time").desc(), F.col("id").desc()], k)
    item = F.struct("id", "appointment_time", "status", "notes", "duration_minutes")
    lists = top.groupBy("doctor_id", "patient_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("rank"), item.alias("a")))).alias("_l"))
    lists = lists.select("doctor_id", "patient_id",
                         F.transform("_l", lambda x: x["a"]).alias("recent_appointments"))
    return lists.join(pats, "patient_id").select(
        "doctor_id", "patient_id", "full_name", "phone", "email", "date_of_birth", "created_at",
        "recent_appointments")


def notification_inbox(t: ClinicTables, limit: int = 20) -> DataFrame:
    """Every user's latest notifications, each carrying the user's total unread count."""
    n = t.notifications
    unread = n.groupBy("user_id").agg(F.count_if(F.col("is_read") == F.lit(False)).alias("unread_total"))
    top = top_k_per_key(n, ["user_id"], [F.col("created_at").desc_nulls_first(), F.col("id").desc()], limit)
    return top.join(unread, "user_id").select("user_id", "rank", "id", "message", "is_read", "created_at",
                                               F.col("unread_total").cast("bigint").alias("unread_total"))


def user_activity(t: ClinicTables, limit: int = 10) -> DataFrame:
    """Each actor's most recent audit entries."""
    a = t.audit_logs_all.filter(F.col("changed_by").isNotNull())
    top = top_k_per_key(a, ["changed_by"], [F.col("changed_at").desc(), F.col("id").desc()], limit)
    return top.select("changed_by", "rank", "id", "table_name", "operation", "changed_at", "row_data")


def system_activity(t: ClinicTables, limit: int = 20) -> DataFrame:
    """The most recent audit entries overall, with the actor's name and role when known."""
    page = top_k(t.audit_logs_all, [F.col("changed_at").desc(), F.col("id").desc()], limit)
    actors = t.users.select(F.col("id").alias("changed_by"), F.col("full_name").alias("actor_name"),
                            F.col("role").alias("actor_role"))
    return page.join(actors, "changed_by", "left").select(
        "rank", "id", "table_name", "operation", "changed_by", "changed_at", "actor_name", "actor_role")
