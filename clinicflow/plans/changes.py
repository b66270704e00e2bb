"""Bulk changes: the write-request log applied to table snapshots.

Every operator takes the stored tables, reads its requests from the log, and
returns a `ChangeResult`: a per-request report, the new table snapshots, and the
rejected requests with their reason. Results equal applying the requests one
at a time in `seq` order; where requests touch different rows independently
the order only matters per row, so it is a window or an aggregate per key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.config import AS_OF
from clinicflow.functions.crypto import encrypt_text
from clinicflow.functions.dates import ts_lit
from clinicflow.functions.flags import live
from clinicflow.functions.labels import DOCTOR_MESSAGE, PATIENT_MESSAGE, message_time
from clinicflow.functions.requests import (CANCEL, CREATE_RECORD, DELETE_ACCOUNT, DELETE_RECORD, MARK_ALL_READ,
                                           MARK_READ, PUT_SETTING, SET_STATUS, TOGGLE_USER, UPDATE_RECORD, body_map,
                                           field, has_key, target_int)
from clinicflow.operators.materialize import materialize
from clinicflow.plans.reports import RECORD_TYPES, STATUSES
from clinicflow.plans.requests import next_ids
from clinicflow.sources.sinks import write_snapshot, write_tables
from clinicflow.sources.tables import ClinicTables, table_path


@dataclass
class ChangeResult:
    """Outcome of one bulk change."""

    report: DataFrame
    tables: dict[str, DataFrame] = dc_field(default_factory=dict)
    rejected: DataFrame | None = None
    name: str = "change"
    changed: DataFrame | None = None  # changed rows with the seq of their request, where another job needs them

    def write(self, out_dir: str) -> None:
        """Write the new snapshots and the rejected requests under out_dir."""
        write_tables(self.tables, out_dir)
        if self.rejected is not None:
            write_snapshot(self.rejected, table_path(f"{out_dir}/rejected", self.name))


def _requests(t: ClinicTables, route: str) -> DataFrame:
    return t.write_requests.filter(F.col("route") == route).withColumn("b", body_map())


def _rejected(report: DataFrame, t: ClinicTables) -> DataFrame:
    """The rejected requests as stored, with their reason."""
    bad = report.filter(~F.col("accepted")).select("seq", "reason")
    return t.write_requests.join(bad, "seq")


def _now(as_of: dt.datetime) -> Column:
    return ts_lit(as_of)


# ---------------------------------------------------------------- notifications

def booking_notifications(t: ClinicTables, appointments: DataFrame | None = None) -> DataFrame:
    """The two messages of every booking: the doctor's first, then the patient's."""
    a = t.appointments if appointments is None else appointments
    when_ = message_time("appointment_time")
    msgs = F.array(
        F.struct(F.lit("doctor").alias("recipient"), F.col("doctor_id").alias("user_id"),
                 F.concat(F.lit(DOCTOR_MESSAGE), when_).alias("message")),
        F.struct(F.lit("patient").alias("recipient"), F.col("patient_id").alias("user_id"),
                 F.concat(F.lit(PATIENT_MESSAGE), when_).alias("message")))
    return a.select(F.col("id").alias("appointment_id"), "created_at", F.inline(msgs)).select(
        "appointment_id", "recipient", "user_id", "message", F.lit(False).alias("is_read"), "created_at")


def append_notifications(t: ClinicTables, as_of: dt.datetime = AS_OF,
                         appointments: DataFrame | None = None) -> ChangeResult:
    """Append every booking's two messages to the notifications table as unread rows with new ids.

    New ids keep the order (appointment id, doctor before patient) without a
    global sort: id = stored max + 2 * (appointment id - smallest appointment id) + 1 or 2.
    """
    msgs = booking_notifications(t, appointments)
    top = t.notifications.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    low = msgs.agg(F.min("appointment_id")).scalar()
    new_id = top + (F.col("appointment_id") - low) * 2 + F.when(F.col("recipient") == "doctor", 1).otherwise(2)
    new = msgs.select("appointment_id", "recipient", new_id.cast("bigint").alias("id"), "user_id", "message",
                      F.lit(False).alias("is_read"), _now(as_of).alias("created_at"))
    table = t.notifications.unionByName(new.select(*t.notifications.columns))
    return ChangeResult(new, {"notifications": table}, None, "append_notifications")


def mark_read(t: ClinicTables) -> ChangeResult:
    """Mark single notifications read for their owners; an already read message still succeeds."""
    r = _requests(t, MARK_READ).withColumn("id", target_int())
    n = t.notifications.select("id", F.col("user_id").alias("actor_id"), F.lit(True).alias("_hit"))
    j = r.join(n, ["id", "actor_id"], "left")
    ok = F.coalesce(F.col("_hit"), F.lit(False))
    report = j.select("seq", ok.alias("accepted"), F.when(~ok, F.lit("not_found")).alias("reason"))
    hits = j.filter(ok).select("id").distinct().withColumn("_mark", F.lit(True))
    table = t.notifications.join(hits, "id", "left").withColumn(
        "is_read", F.when(F.col("_mark"), F.lit(True)).otherwise(F.col("is_read"))).select(*t.notifications.columns)
    return ChangeResult(report, {"notifications": table}, _rejected(report, t), "mark_read")


def mark_all_read(t: ClinicTables) -> ChangeResult:
    """Each user's first read-all request marks all their unread messages; later ones mark 0."""
    r = _requests(t, MARK_ALL_READ)
    first = r.filter(F.col("actor_id").isNotNull()).groupBy("actor_id").agg(F.min("seq").alias("seq"))
    unread = t.notifications.filter(F.col("is_read") == F.lit(False)).groupBy(
        F.col("user_id").alias("actor_id")).agg(F.count("*").alias("marked"))
    counts = first.join(unread, "actor_id").select("seq", "marked")
    report = r.select("seq").join(counts, "seq", "left").select(
        "seq", F.coalesce("marked", F.lit(0)).cast("bigint").alias("marked"))
    users = first.select(F.col("actor_id").alias("user_id"), F.lit(True).alias("_mark"))
    n = t.notifications
    table = n.join(users, "user_id", "left").withColumn(
        "is_read", F.when(F.col("_mark") & (F.col("is_read") == F.lit(False)), F.lit(True))
        .otherwise(F.col("is_read"))).select(*n.columns)
    return ChangeResult(report, {"notifications": table}, None, "mark_all_read")


# ---------------------------------------------------------------- users

def toggle_active(t: ClinicTables, as_of: dt.datetime = AS_OF) -> ChangeResult:
    """Flip is_active of non-admin users once per toggle request (null stays null)."""
    r = _requests(t, TOGGLE_USER)
    u = t.users.select(F.col("id").alias("target_id"), F.col("role"), F.col("is_active").alias("_was"))
    j = r.join(u, "target_id", "left")
    ok = F.col("role").isNotNull() & (F.col("role") != "admin")
    j = j.withColumn("accepted", F.coalesce(ok, F.lit(False)))
    w = Window.partitionBy("target_id").orderBy("seq")
    flips = F.sum(F.col("accepted").cast("int")).over(w)
    j = j.withColumn("_flips", flips)
    after = F.when(F.col("accepted"), F.when((F.col("_flips") % 2) == 1, ~F.col("_was")).otherwise(F.col("_was")))
    report = j.select("seq", "accepted", F.when(~F.col("accepted"), F.lit("not_found")).alias("reason"),
                      after.alias("is_active_after"))
    total = j.filter("accepted").groupBy(F.col("target_id").alias("id")).agg(F.count("*").alias("_n"))
    users = t.users.join(total, "id", "left").withColumn(
        "is_active", F.when((F.coalesce("_n", F.lit(0)) % 2) == 1, ~F.col("is_active")).otherwise(F.col("is_active"))
    ).withColumn("updated_at", F.when(F.col("_n").isNotNull(), _now(as_of)).otherwise(F.col("updated_at")))
    return ChangeResult(report, {"users": users.select(*t.users.columns)}, _rejected(report, t), "toggle_active")


def soft_delete_users(t: ClinicTables, as_of: dt.datetime = AS_OF) -> ChangeResult:
    """Mark requesting users deleted and inactive; repeats succeed; nothing cascades."""
    r = _requests(t, DELETE_ACCOUNT)
    u = t.users.select(F.col("id").alias("actor_id"), F.lit(True).alias("_hit"))
    j = r.join(u, "actor_id", "left")
    ok = F.coalesce(F.col("_hit"), F.lit(False))
    report = j.select("seq", ok.alias("accepted"), F.when(~ok, F.lit("not_found")).alias("reason"))
    gone = j.filter(ok).select(F.col("actor_id").alias("id")).distinct().withColumn("_del", F.lit(True))
    users = (t.users.join(gone, "id", "left")
             .withColumn("is_deleted", F.when(F.col("_del"), F.lit(True)).otherwise(F.col("is_deleted")))
             .withColumn("is_active", F.when(F.col("_del"), F.lit(False)).otherwise(F.col("is_active")))
             .withColumn("updated_at", F.when(F.col("_del"), _now(as_of)).otherwise(F.col("updated_at"))))
    return ChangeResult(report, {"users": users.select(*t.users.columns)}, _rejected(report, t),
                        "soft_delete_users")


# ---------------------------------------------------------------- settings

def upsert_settings(t: ClinicTables, as_of: dt.datetime = AS_OF) -> ChangeResult:
    """Insert new setting keys and replace value and time of existing ones; the last request per key wins.

    The winner is chosen by a match flag, so a null value overwrites too.
    """
    r = _requests(t, PUT_SETTING).filter(
        F.col("target_id").isNotNull() & (F.col("target_id") != "") & F.col("b").isNotNull()
        & has_key(F.col("b"), "value"))
    last = r.groupBy(F.col("target_id").alias("key")).agg(
        F.max_by(F.col("b").getItem("value"), F.col("seq")).alias("_v"))
    last = last.withColumn("_new", F.lit(True))
    s = t.system_settings
    j = s.join(last, "key", "full")
    table = j.select("key", F.when(F.col("_new"), F.col("_v")).otherwise(F.col("value")).alias("value"),
                     F.when(F.col("_new"), _now(as_of)).otherwise(F.col("updated_at")).alias("updated_at"))
    return ChangeResult(table, {"system_settings": table}, None, "upsert_settings")


# ---------------------------------------------------------------- appointments

def _owned_appointment(t: ClinicTables, route: str) -> DataFrame:
    """Requests of a route joined to the appointment they target when the caller is its doctor."""
    r = _requests(t, route).withColumn("id", target_int())
    a = t.appointments.select("id", F.col("doctor_id").alias("actor_id"), F.col("status").alias("_cur"),
                              F.col("appointment_time").alias("_time"), F.lit(True).alias("_own"))
    return r.join(a, ["id", "actor_id"], "left")


def set_appointment_status(t: ClinicTables, as_of: dt.datetime = AS_OF, allow_past: bool = False) -> ChangeResult:
    """Owner-only status changes; any transition between the three statuses is allowed.

    Changes to appointments before as_of are refused unless allow_past (for backfills).
    """
    j = _owned_appointment(t, SET_STATUS)
    new = field(F.col("b"), "status")
    reason = (F.when(new.isNull() | ~new.isin(*STATUSES), F.lit("bad_status"))
              .when(F.col("_own").isNull(), F.lit("not_found"))
              .when(F.lit(not allow_past) & (F.col("_time") < _now(as_of)), F.lit("past")))
    j = j.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).withColumn("_new", new)
    report = j.select("seq", "accepted", "reason", F.when(F.col("accepted"), F.col("_new")).alias("status_after"))
    last = j.filter("accepted").groupBy("id").agg(F.max_by("_new", "seq").alias("_final"))
    a = t.appointments.join(last, "id", "left")
    table = (a.withColumn("status", F.coalesce("_final", "status"))
             .withColumn("updated_at", F.when(F.col("_final").isNotNull(), _now(as_of)).otherwise(F.col("updated_at")))
             .select(*t.appointments.columns))
    return ChangeResult(report, {"appointments": table}, _rejected(report, t), "set_appointment_status")


def _with_first(requests: DataFrame, eligible: Column) -> DataFrame:
    """Add `_first`: the earliest seq among the eligible requests for the same id.

    Requests that could not succeed anyway, such as a stranger's, do not count.
    """
    first = requests.filter(eligible).groupBy("id").agg(F.min("seq").alias("_first"))
    return requests.join(first, "id", "left")


def cancel_appointments(t: ClinicTables, as_of: dt.datetime = AS_OF, allow_past: bool = False) -> ChangeResult:
    """Owner-only cancellations of scheduled appointments; a repeat is rejected.

    Appointments before as_of cannot be cancelled unless allow_past (for backfills).
    """
    j = _owned_appointment(t, CANCEL)
    late = F.lit(not allow_past) & (F.col("_time") < _now(as_of))
    j = _with_first(j, F.col("_own") & (F.col("_cur") == "scheduled") & ~late)
    reason = (F.when(F.col("_own").isNull(), F.lit("not_found"))
              .when(~F.coalesce(F.col("_cur") == "scheduled", F.lit(False)), F.lit("not_scheduled"))
              .when(late, F.lit("past"))
              .when(F.col("seq") > F.col("_first"), F.lit("not_scheduled")))
    j = j.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    report = j.select("seq", "accepted", "reason")
    done = j.filter("accepted").select("id").withColumn("_c", F.lit(True))
    a = t.appointments.join(done, "id", "left")
    table = (a.withColumn("status", F.when(F.col("_c"), F.lit("cancelled")).otherwise(F.col("status")))
             .withColumn("updated_at", F.when(F.col("_c"), _now(as_of)).otherwise(F.col("updated_at")))
             .select(*t.appointments.columns))
    return ChangeResult(report, {"appointments": table}, _rejected(report, t), "cancel_appointments")


# ---------------------------------------------------------------- medical records

def _owned_live_record(t: ClinicTables, route: str) -> DataFrame:
    r = _requests(t, route).withColumn("id", target_int())
    m = t.medical_records.filter(live()).select("id", F.col("doctor_id").alias("actor_id"),
                                                F.col("record_type").alias("_type"), F.lit(True).alias("_own"))
    return r.join(m, ["id", "actor_id"], "left")


def soft_delete_records(t: ClinicTables, as_of: dt.datetime = AS_OF) -> ChangeResult:
    """Owner-only soft deletes of live records; a second delete of the same record is not found."""
    j = _owned_live_record(t, DELETE_RECORD)
    j = _with_first(j, F.col("_own"))
    ok = F.coalesce(F.col("_own") & (F.col("seq") == F.col("_first")), F.lit(False))
    report = j.select("seq", ok.alias("accepted"), F.when(~ok, F.lit("not_found")).alias("reason"))
    gone = j.filter(ok).select("id").withColumn("_d", F.lit(True))
    m = t.medical_records.join(gone, "id", "left")
    table = (m.withColumn("is_deleted", F.when(F.col("_d"), F.lit(True)).otherwise(F.col("is_deleted")))
             .withColumn("updated_at", F.when(F.col("_d"), _now(as_of)).otherwise(F.col("updated_at")))
             .select(*t.medical_records.columns))
    return ChangeResult(report, {"medical_records": table}, _rejected(report, t), "soft_delete_records")


def patch_records(t: ClinicTables, key: str, as_of: dt.datetime = AS_OF) -> ChangeResult:
    """Owner-only partial updates of live records; new text is stored encrypted.

    Acceptance does not depend on earlier patches, so the type after each
    request is the last given type up to it (a running window per record), and
    the snapshot takes the last given value of each column.
    """
    j = _owned_live_record(t, UPDATE_RECORD)
    b = F.col("b")
    given_type = field(b, "record_type")
    reason = (F.when(F.col("_own").isNull(), F.lit("not_found"))
              .when(given_type.isNotNull() & ~given_type.isin(*RECORD_TYPES), F.lit("bad_type")))
    j = (j.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
         .withColumn("_t", given_type).withColumn("_dg", field(b, "diagnosis")).withColumn("_nt", field(b, "notes")))
    w = Window.partitionBy("id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.last(F.when(F.col("accepted"), F.col("_t")), ignorenulls=True).over(w)
    report = j.select("seq", "accepted", "reason",
                      F.when(F.col("accepted"), F.coalesce(running, F.col("_type"))).alias("record_type_after"))
    acc = j.filter("accepted")
    final = acc.groupBy("id").agg(
        F.max_by("_t", F.when(F.col("_t").isNotNull(), F.col("seq"))).alias("_t"),
        F.max_by("_dg", F.when(F.col("_dg").isNotNull(), F.col("seq"))).alias("_dg"),
        F.max_by("_nt", F.when(F.col("_nt").isNotNull(), F.col("seq"))).alias("_nt"),
        F.lit(True).alias("_hit"))
    m = t.medical_records.join(final, "id", "left")
    table = (m.withColumn("record_type", F.coalesce("_t", "record_type"))
             .withColumn("diagnosis_encrypted", F.when(F.col("_dg").isNotNull(), encrypt_text("_dg", key))
                         .otherwise(F.col("diagnosis_encrypted")))
             .withColumn("notes_encrypted", F.when(F.col("_nt").isNotNull(), encrypt_text("_nt", key))
                         .otherwise(F.col("notes_encrypted")))
             .withColumn("diagnosis", F.when(F.col("_dg").isNotNull(), F.lit(None)).otherwise(F.col("diagnosis")))
             .withColumn("notes", F.when(F.col("_nt").isNotNull(), F.lit(None)).otherwise(F.col("notes")))
             .withColumn("updated_at", F.when(F.col("_hit"), _now(as_of)).otherwise(F.col("updated_at")))
             .select(*t.medical_records.columns))
    return ChangeResult(report, {"medical_records": table}, _rejected(report, t), "patch_records")


def ingest_records(t: ClinicTables, key: str, as_of: dt.datetime = AS_OF) -> ChangeResult:
    """Insert new records from requests; diagnosis and notes are stored only encrypted."""
    r = _requests(t, CREATE_RECORD)
    b = F.col("b")
    ids = t.users.select("id")
    r = (r.withColumn("patient_id", field(b, "patient_id")).withColumn("record_type", field(b, "record_type"))
         .join(ids.select(F.col("id").alias("actor_id"), F.lit(True).alias("_actor")), "actor_id", "left")
         .join(ids.select(F.col("id").alias("patient_id"), F.lit(True).alias("_patient")), "patient_id", "left"))
    reason = (F.when(F.col("_actor").isNull(), F.lit("bad_actor"))
              .when(F.col("patient_id").isNull(), F.lit("missing_field"))
              .when(F.col("record_type").isNull() | ~F.col("record_type").isin(*RECORD_TYPES), F.lit("bad_type"))
              .when(F.col("_patient").isNull(), F.lit("patient_not_found")))
    r = r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    new_id = next_ids(t.raw("medical_records").select("id"), F.col("seq"))
    acc = F.col("accepted")
    report = r.select("seq", "accepted", "reason", F.when(acc, new_id).alias("record_id"),
                      F.when(acc, F.col("patient_id")).alias("patient_id"),
                      F.when(acc, F.col("actor_id")).alias("doctor_id"),
                      F.when(acc, F.col("record_type")).alias("record_type"))
    now = _now(as_of)
    new_rows = r.filter(acc).select(
        new_id.alias("id"), "patient_id", F.col("actor_id").alias("doctor_id"), "record_type",
        F.lit(None).cast("string").alias("diagnosis"), F.lit(None).cast("string").alias("notes"),
        F.lit(False).alias("is_deleted"), now.alias("created_at"), now.alias("updated_at"),
        encrypt_text(field(b, "diagnosis"), key).alias("diagnosis_encrypted"),
        encrypt_text(field(b, "notes"), key).alias("notes_encrypted"))
    table = t.medical_records.unionByName(new_rows)
    return ChangeResult(report, {"medical_records": table}, _rejected(report, t), "ingest_records")


# ---------------------------------------------------------------- hard delete

def cascade_delete(t: ClinicTables) -> ChangeResult:
    """Hard-delete soft-deleted users with the schema's cascades, unless other rows still reference them.

    Blockers are judged on the stored tables. Removed-row counts come from
    per-key aggregates joined onto the deletable users, never from row pairs.
    """
    cand = t.users.filter(F.col("is_deleted") == F.lit(True)).select(F.col("id").alias("user_id"))
    appts, recs = t.raw("appointments"), t.raw("medical_records")
    flag = lambda df, col, name: df.select(F.col(col).alias("user_id")).distinct().withColumn(name, F.lit(True))
    c = (cand.join(flag(appts, "doctor_id", "_b1"), "user_id", "left")
         .join(flag(recs, "doctor_id", "_b2"), "user_id", "left")
         .join(flag(t.raw("notifications"), "user_id", "_b3"), "user_id", "left"))
    blocked = (F.when(F.col("_b1"), F.lit("doctor_appointments")).when(F.col("_b2"), F.lit("doctor_records"))
               .when(F.col("_b3"), F.lit("notifications")))
    c = c.select("user_id", blocked.alias("blocked_by"))
    c = materialize(c)  # read by the report and by each of the six tables
    gone = c.filter(F.col("blocked_by").isNull()).select("user_id")

    def per_user(df: DataFrame, col: str, name: str) -> DataFrame:
        return df.groupBy(F.col(col).alias("user_id")).agg(F.count("*").alias(name))

    rec_owner = recs.select("id", F.col("patient_id").alias("user_id"))
    files = t.raw("files").join(rec_owner.withColumnRenamed("id", "record_id"), "record_id")
    links = t.raw("record_medications").join(rec_owner.withColumnRenamed("id", "record_id"), "record_id")
    counts = (c.join(per_user(appts, "patient_id", "appointments_removed"), "user_id", "left")
              .join(per_user(recs, "patient_id", "records_removed"), "user_id", "left")
              .join(per_user(files, "user_id", "files_removed"), "user_id", "left")
              .join(per_user(links, "user_id", "links_removed"), "user_id", "left")
              .join(per_user(t.raw("doctor_availability"), "doctor_id", "hours_removed"), "user_id", "left"))
    names = ["appointments_removed", "records_removed", "files_removed", "links_removed", "hours_removed"]
    report = counts.select("user_id", "blocked_by", *[
        F.when(F.col("blocked_by").isNull(), F.coalesce(F.col(n), F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias(n) for n in names])

    g = gone.withColumnRenamed("user_id", "_gone")
    removed_recs = materialize(recs.join(g, recs["patient_id"] == g["_gone"], "left_semi").select(F.col("id").alias("record_id")))
    tables = {
        "users": t.raw("users").join(g, F.col("id") == F.col("_gone"), "left_anti"),
        "appointments": appts.join(g, F.col("patient_id") == F.col("_gone"), "left_anti"),
        "medical_records": recs.join(g, F.col("patient_id") == F.col("_gone"), "left_anti"),
        "doctor_availability": t.raw("doctor_availability").join(g, F.col("doctor_id") == F.col("_gone"), "left_anti"),
        "files": t.raw("files").join(removed_recs, "record_id", "left_anti"),
        "record_medications": t.raw("record_medications").join(removed_recs, "record_id", "left_anti"),
    }
    return ChangeResult(report, tables, None, "cascade_delete")
