"""One entry per query: each takes (spark, data_dir) and returns a DataFrame.

`data_dir` holds one `<table>.parquet` per clinic table. Parameters take their
documented defaults (as_of 2024-01-15 12:00:00); call the plan functions
directly for other values. Jobs that write take an `out_dir`; without one they write to a fresh folder
`streams/<job>-<random>/out` in the session's checkpoint folder. Encrypted text written to an
`out_dir` needs a key from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.config import encryption_key
from clinicflow.operators.materialize import materialize
from clinicflow.plans import (access, audit, bookings, changes, consultations, directory, feeds, handover, periods, prescriptions, profiles, purge, quality,
                              records, registration, reports, requests, reschedule, scheduling)
from clinicflow.plans.apply_log import process_write_requests as _process_log
from clinicflow.sources import loading
from clinicflow.sources.schemas import SCHEMAS
from clinicflow.sources.sinks import export_json, write_snapshot
from clinicflow.sources.sinks import write_tables as save_tables
from clinicflow.sources.tables import open_tables, table_path
from clinicflow.streaming import jobs as streams


def _folder(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """The output folder given, or a fresh one named for the job in the session's shared folder."""
    return out_dir or streams.run_dirs(spark, job)[0]


def _report(result: changes.ChangeResult, out_dir: str | None) -> DataFrame:
    """Write the change's snapshots and rejected requests; return its per-request report."""
    result.write(_folder(result.report.sparkSession, result.name, out_dir))
    return result.report


def doctor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.doctor_stats(open_tables(spark, data_dir))


def system_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.system_stats(open_tables(spark, data_dir))


def department_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.department_stats(open_tables(spark, data_dir))


def doctor_dashboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-doctor dashboard figures, written with today's agenda and recent patients of all doctors."""
    t = open_tables(spark, data_dir)
    out = _folder(spark, "doctor_dashboard", out_dir)
    write_snapshot(feeds.todays_agenda(t), f"{out}/todays_agenda.parquet")
    # The other parts read all appointments, but no long text: remove re-delivered copies once for both.
    t = t.with_tables({"appointments": materialize(t.appointments.drop("notes", "created_at", "updated_at"))})
    write_snapshot(reports.recent_patients(t), f"{out}/recent_patients.parquet")
    write_snapshot(reports.doctor_dashboard(t), f"{out}/doctor_dashboard.parquet")
    return spark.read.parquet(f"{out}/doctor_dashboard.parquet")


def record_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.record_stats(open_tables(spark, data_dir))


def unread_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unread_counts(open_tables(spark, data_dir))


def latest_record_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_record_type(open_tables(spark, data_dir))


def recent_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_patients(open_tables(spark, data_dir))


def patient_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.patient_roster(open_tables(spark, data_dir))


def doctor_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.doctor_monthly_volume(open_tables(spark, data_dir))


def doctor_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.doctor_utilization(open_tables(spark, data_dir))


def active_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.active_medications(open_tables(spark, data_dir))


def medicines_taken_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return prescriptions.medicines_taken_together(open_tables(spark, data_dir))


def approx_total_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_total_patients(open_tables(spark, data_dir))


def user_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.user_search(open_tables(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.user_profiles(open_tables(spark, data_dir))


def patient_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.patient_lookup(open_tables(spark, data_dir))


def doctor_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.doctor_lookup(open_tables(spark, data_dir))


def identity_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.identity_resolve(open_tables(spark, data_dir))


def identity_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.identity_exists(open_tables(spark, data_dir))


def specialization_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.specialization_list(open_tables(spark, data_dir))


def doctor_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.doctor_appointments(open_tables(spark, data_dir))


def appointment_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.appointment_detail(open_tables(spark, data_dir))


def all_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.all_appointments(open_tables(spark, data_dir))


def todays_agenda(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.todays_agenda(open_tables(spark, data_dir))


def doctor_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.doctor_directory(open_tables(spark, data_dir))


def patient_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.patient_details(open_tables(spark, data_dir))


def notification_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.notification_inbox(open_tables(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.user_activity(open_tables(spark, data_dir))


def system_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.system_activity(open_tables(spark, data_dir))


def records_decrypted_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.records_decrypted_view(open_tables(spark, data_dir), encryption_key(spark))


def doctor_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.doctor_records(open_tables(spark, data_dir), encryption_key(spark))


def record_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.record_detail(open_tables(spark, data_dir), encryption_key(spark))


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.patient_summary(open_tables(spark, data_dir), encryption_key(spark))


def decrypt_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.decrypt_columns(open_tables(spark, data_dir), encryption_key(spark))


def encrypt_columns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encrypted record text, written as a new medical_records snapshot and read back, so every read sees the same IVs."""
    key = encryption_key(spark, lasting=out_dir is not None)
    path = f"{_folder(spark, 'encrypt_columns', out_dir)}/medical_records.parquet"
    write_snapshot(records.encrypt_records_table(open_tables(spark, data_dir), key), path)
    return spark.read.parquet(path).select("id", "diagnosis", "notes", "diagnosis_encrypted", "notes_encrypted")


def rotate_encryption_key(spark: SparkSession, stored: DataFrame, old_key: str, new_key: str,
                          out_dir: str | None = None) -> DataFrame:
    """Move the encrypted text of `stored` medical records to a new key.

    Writes the new snapshot and a list of the values that the old key does not open; the old snapshot stays.
    """
    out = _folder(spark, "rotate_encryption_key", out_dir)
    states = [f"{c}_state" for c in records.ENCRYPTED]
    write_snapshot(records.rotate_key(stored, old_key, new_key), f"{out}/rotated.parquet")
    rotated = spark.read.parquet(f"{out}/rotated.parquet")
    write_snapshot(rotated.drop(*states), f"{out}/medical_records.parquet")
    failed = [F.when(F.col(f"{c}_state") == "failed", F.lit(c)) for c in records.ENCRYPTED]
    write_snapshot(rotated.select("id", F.explode(F.array_compact(F.array(*failed))).alias("column_name")),
                   f"{out}/failed_values.parquet")
    return rotated.select("id", *states, *[f"{c}_encrypted" for c in records.ENCRYPTED])


def slot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return scheduling.slot_conflicts(open_tables(spark, data_dir))


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return scheduling.double_bookings(open_tables(spark, data_dir))


def available_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return scheduling.available_slots(open_tables(spark, data_dir))


def next_free_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    return scheduling.next_free_slot(open_tables(spark, data_dir))


def shared_free_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return consultations.shared_free_slots(open_tables(spark, data_dir))


def cover_absent_doctors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Who takes over the coming visits of doctors who are gone; the appointments after the hand-over are written."""
    report, appointments = handover.cover_absent_doctors(open_tables(spark, data_dir))
    save_tables({"appointments": appointments}, _folder(spark, "cover_absent_doctors", out_dir))
    return report


def patients_by_period(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct patients per doctor and period, answered from monthly summaries that are written first."""
    path = f"{_folder(spark, 'patients_by_period', out_dir)}/monthly_patients.parquet"
    write_snapshot(periods.monthly_patients(open_tables(spark, data_dir)), path)
    return periods.patients_by_period(spark.read.parquet(path))


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_violations(open_tables(spark, data_dir))


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unique_violations(open_tables(spark, data_dir))


def fk_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fk_violations(open_tables(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All constraint violations; each table is written as clean rows and quarantined rows."""
    t = open_tables(spark, data_dir)
    out = _folder(spark, "data_quality_report", out_dir)
    report = materialize(quality.data_quality_report(t))
    for name in quality.quality_tables():
        clean, bad = quality.split_offending(t, name, report)
        write_snapshot(clean, f"{out}/clean/{name}.parquet")
        write_snapshot(bad, f"{out}/quarantine/{name}.parquet")
    return report


def visible_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.visible_rows(open_tables(spark, data_dir))


def visible_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.visible_files(open_tables(spark, data_dir))


def authorize_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Allowed flag per change request; denied requests are written apart."""
    t = open_tables(spark, data_dir)
    verdict = access.authorize_changes(t)
    denied = t.write_requests.join(verdict.filter(~F.col("allowed")).select("seq"), "seq", "left_semi")
    write_snapshot(denied, f"{_folder(spark, 'authorize_changes', out_dir)}/denied_requests.parquet")
    return verdict


def validate_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validation outcome per request; valid requests and the quarantine are written apart."""
    t = open_tables(spark, data_dir)
    out = _folder(spark, "validate_requests", out_dir)
    judged = materialize(requests.judged_requests(t.write_requests))
    ok, bad = requests.quarantine(judged)
    write_snapshot(ok, f"{out}/accepted_requests.parquet")
    write_snapshot(bad, f"{out}/quarantined_requests.parquet")
    return judged.select("seq", "route", F.col("reason").isNull().alias("valid"), "reason")


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.apply_defaults(open_tables(spark, data_dir))


def booking_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.booking_notifications(open_tables(spark, data_dir))


def append_notifications(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(changes.append_notifications(open_tables(spark, data_dir)), out_dir)


def mark_read(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(changes.mark_read(open_tables(spark, data_dir)), out_dir)


def mark_all_read(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(changes.mark_all_read(open_tables(spark, data_dir)), out_dir)


def toggle_active(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(changes.toggle_active(open_tables(spark, data_dir)), out_dir)


def soft_delete_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(changes.soft_delete_users(open_tables(spark, data_dir)), out_dir)


def upsert_settings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(changes.upsert_settings(open_tables(spark, data_dir)), out_dir)


def set_appointment_status(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(changes.set_appointment_status(open_tables(spark, data_dir)), out_dir)


def cancel_appointments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(changes.cancel_appointments(open_tables(spark, data_dir)), out_dir)


def soft_delete_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(changes.soft_delete_records(open_tables(spark, data_dir)), out_dir)


def patch_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(changes.patch_records(open_tables(spark, data_dir), encryption_key(spark, lasting=out_dir is not None)), out_dir)


def ingest_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(changes.ingest_records(open_tables(spark, data_dir), encryption_key(spark, lasting=out_dir is not None)), out_dir)


def cascade_delete(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(changes.cascade_delete(open_tables(spark, data_dir)), out_dir)


def purge_deleted(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What goes when all marked rows are deleted for good; the tables that are left and the new audit log are written."""
    result = purge.purge_deleted(open_tables(spark, data_dir))
    save_tables(result.tables, _folder(spark, "purge_deleted", out_dir))
    return result.report


def book_appointments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(bookings.book_appointments(open_tables(spark, data_dir)), out_dir)


def book_and_notify(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(bookings.book_and_notify(open_tables(spark, data_dir)), out_dir)


def register_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(registration.register_users(open_tables(spark, data_dir)), out_dir)


def update_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(profiles.update_profiles(open_tables(spark, data_dir)), out_dir)


def patch_appointments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(reschedule.patch_appointments(open_tables(spark, data_dir)), out_dir)


def load_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return loading.load_tables(spark, data_dir, _folder(spark, "load_tables", out_dir))


def audit_monthly_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return audit.audit_monthly_sink(open_tables(spark, data_dir), _folder(spark, "audit_monthly_sink", out_dir))


def restore_audited_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audited rows as they stood at the reference moment; entries that name no row are written apart."""
    restored, nameless = audit.restore_audited_rows(open_tables(spark, data_dir))
    write_snapshot(nameless, f"{_folder(spark, 'restore_audited_rows', out_dir)}/nameless_entries.parquet")
    return restored


def field_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.field_history(open_tables(spark, data_dir))


def snapshot_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit entries for all that profile updates, settings and the deletion of closed accounts change, taken from the tables
    before and after alone. The new tables are written, and the audit log with the new entries."""
    before = open_tables(spark, data_dir)
    out = _folder(spark, "snapshot_audit", out_dir)
    updated = before.with_tables(profiles.update_profiles(before).tables)
    updated = updated.with_tables(changes.upsert_settings(updated).tables)
    save_tables({"users": updated.users}, f"{out}/updated")  # the cascade reads the users several times
    updated = updated.with_tables({"users": spark.read.parquet(table_path(f"{out}/updated", "users"))})
    after = updated.with_tables(changes.cascade_delete(updated).tables)
    save_tables({name: after.table(name) for name in audit.AUDITED_KEYS}, out)
    entries = materialize(audit.snapshot_audit(before, before.with_tables(
        {name: spark.read.parquet(table_path(out, name)) for name in audit.AUDITED_KEYS})))
    write_snapshot(audit.with_entries(before.raw("audit_logs_all"), entries), table_path(out, "audit_logs_all"))
    return entries


def process_write_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    result = _process_log(open_tables(spark, data_dir), encryption_key(spark, lasting=out_dir is not None))
    result.write(_folder(spark, "process_write_requests", out_dir))
    return result.report.select("seq", "route", "accepted", "reason")


def request_outcomes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What became of every request of the front desk's log, with the audit entry of each change."""
    desk = spark.read.schema(SCHEMAS["write_requests"]).parquet(table_path(data_dir, "desk_requests"))
    result = _process_log(open_tables(spark, data_dir).with_tables({"write_requests": desk}),
                          encryption_key(spark, lasting=out_dir is not None))
    result.write(_folder(spark, "request_outcomes", out_dir))
    return result.report


def audit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.run_audit_stream(spark, data_dir)


def notification_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.run_notification_stream(spark, data_dir)


def unread_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.run_unread_counts_stream(spark, data_dir)


def validate_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.run_validation_stream(spark, data_dir)


def apply_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.run_apply_requests_stream(spark, data_dir)


def patch_appointments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.run_patch_stream(spark, data_dir)


def audit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row for every change that the write-request log makes to users, records and settings."""
    return _process_log(open_tables(spark, data_dir), encryption_key(spark)).audit


def write_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the write log, persist every changed table and export the request report as JSON.

    Returns a manifest (output, path, rows) counted from what was written.
    """
    result = _process_log(open_tables(spark, data_dir), encryption_key(spark, lasting=out_dir is not None))
    out_dir = _folder(spark, "write_tables", out_dir)
    result.write(out_dir)
    export_json(result.report, f"{out_dir}/report.json")
    outputs = {name: table_path(out_dir, name) for name in result.tables}
    parts = [spark.read.parquet(path).select(F.lit(name).alias("output"), F.lit(path).alias("path"))
             for name, path in outputs.items()]
    parts.append(spark.read.schema(result.report.schema).json(f"{out_dir}/report.json").select(
        F.lit("report").alias("output"), F.lit(f"{out_dir}/report.json").alias("path")))
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    return manifest.groupBy("output", "path").agg(F.count("*").alias("rows"))
