"""Hard deletion of everything marked deleted, with all rows that hang on it.

A marked user has to stay if a row that stays still needs them. Whoever stays keeps their own visits and records, and with these
the doctors named there. So the need spreads from patient to doctor until nobody new is needed; everyone else goes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.operators.materialize import materialize
from clinicflow.plans.audit import row_json, with_entries
from clinicflow.sources.tables import ClinicTables


def deleted() -> Column:
    """Marked deleted; a null flag is no mark."""
    return F.col("is_deleted").eqNullSafe(True)


@dataclass
class Purge:
    report: DataFrame  # table_name, row_key and removed for every row that is marked or goes
    tables: dict[str, DataFrame]  # what stays, and the audit log with one entry per deleted user and record


def needed_users(t: ClinicTables, marked: DataFrame) -> DataFrame:
    """Ids of the `marked` users (id) whom rows that stay name as the one notified or as the doctor."""
    visits = t.raw("appointments").select("patient_id", "doctor_id").unionByName(
        t.medical_records.where(~deleted()).select("patient_id", "doctor_id")).distinct()
    patients = marked.select(F.col("id").alias("patient_id"), F.lit(True).alias("may_go"))
    links = materialize(visits.join(marked.select(F.col("id").alias("doctor_id")), "doctor_id", "left_semi").join(
        patients, "patient_id", "left"))
    notified = t.notifications.select(F.col("user_id").alias("id")).join(marked, "id", "left_semi")
    needed = materialize(links.where("may_go is null").select(F.col("doctor_id").alias("id")).unionByName(notified).distinct())
    spread, latest = links.where("may_go and patient_id != doctor_id"), needed
    while True:
        latest = materialize(spread.join(latest.withColumnRenamed("id", "patient_id"), "patient_id", "left_semi").select(
            F.col("doctor_id").alias("id")).distinct().join(needed, "id", "left_anti"))
        if latest.isEmpty():
            return needed
        needed = needed.unionByName(latest)


def purge_deleted(t: ClinicTables, withdrawn: list[int] | None = None) -> Purge:
    """Delete marked users, marked records and `withdrawn` medications (by default the one with the smallest id) with all that
    belongs to them: a patient's visits and records, a doctor's hours, a record's files and prescriptions, a medication's prescriptions.
    """
    marked = t.users.where(deleted()).select("id")
    users = materialize(marked.join(needed_users(t, marked).withColumn("stays", F.lit(True)), "id", "left").select(
        "id", F.col("stays").isNull().alias("removed")))
    gone = users.where("removed").select("id")

    def of(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
        """Rows whose `column` names one of `parents` (id)."""
        return rows.join(parents.select(F.col("id").alias(column)), column, "left_semi")

    records = materialize(t.medical_records.where(deleted()).select("id").unionByName(
        of(t.medical_records, "patient_id", gone).select("id")).distinct())
    first = t.medications.agg(F.min("id").alias("id"))
    medications = of(t.medications, "id", first) if withdrawn is None else t.medications.where(F.col("id").isin(withdrawn))
    medications = materialize(medications.select("id"))
    links = t.raw("record_medications").select("record_id", "medication_id")
    keys = {
        "users": gone, "medical_records": records, "medications": medications,
        "appointments": of(t.raw("appointments"), "patient_id", gone).select("id"),
        "doctor_availability": of(t.doctor_availability, "doctor_id", gone).select("id"),
        "files": of(t.files, "record_id", records).select("id"),
        "record_medications": of(links, "record_id", records).unionByName(of(links, "medication_id", medications).select(*links.columns)),
    }
    keys = {name: materialize(rows.distinct()) for name, rows in keys.items()}

    def entries(name: str, key: Column, rows: DataFrame, removed: bool = True) -> DataFrame:
        return rows.select(F.lit(name).alias("table_name"), key.cast("string").alias("row_key"), F.lit(removed).alias("removed"))

    pair = F.concat_ws("/", "record_id", "medication_id")
    report = entries("users", F.col("id"), users.where("not removed"), removed=False)
    for name, rows in keys.items():
        report = report.unionByName(entries(name, pair if name == "record_medications" else F.col("id"), rows))

    tables = {name: t.raw(name).join(rows, rows.columns, "left_anti").select(*t.raw(name).columns) for name, rows in keys.items()}
    tables["notifications"] = t.raw("notifications")  # nobody goes who has any
    entries_of = [t.table(name).join(keys[name], "id", "left_semi").select(
        F.lit(name).alias("table_name"), F.col("id").cast("string").alias("row_key"), F.lit("DELETE").alias("operation"),
        row_json(t.table(name), F.col).alias("row_data")) for name in ("users", "medical_records")]
    tables["audit_logs_all"] = with_entries(t.raw("audit_logs_all"), entries_of[0].unionByName(entries_of[1]))
    return Purge(report, tables)
