"""Row-level access: what each principal may read, and which changes they may make.

The row policies of the clinic schema, evaluated for all principals at once as
joins. These are reporting filters, not a security boundary. Every principal
list is joined (never crossed) with the rows through the owner columns, and a
row naming the same person twice is counted once via `array_distinct`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.requests import (CANCEL, DELETE_RECORD, MARK_READ, PATCH_APPOINTMENT, SET_STATUS,
                                           UPDATE_RECORD, target_int)
from clinicflow.sources.tables import ClinicTables

APPOINTMENT_ROUTES = (PATCH_APPOINTMENT, SET_STATUS, CANCEL)
RECORD_ROUTES = (UPDATE_RECORD, DELETE_RECORD)


def principals(t: ClinicTables) -> DataFrame:
    """Users whose role is exactly 'patient' or 'doctor' (admins see everything and are not listed)."""
    return t.users.filter(F.col("role").isin("patient", "doctor")).select(F.col("id").alias("principal_id"))


def _owned(df: DataFrame, table: str, owners: list[str], id_col: str = "id") -> DataFrame:
    who = F.explode(F.array_distinct(F.array_compact(F.array(*[F.col(c) for c in owners]))))
    return df.select(who.alias("principal_id"), F.lit(table).alias("table_name"),
                     F.col(id_col).cast("string").alias("row_id"))


def visible_rows(t: ClinicTables) -> DataFrame:
    """(principal, table, row id) for every row of users, appointments, records and notifications they may read."""
    rows = reduce(DataFrame.unionByName, [
        _owned(t.users, "users", ["id"]),
        _owned(t.appointments, "appointments", ["patient_id", "doctor_id"]),
        _owned(t.medical_records, "medical_records", ["patient_id", "doctor_id"]),
        _owned(t.notifications, "notifications", ["user_id"]),
    ])
    return rows.join(principals(t), "principal_id", "left_semi")


def visible_files(t: ClinicTables) -> DataFrame:
    """(principal, file) for every file whose record names the principal as patient or doctor."""
    f = t.files.filter(F.col("record_id").isNotNull()).select(F.col("id").alias("file_id"),
                                                               F.col("record_id").alias("id"))
    r = t.medical_records.select("id", "patient_id", "doctor_id")
    j = f.join(r, "id")
    who = F.explode(F.array_distinct(F.array_compact(F.array("patient_id", "doctor_id"))))
    out = j.select(who.alias("principal_id"), "file_id")
    return out.join(principals(t), "principal_id", "left_semi")


def authorize_changes(t: ClinicTables) -> DataFrame:
    """Split change requests on existing rows into allowed and denied by the row policies."""
    req = t.write_requests.filter(F.col("route").isin(*APPOINTMENT_ROUTES, *RECORD_ROUTES, MARK_READ)).select(
        "seq", "route", "actor_id", "actor_role", target_int().alias("tid"))
    owners = reduce(DataFrame.unionByName, [
        t.appointments.select(F.lit("a").alias("_kind"), F.col("id").alias("tid"),
                              F.array("patient_id", "doctor_id").alias("_owners")),
        t.medical_records.select(F.lit("r").alias("_kind"), F.col("id").alias("tid"),
                                 F.array("doctor_id").alias("_owners")),
        t.notifications.select(F.lit("n").alias("_kind"), F.col("id").alias("tid"),
                               F.array("user_id").alias("_owners")),
    ])
    kind = (F.when(F.col("route").isin(*APPOINTMENT_ROUTES), "a")
            .when(F.col("route").isin(*RECORD_ROUTES), "r").otherwise("n"))
    j = req.withColumn("_kind", kind).join(owners, ["_kind", "tid"], "left")
    found = F.col("_owners").isNotNull() & F.col("actor_id").isNotNull() & F.col("tid").isNotNull()
    owner = F.coalesce(F.array_contains("_owners", F.col("actor_id")), F.lit(False))
    allowed = found & ((F.col("actor_role") == "admin") | owner)
    return j.select("seq", F.coalesce(allowed, F.lit(False)).alias("allowed"))
