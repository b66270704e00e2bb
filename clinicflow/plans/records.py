"""Medical record views, decryption and column encryption.

Text columns are stored only encrypted (`ivhex:cipherhex`). Decryption runs
after every page or top-k cut, so only the rows shown are decrypted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.config import AS_OF
from clinicflow.functions.crypto import decrypt_text, encrypt_text
from clinicflow.functions.dates import age_years
from clinicflow.functions.flags import live
from clinicflow.functions.labels import date_label, initial
from clinicflow.functions.requests import DELETE_RECORD, UPDATE_RECORD, target_int
from clinicflow.operators.topk import top_k_per_key
from clinicflow.sources.tables import ClinicTables

# Text columns of medical records that have an encrypted twin, <column>_encrypted.
ENCRYPTED = ("diagnosis", "notes")


def records_decrypted_view(t: ClinicTables, key: str) -> DataFrame:
    """All records, deleted ones included, with diagnosis and notes decrypted."""
    r = t.medical_records
    return r.select("id", "patient_id", "doctor_id",
                    decrypt_text("diagnosis_encrypted", key).alias("diagnosis"),
                    decrypt_text("notes_encrypted", key).alias("notes"), "created_at", "updated_at")


def doctor_records(t: ClinicTables, key: str, patient_id: str | None = None,
                   record_type: str | None = None, limit: int = 20, offset: int = 0) -> DataFrame:
    """Each doctor's live records, newest first, one page, decrypted, with patient name."""
    r = t.medical_records.filter(live() & F.col("doctor_id").isNotNull())
    if patient_id is not None:
        r = r.filter(F.col("patient_id") == patient_id)
    if record_type is not None:
        r = r.filter(F.col("record_type") == record_type)
    pats = t.users.select(F.col("id").alias("patient_id"), F.col("full_name").alias("patient_name"))
    r = r.join(pats, "patient_id", "left_semi")
    page = top_k_per_key(r, ["doctor_id"], [F.col("created_at").desc_nulls_first(), F.col("id").desc()],
                         limit, offset)
    return page.join(pats, "patient_id").select(
        "doctor_id", "rank", "id", "record_type", "created_at", "updated_at",
        date_label("created_at").alias("date"),
        decrypt_text("diagnosis_encrypted", key).alias("diagnosis"),
        decrypt_text("notes_encrypted", key).alias("notes"),
        "patient_id", "patient_name", initial("patient_name").alias("patient_initial"))


def record_detail(t: ClinicTables, key: str) -> DataFrame:
    """For each record change request, the live target record when the caller owns it."""
    r = t.write_requests.filter(F.col("route").isin(UPDATE_RECORD, DELETE_RECORD)).select(
        "seq", target_int().alias("id"), F.col("actor_id").alias("doctor_id")).filter(F.col("id").isNotNull())
    recs = t.medical_records.filter(live())
    pats = t.users.select(F.col("id").alias("patient_id"), F.col("full_name").alias("patient_name"),
                          F.col("phone").alias("patient_phone"))
    j = r.join(recs, ["id", "doctor_id"]).join(pats, "patient_id")
    return j.select("seq", "id", "record_type",
                    decrypt_text("diagnosis_encrypted", key).alias("diagnosis"),
                    decrypt_text("notes_encrypted", key).alias("notes"),
                    "created_at", "patient_id", "patient_name", "patient_phone")


def patient_summary(t: ClinicTables, key: str, as_of: dt.datetime = AS_OF, k: int = 5) -> DataFrame:
    """Every live patient with age, k latest visits (any doctor) and k latest live records."""
    pats = t.users.filter((F.col("role") == "patient") & live()).select(
        F.col("id").alias("patient_id"), "full_name", "phone", "email", "date_of_birth")
    people = t.users.select(F.col("id").alias("doctor_id"), F.col("full_name").alias("doctor_name"),
                            F.col("specialization_id").alias("_sid"))
    spec = t.specializations.select(F.col("id").alias("_sid"), F.col("name").alias("specialization"))

    a = t.appointments.join(people.select("doctor_id"), "doctor_id", "left_semi")
    a = a.join(pats.select("patient_id"), "patient_id", "left_semi")
    top_a = top_k_per_key(a, ["patient_id"], [F.col("appointment_time").desc(), F.col("id").desc()], k)
    top_a = top_a.join(people, "doctor_id").join(spec, "_sid", "left")
    appts = top_a.groupBy("patient_id").agg(F.sort_array(F.collect_list(F.struct(
        "rank", F.struct("appointment_time", "status", "notes", "doctor_name", "specialization").alias("v")
    ))).alias("_l")).select("patient_id", F.transform("_l", lambda x: x["v"]).alias("last_appointments"))

    r = t.medical_records.filter(live()).join(people.select("doctor_id"), "doctor_id", "left_semi")
    r = r.join(pats.select("patient_id"), "patient_id", "left_semi")
    top_r = top_k_per_key(r, ["patient_id"], [F.col("created_at").desc_nulls_first(), F.col("id").desc()], k)
    top_r = top_r.join(people.select("doctor_id", "doctor_name"), "doctor_id")
    recs = top_r.groupBy("patient_id").agg(F.sort_array(F.collect_list(F.struct(
        "rank", F.struct("record_type", "created_at",
                         decrypt_text("diagnosis_encrypted", key).alias("diagnosis"),
                         decrypt_text("notes_encrypted", key).alias("notes"), "doctor_name").alias("v")
    ))).alias("_l")).select("patient_id", F.transform("_l", lambda x: x["v"]).alias("medical_records"))

    out = pats.join(appts, "patient_id", "left").join(recs, "patient_id", "left")
    empty_a = F.array().cast(appts.schema["last_appointments"].dataType)
    empty_r = F.array().cast(recs.schema["medical_records"].dataType)
    return out.select(
        "patient_id", "full_name", "phone", "email", age_years("date_of_birth", as_of.date()).alias("age"),
        F.coalesce("last_appointments", empty_a).alias("last_appointments"),
        F.coalesce("medical_records", empty_r).alias("medical_records"))


def encrypt_records_table(t: ClinicTables, key: str) -> DataFrame:
    """The whole medical_records table with clear diagnosis and notes moved into the encrypted columns.

    Null clear text keeps the stored encrypted value; '' gives null in both.
    The IVs are random: materialize the result once (write it, or checkpoint)
    before using it twice.
    """
    r = t.medical_records
    new = {c: F.lit(None).cast("string") for c in ENCRYPTED} | {
        f"{c}_encrypted": F.when(F.col(c).isNull(), F.col(f"{c}_encrypted")).otherwise(encrypt_text(c, key)) for c in ENCRYPTED}
    return r.select(*[new.get(c, F.col(c)).alias(c) for c in r.columns])


def rotate_key(stored: DataFrame, old_key: str, new_key: str) -> DataFrame:
    """The records with their encrypted columns under a new key, and a <column>_state for each.

    The state is 'none' for null, 'rotated', or 'failed' where the old key gives no text; such values stay as they are.
    The IVs are random: write the result before using it twice.
    """
    new = {}
    for c in ENCRYPTED:
        value, clear = F.col(f"{c}_encrypted"), decrypt_text(f"{c}_encrypted", old_key)
        new[f"{c}_state"] = F.when(value.isNull(), "none").when(clear.isNull(), "failed").otherwise("rotated")
        new[f"{c}_encrypted"] = F.when(clear.isNull(), value).otherwise(encrypt_text(clear, new_key, keep_empty=True))
    return stored.select("*", *[new.pop(f"{c}_state").alias(f"{c}_state") for c in ENCRYPTED]).withColumns(new)


def decrypt_columns(t: ClinicTables, key: str) -> DataFrame:
    """Users' email and phone decrypted from their encrypted columns; null on any failure."""
    return t.users.select("id", decrypt_text("email_encrypted", key).alias("email_plain"),
                          decrypt_text("phone_encrypted", key).alias("phone_plain"))
