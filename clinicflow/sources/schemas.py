"""Declared schemas of the twelve clinic tables.

`ts` columns are timestamps without time zone; ids are 64-bit; user ids are
lower-case UUID text; binary columns hold ASCII `ivhex:cipherhex`.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B, D = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.DateType()
TS, BIN = T.TimestampNTZType(), T.BinaryType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "specializations": _schema(("id", L), ("name", S), ("description", S)),
    "medications": _schema(("id", L), ("name", S), ("description", S), ("dosage", S),
                           ("side_effects", S), ("created_at", TS)),
    "system_settings": _schema(("key", S), ("value", S), ("updated_at", TS)),
    "users": _schema(("id", S), ("full_name", S), ("email", S), ("phone", S),
                     ("password_hash", S), ("role", S), ("specialization_id", L),
                     ("date_of_birth", D), ("is_active", B), ("is_deleted", B),
                     ("created_at", TS), ("updated_at", TS),
                     ("email_encrypted", BIN), ("phone_encrypted", BIN)),
    "appointments": _schema(("id", L), ("patient_id", S), ("doctor_id", S),
                            ("appointment_time", TS), ("duration_minutes", I), ("status", S),
                            ("notes", S), ("created_at", TS), ("updated_at", TS)),
    "medical_records": _schema(("id", L), ("patient_id", S), ("doctor_id", S),
                               ("record_type", S), ("diagnosis", S), ("notes", S),
                               ("is_deleted", B), ("created_at", TS), ("updated_at", TS),
                               ("diagnosis_encrypted", BIN), ("notes_encrypted", BIN)),
    "record_medications": _schema(("record_id", L), ("medication_id", L), ("dosage", S),
                                  ("duration_days", I)),
    "notifications": _schema(("id", L), ("user_id", S), ("message", S), ("is_read", B),
                             ("created_at", TS)),
    "files": _schema(("id", L), ("record_id", L), ("file_url", S), ("file_type", S),
                     ("uploaded_at", TS)),
    "doctor_availability": _schema(("id", L), ("doctor_id", S), ("day_of_week", I),
                                   ("start_time", I), ("end_time", I), ("created_at", TS)),
    "audit_logs_all": _schema(("id", L), ("table_name", S), ("operation", S),
                              ("changed_by", S), ("changed_at", TS), ("row_data", S)),
    "write_requests": _schema(("seq", L), ("received_at", TS), ("actor_id", S),
                              ("actor_role", S), ("route", S), ("target_id", S), ("body", S)),
}

# Columns that identify a stored row. Re-delivered copies of a row share these
# values (and every other value), so they are the keys used to keep one copy.
ROW_KEYS: dict[str, list[str]] = {
    "specializations": ["id"],
    "medications": ["id"],
    "system_settings": ["key"],
    "users": ["id"],
    "appointments": ["id"],
    "medical_records": ["id"],
    "record_medications": ["record_id", "medication_id"],
    "notifications": ["id"],
    "files": ["id"],
    "doctor_availability": ["id"],
    "audit_logs_all": ["id", "changed_at"],
    "write_requests": ["seq"],
}

# Tables whose raw files may carry exact re-delivered copies.
MAY_REPEAT = ("appointments", "record_medications", "audit_logs_all")

TABLES = tuple(SCHEMAS)
