"""Small hand-built clinic data folders for edge cases."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

from clinicflow.sources.schemas import SCHEMAS
from clinicflow.sources.tables import table_path


def clinic_dir(spark: SparkSession, **tables: list[tuple]) -> str:
    """Write every clinic table (given rows, or empty) into a fresh folder and return it."""
    out = tempfile.mkdtemp(prefix="clinicflow-fixture-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(table_path(out, name))
    return out


def user(uid: str, role: str = "patient", **kw) -> tuple:
    """A users row; made-up names, emails, phones and hashes for the tests."""
    row = dict(id=uid, full_name=kw.get("full_name", f"Name {uid[-4:]}"), email=kw.get("email", f"{uid}@x.test"),
               phone=kw.get("phone", f"+1{uid[-6:]}"), password_hash="made-up-hash", role=role,
               specialization_id=kw.get("specialization_id"), date_of_birth=kw.get("date_of_birth"),
               is_active=kw.get("is_active", True), is_deleted=kw.get("is_deleted", False),
               created_at=kw.get("created_at"), updated_at=None, email_encrypted=None, phone_encrypted=None)
    return tuple(row[f.name] for f in SCHEMAS["users"].fields)


def request(seq: int, route: str, body: str, actor_id: str | None = None, target_id: str | None = None,
            actor_role: str | None = None) -> tuple:
    import datetime as dt
    return (seq, dt.datetime(2024, 1, 10) + dt.timedelta(minutes=seq), actor_id, actor_role, route, target_id, body)
