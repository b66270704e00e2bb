"""Hard deletion with all cascades, against a model that removes blocked users one at a time."""

from __future__ import annotations

import json
import os

import duckdb
import pytest

from clinicflow import jobs
from tests.fixtures import clinic_dir, user


def expected(d: str) -> dict:
    read = lambda name: duckdb.sql(f"SELECT * FROM '{d}/{name}.parquet{'/*.parquet' if os.path.isdir(f'{d}/{name}.parquet') else ''}'").df().to_dict("records")
    tables = {n: read(n) for n in ("users", "medical_records", "medications", "appointments", "files", "record_medications", "notifications", "doctor_availability")}
    yes = lambda v: v is True or str(v) == "True"
    go = marked = {u["id"] for u in tables["users"] if yes(u["is_deleted"])}
    while True:
        stay = [a for a in tables["appointments"] if a["patient_id"] not in go] + [
            r for r in tables["medical_records"] if r["patient_id"] not in go and not yes(r["is_deleted"])]
        blocked = go & ({n["user_id"] for n in tables["notifications"]} | {r["doctor_id"] for r in stay})
        if not blocked:
            break
        go = go - blocked
    records = {r["id"] for r in tables["medical_records"] if yes(r["is_deleted"]) or r["patient_id"] in go}
    medicine = min((m["id"] for m in tables["medications"]), default=None)
    out = {("users", u): u in go for u in marked} | {("medical_records", str(r)): True for r in records}
    out |= {("medications", str(medicine)): True} if medicine is not None else {}
    out |= {("appointments", str(a["id"])): True for a in tables["appointments"] if a["patient_id"] in go}
    out |= {("doctor_availability", str(a["id"])): True for a in tables["doctor_availability"] if a["doctor_id"] in go}
    out |= {("files", str(int(f["id"]))): True for f in tables["files"] if f["record_id"] in records}
    return out | {("record_medications", f"{m['record_id']}/{m['medication_id']}"): True for m in tables["record_medications"]
                  if m["record_id"] in records or m["medication_id"] == medicine}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_equals_removal_one_at_a_time(spark, data_root, name):
    d = f"{data_root}/{name}"
    got = [((r.table_name, r.row_key), r.removed) for r in jobs.purge_deleted(spark, d).collect()]
    assert len(got) == len(dict(got)) and dict(got) == expected(d)


def test_chains_of_need_and_what_is_written(spark, scratch):
    gone = [user(x, "doctor", is_deleted=True) for x in ("a", "b", "c", "d", "e", "n")]
    visit = lambda i, patient, doctor: (i, patient, doctor, None, 30, "completed", None, None, None)
    # p stays, so their doctor a does, so a's doctor b does, and b's doctor c. d and e only need each other.
    d = clinic_dir(spark, users=[user("p"), *gone], notifications=[(1, "n", "m", False, None)],
                   appointments=[visit(1, "p", "a"), visit(2, "a", "b"), visit(3, "b", "c"), visit(4, "d", "e"), visit(5, "e", "d"), visit(5, "e", "d")],
                   audit_logs_all=[(9, "users", "INSERT", None, None, "{}")])
    got = {(r.table_name, r.row_key): r.removed for r in jobs.purge_deleted(spark, d, scratch).collect()}
    assert got == {("users", x): x in "de" for x in "abcden"} | {("appointments", "4"): True, ("appointments", "5"): True}
    table = lambda name: spark.read.parquet(f"{scratch}/{name}.parquet").collect()
    assert {r.id for r in table("users")} == set("pabcn") and {r.id for r in table("appointments")} == {1, 2, 3}
    log = {r.id: r for r in table("audit_logs_all")}
    assert set(log) == {9, 10, 11} and {json.loads(log[i].row_data)["id"] for i in (10, 11)} == {"d", "e"}
    assert log[10].operation == "DELETE" and "password_hash" not in log[10].row_data
    assert len(os.listdir(scratch)) == 9
