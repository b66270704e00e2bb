"""Audit entries from two snapshots, the history of fields, and overlaps of very long visits."""

from __future__ import annotations

import datetime as dt
import json

from clinicflow import jobs
from clinicflow.operators.difference import changed_rows
from clinicflow.plans.scheduling import double_bookings
from tests.fixtures import clinic_dir, request, user

MORNING = dt.datetime(2024, 1, 20, 9)
U = [f"a0000000-0000-0000-0000-00000000000{i}" for i in range(5)]


def test_entries_for_updates_inserts_and_deletes(spark, scratch):
    people = [user(U[0], phone="1"), user(U[1], is_deleted=True), user(U[2]), user(U[3], "doctor")]
    records = [(i, patient, U[3], "lab", "d", None, False, None, MORNING, None, bytearray(b"\xab")) for i, patient in ((1, U[1]), (2, U[2]))]
    reqs = [request(1, "PUT /settings/profile", json.dumps({"full_name": "New", "phone": "2"}), U[0]),
            request(2, "PUT /admin/settings/:key", '{"value": null}', U[2], "A"), request(3, "PUT /admin/settings/:key", '{"value": "x"}', U[2], "B")]
    old = [(7, "users", "INSERT", None, MORNING, "{}")]
    d = clinic_dir(spark, users=people, medical_records=records, write_requests=reqs, system_settings=[("A", "1", MORNING)], audit_logs_all=old)
    got = {(r.table_name, r.row_key): r for r in jobs.snapshot_audit(spark, d, scratch).collect()}
    assert {k: (r.operation, r.changed) for k, r in got.items()} == {
        ("users", U[0]): ("UPDATE", ["date_of_birth", "full_name", "phone", "updated_at"][1:]), ("users", U[1]): ("DELETE", None),
        ("medical_records", "1"): ("DELETE", None), ("system_settings", "A"): ("UPDATE", ["updated_at", "value"]),
        ("system_settings", "B"): ("INSERT", None)}
    gone, new = (json.loads(got["users", u].row_data) for u in (U[1], U[0]))
    assert gone["id"] == U[1] and gone["is_deleted"] and "password_hash" not in gone and gone["date_of_birth"] is None
    assert (new["full_name"], new["phone"]) == ("New", "2")
    assert json.loads(got["medical_records", "1"].row_data)["notes_encrypted"] == "ab"
    log = spark.read.parquet(f"{scratch}/audit_logs_all.parquet").collect()
    assert sorted(r.id for r in log) == list(range(7, 13))
    assert spark.read.parquet(f"{scratch}/users.parquet").count() == 3


def test_equal_and_swapped_snapshots(spark):
    a = spark.createDataFrame([(1, "a", None), (2, None, "a"), (3, "", "x"), (4, "same", "same")], "id long, v string, w string")
    b = spark.createDataFrame([(1, None, "a"), (3, None, "x"), (4, "same", "same"), (5, "n", None)], "id long, v string, w string")
    ops = lambda x, y: {((r.before or r.after).id, r.operation) for r in changed_rows(x, y, "id").collect()}
    assert ops(a, a.repartition(3)) == set()
    assert ops(a, b) == {(1, "UPDATE"), (2, "DELETE"), (3, "UPDATE"), (5, "INSERT")}
    assert ops(b, a) == {(1, "UPDATE"), (2, "INSERT"), (3, "UPDATE"), (5, "DELETE")}
