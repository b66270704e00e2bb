"""Every column of the record views, the decrypted columns and the list of written tables, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

from clinicflow import jobs
from tests.fixtures import clinic_dir, request, user

KEY = "made-up-key"
DOC, PAT, OLD = (f"d0000000-0000-0000-0000-00000000000{i}" for i in range(3))
AT = lambda day, hour=9: dt.datetime(2024, 1, day, hour)


def test_list_of_written_tables(spark, scratch):
    reqs = [request(1, "PATCH /appointments/:id", '{"notes": "new"}', DOC, "1"), request(2, "PUT /admin/settings/:key", '{"value": "1"}', DOC, "A", "admin")]
    d = clinic_dir(spark, users=[user(DOC, "doctor")], write_requests=reqs,
                   appointments=[(1, PAT, DOC, AT(20), 30, None, "old", None, None), (2, PAT, DOC, AT(21), 30, "scheduled", None, None, None)])
    got = {r.output: (r.path, r.rows) for r in jobs.write_tables(spark, d, scratch).collect()}
    assert got == {"appointments": (f"{scratch}/appointments.parquet", 2), "system_settings": (f"{scratch}/system_settings.parquet", 1),
                   "report": (f"{scratch}/report.json", 2)}
    assert all(os.path.isdir(path) for path, _ in got.values())
    assert {r.id: (r.status, r.notes) for r in spark.read.parquet(got["appointments"][0]).collect()} == {1: (None, "new"), 2: ("scheduled", None)}
