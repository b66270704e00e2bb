"""Property tests: random batches against the one-at-a-time model, and partition independence."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clinicflow import jobs
from clinicflow.plans import bookings
from clinicflow.sources.tables import open_tables
from tests import models
from tests.fixtures import clinic_dir, request, user
from tests.oracle import rows_of

DOCS = ["00000000-0000-0000-0002-000000000001", "00000000-0000-0000-0002-000000000002"]
PATS = ["00000000-0000-0000-0001-000000000001", "00000000-0000-0000-0001-000000000002"]

booking = st.tuples(
    st.sampled_from(DOCS), st.sampled_from(PATS + [DOCS[0], "missing"]),
    st.integers(min_value=-2, max_value=40),          # quarter hours from 2024-01-15 10:00
    st.sampled_from([None, 0, 15, 30, 45, 90, -15]),  # given duration
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(booking, min_size=1, max_size=14))
def test_random_booking_batches_equal_one_at_a_time(spark, batch):
    base = dt.datetime(2024, 1, 15, 10)
    reqs = []
    for seq, (doc, pat, slot, minutes) in enumerate(batch, start=1):
        body = {"patient_id": pat, "appointment_time": (base + dt.timedelta(minutes=15 * slot)).isoformat()}
        if minutes is not None:
            body["duration_minutes"] = minutes
        reqs.append(request(seq, "POST /appointments", json.dumps(body), doc))
    stored = [(1, PATS[0], DOCS[0], base + dt.timedelta(hours=3), 60, "scheduled", None, base, None),
              (2, PATS[1], DOCS[1], base + dt.timedelta(hours=5), None, "completed", None, base, None)]
    d = clinic_dir(spark, users=[user(x, "doctor") for x in DOCS] + [user(x) for x in PATS],
                   appointments=stored, write_requests=reqs)
    got = {r["seq"]: r["reason"] for r in bookings.book_appointments(open_tables(spark, d)).report.collect()}
    assert got == models.model_bookings(d)


def test_results_do_not_depend_on_shuffle_partitions(spark, sf001):
    names = ["doctor_dashboard", "patient_roster", "double_bookings", "slot_conflicts", "doctor_directory"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = {n: rows_of(getattr(jobs, n)(spark, sf001)) for n in names}
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = {n: rows_of(getattr(jobs, n)(spark, sf001)) for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


registration = st.tuples(
    st.sampled_from(["+1", "+2", "+3", "+4", "", None]),          # phone
    st.sampled_from(["a@x.test", "b@x.test", "c@x.test", "", None]),  # email
    st.sampled_from(["patient", "doctor", "nurse"]),
    st.sampled_from([None, 1, 7]),                               # specialization id
)
