"""Plan checks: no Cartesian products, pruned scans, and top-k trimmed before the shuffle."""

from __future__ import annotations

import pytest

from clinicflow import jobs

LIGHT = ["doctor_stats", "department_stats", "system_stats", "recent_patients", "patient_roster",
         "doctor_appointments", "all_appointments", "todays_agenda", "patient_details", "notification_inbox",
         "user_activity", "patient_summary", "double_bookings", "available_slots", "slot_conflicts",
         "check_violations", "unique_violations", "fk_violations", "visible_rows", "visible_files",
         "authorize_changes", "cascade_delete", "identity_resolve"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LIGHT)
def test_no_cartesian_products(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["recent_patients", "patient_roster", "doctor_appointments", "notification_inbox",
                                  "user_activity", "patient_details", "doctor_records"])
def test_top_k_per_key_is_trimmed_before_the_shuffle(spark, sf0001, name):
    assert "WindowGroupLimit" in _plan(getattr(jobs, name)(spark, sf0001))


def test_reports_read_only_the_columns_they_use(spark, sf0001):
    plan = jobs.doctor_stats(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "notes" not in plan and "password_hash" not in plan
    assert "PushedFilters: [IsNotNull(role), EqualTo(role,doctor)]" in plan
