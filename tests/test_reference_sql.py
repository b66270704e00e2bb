"""Every query that has reference SQL returns exactly the rows that SQL returns."""

from __future__ import annotations

import pytest

from clinicflow import jobs
from clinicflow.plans import available, reference_sql
from tests.oracle import assert_matches


@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_matches(df, sf001, reference_sql(name))


@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    df = getattr(jobs, name)(spark, odd)
    assert_matches(df, odd, reference_sql(name))
