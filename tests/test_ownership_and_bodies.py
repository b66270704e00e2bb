"""Requests of strangers, malformed bodies, differing rows with one id, and keys of written tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinicflow import jobs
from clinicflow.config import DRAWN_CONF, KEY_CONF, encryption_key
from clinicflow.functions.requests import body_map
from clinicflow.sources.tables import table_path
from clinicflow.streaming.log import _finished
from tests.fixtures import clinic_dir, request

SOON = dt.datetime(2024, 2, 1, 9)


def outcome(df):
    return {r.seq: (r.accepted, r.reason) for r in df.collect()}


def visit(number, notes=None):
    return (number, "p", "d", SOON, 30, "scheduled", notes, SOON, None)


def test_strangers_request_does_not_block_the_owners(spark):
    record = (7, "p", "d", "diagnosis", "x", None, False, SOON, SOON, None, None)
    path = clinic_dir(spark, appointments=[visit(1)], medical_records=[record], write_requests=[
        request(1, "DELETE /appointments/:id", "{}", "stranger", "1"), request(2, "DELETE /appointments/:id", "{}", "d", "1"),
        request(3, "DELETE /appointments/:id", "{}", "d", "1"), request(4, "DELETE /records/:id", "{}", "stranger", "7"),
        request(5, "DELETE /records/:id", "{}", "d", "7"), request(6, "DELETE /records/:id", "{}", "d", "7")])
    assert outcome(jobs.cancel_appointments(spark, path)) == {1: (False, "not_found"), 2: (True, None), 3: (False, "not_scheduled")}
    assert outcome(jobs.soft_delete_records(spark, path)) == {4: (False, "not_found"), 5: (True, None), 6: (False, "not_found")}


@pytest.mark.parametrize("body,fields", [
    ('{"a": "x"}', {"a": "x"}), (' { "a" : 5, "b": null } ', {"a": "5", "b": None}), ("{}", {}), ("{'a': 'x'}", None),
    ('{"a": "x"} trailing', None), ('{"a": "x"}, {"b": 1}', None), ("[1]", None), ("", None), ('{"a": "x"', None), (None, None)])
def test_only_one_json_object_is_a_body(spark, body, fields):
    assert spark.createDataFrame([(body,)], "body string").select(body_map().alias("m")).first().m == fields


def test_loading_keeps_different_rows_with_one_id(spark, scratch):
    path = clinic_dir(spark, appointments=[visit(1), visit(1), visit(1, "changed")])
    jobs.load_tables(spark, path, out_dir=scratch)
    assert spark.read.parquet(table_path(scratch, "appointments")).count() == 2


def test_lasting_output_needs_a_key_from_the_caller(spark):
    own = spark.conf.get(KEY_CONF)
    try:
        spark.conf.unset(KEY_CONF)
        with pytest.raises(ValueError):
            encryption_key(spark, lasting=True)
        assert encryption_key(spark) == encryption_key(spark)
        with pytest.raises(ValueError):
            encryption_key(spark, lasting=True)
    finally:
        spark.conf.set(KEY_CONF, own)
        spark.conf.unset(DRAWN_CONF)
    assert encryption_key(spark, lasting=True) == own


def test_only_a_missing_path_means_no_version(spark, scratch):
    assert _finished(spark, f"{scratch}/new") is None
    spark.range(1).select(F.lit("x").alias("other")).write.parquet(f"{scratch}/odd/_finished")
    with pytest.raises(Exception):
        _finished(spark, f"{scratch}/odd")
