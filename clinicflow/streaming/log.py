"""Micro-batch application of request logs, each batch on the tables that earlier batches left.

Batch k writes what it changed under `v<k>` and then adds its line to the list of finished
versions. A batch that is repeated after a restart ignores its own earlier output and replaces it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.operators.versions import snapshot
from clinicflow.plans.apply_log import process_write_requests
from clinicflow.plans.reschedule import patch_appointments
from clinicflow.sources.sinks import write_snapshot
from clinicflow.sources.tables import ClinicTables, table_path

MERGE_EVERY = 16


def _finished(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """(version, output) for everything that finished batches wrote; None before the first."""
    try:
        return spark.read.parquet(f"{out_dir}/_finished").select("version", "output")
    except AnalysisException as e:  # any other fault must stop the stream
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _finish(spark: SparkSession, out_dir: str, batch_id: int, outputs: list[str]) -> None:
    spark.createDataFrame([(batch_id, x) for x in outputs], "version long, output string").coalesce(1).write.mode(
        "append").parquet(f"{out_dir}/_finished")


def tables_before(spark: SparkSession, data_dir: str, out_dir: str, batch_id: int) -> ClinicTables:
    """The stored tables, each in the newest version that a batch before `batch_id` wrote."""
    done = _finished(spark, out_dir)
    newest = [] if done is None else done.where(F.col("version") < batch_id).groupBy("output").agg(
        F.max("version").alias("version")).collect()  # one row per table
    return ClinicTables(spark, data_dir).with_tables({
        x["output"]: spark.read.parquet(table_path(f"{out_dir}/v{x['version']}", x["output"])) for x in newest})


def apply_batch(spark: SparkSession, data_dir: str, out_dir: str, batch: DataFrame, batch_id: int,
                key: str, as_of: dt.datetime) -> None:
    """Apply one micro-batch of requests; only tables that it changes are written."""
    t = tables_before(spark, data_dir, out_dir, batch_id).with_tables({"write_requests": batch})
    res = process_write_requests(t, key, as_of)
    version = f"{out_dir}/v{batch_id}"
    res.write(version)
    write_snapshot(res.report, f"{version}/report")
    written = spark.read.schema(res.audit.schema).parquet(table_path(f"{version}/new", "audit_logs_all"))
    write_snapshot(written, table_path(version, "audit_logs_all"))
    _finish(spark, out_dir, batch_id, list(res.tables))


def patch_batch(spark: SparkSession, data_dir: str, out_dir: str, batch: DataFrame, batch_id: int,
                as_of: dt.datetime) -> None:
    """Apply one micro-batch of appointment patches; only the rows that it changes are written.

    Every MERGE_EVERY batches, the latest version of each appointment changed so far is written too. A batch starts from
    that and the few batches since, so its time does not grow with their number.
    """
    t, earlier = ClinicTables(spark, data_dir), _changes(spark, out_dir, batch_id)
    if earlier is not None:
        t = t.with_tables({"appointments": snapshot(t.appointments, earlier, "id")})
    res = patch_appointments(t.with_tables({"write_requests": batch}), as_of)
    version = f"{out_dir}/v{batch_id}"
    write_snapshot(res.changed, f"{version}/changed")
    write_snapshot(res.rejected, f"{version}/rejected")
    write_snapshot(res.report, f"{version}/report")
    if (batch_id + 1) % MERGE_EVERY == 0:
        changes = res.changed if earlier is None else earlier.unionByName(res.changed)
        latest = changes.groupBy("id").agg(F.max_by(F.struct(*changes.columns), "seq").alias("row")).select("row.*")
        write_snapshot(latest, f"{version}/merged")
    _finish(spark, out_dir, batch_id, ["changed"])


def _changes(spark: SparkSession, out_dir: str, before: int) -> DataFrame | None:
    """Appointments changed by the batches before `before`, which are all finished; None if there are none."""
    merged = before - before % MERGE_EVERY
    paths = [f"{out_dir}/v{v}/changed" for v in range(merged, before)] + [f"{out_dir}/v{merged - 1}/merged"] * (merged > 0)
    return spark.read.parquet(*paths) if paths else None


def patched_calendar(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """All appointments as the patches of finished batches left them."""
    stored, done = ClinicTables(spark, data_dir).appointments, _finished(spark, out_dir)
    return stored if done is None else snapshot(stored, _changes(spark, out_dir, done.agg(F.max("version")).first()[0] + 1), "id")


def latest_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-request outcomes of every version written so far (each seq once)."""
    return spark.read.parquet(f"{out_dir}/v*/report").dropDuplicates(["seq"])
