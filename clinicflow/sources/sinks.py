"""Writing snapshots, reports and the monthly audit layout.

Snapshots are immutable: each job writes whole tables to a location the caller
names, replacing what a previous run of the same job wrote there, so a failed
job is simply rerun. Plain Parquet has no transactions, so tables that change
together are written side by side and read back only after all writes finish.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from clinicflow.sources.tables import table_path


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a whole table, replacing a previous run's output at the same path."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_tables(tables: Mapping[str, DataFrame], out_dir: str) -> None:
    """Persist changed table snapshots as `<out_dir>/<name>.parquet`."""
    for name, df in tables.items():
        write_snapshot(df, table_path(out_dir, name))


def export_json(df: DataFrame, path: str) -> None:
    """Export a query result as JSON lines (one document per row, nulls kept)."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_snapshot(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(out_dir, name))
