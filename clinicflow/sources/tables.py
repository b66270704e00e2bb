"""Typed scans of the clinic tables.

Every table lives in `<data_dir>/<name>.parquet` (a file or a folder of parts).
Queries read with the declared schema, so Spark skips footer inference and the
column pruning and filters of each query reach the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clinicflow.sources.schemas import MAY_REPEAT, ROW_KEYS, SCHEMAS


class SchemaMismatch(ValueError):
    """A stored file does not have the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_checked(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table, failing when the file's columns or types differ from the declaration."""
    df = spark.read.parquet(table_path(data_dir, name))
    want = [(f.name, f.dataType.simpleString()) for f in SCHEMAS[name].fields]
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: expected {want}, found {got}")
    return df


def once(df: DataFrame, name: str) -> DataFrame:
    """Keep one copy of each stored row.

    Copies are exact, so keeping any row per row key is the same as removing
    exact repeats, and it shuffles only on the key.
    """
    if name in MAY_REPEAT:
        return df.dropDuplicates(ROW_KEYS[name])
    return df


COPY_FREE_CONF = "clinicflow.input.copyFree"


class ClinicTables:
    """Lazy accessors for the clinic tables of one data folder.

    Attributes return copies-removed DataFrames (`appointments` holds each id
    once); `raw(name)` returns the stored rows as they are. A folder written by
    `load_tables` holds no copies: open it with copy_free=True (or set the
    session key clinicflow.input.copyFree=true) to skip the copy-removal shuffle.
    """

    def __init__(self, spark: SparkSession, data_dir: str, overrides: dict[str, DataFrame] | None = None,
                 copy_free: bool | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.overrides = dict(overrides or {})
        if copy_free is None:
            copy_free = str(spark.conf.get(COPY_FREE_CONF, "false")).lower() == "true"
        self.copy_free = copy_free

    def raw(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.data_dir, name)

    def with_tables(self, tables: dict[str, DataFrame]) -> "ClinicTables":
        """The same folder with some tables replaced by new, copy-free snapshots."""
        return ClinicTables(self.spark, self.data_dir, {**self.overrides, **tables}, self.copy_free)

    def table(self, name: str) -> DataFrame:
        if self.copy_free or name in self.overrides:
            return self.raw(name)
        return once(self.raw(name), name)

    specializations = cached_property(lambda self: self.table("specializations"))
    medications = cached_property(lambda self: self.table("medications"))
    system_settings = cached_property(lambda self: self.table("system_settings"))
    users = cached_property(lambda self: self.table("users"))
    appointments = cached_property(lambda self: self.table("appointments"))
    medical_records = cached_property(lambda self: self.table("medical_records"))
    record_medications = cached_property(lambda self: self.table("record_medications"))
    notifications = cached_property(lambda self: self.table("notifications"))
    files = cached_property(lambda self: self.table("files"))
    doctor_availability = cached_property(lambda self: self.table("doctor_availability"))
    audit_logs_all = cached_property(lambda self: self.table("audit_logs_all"))
    write_requests = cached_property(lambda self: self.table("write_requests"))


def open_tables(spark: SparkSession, data_dir: str, copy_free: bool | None = None) -> ClinicTables:
    return ClinicTables(spark, data_dir, copy_free=copy_free)
