"""Shared pieces of the streaming jobs: sources, run folders and run-to-completion."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clinicflow.config import ensure_checkpoint_dir
from clinicflow.sources.schemas import SCHEMAS
from clinicflow.sources.tables import table_path


def stream_table(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A clinic table read as a file stream with its declared schema.

    `path` is a folder (or file) of Parquet parts; each new part is picked up
    once. `files_per_batch` bounds each micro-batch.
    """
    r = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    folder, only = _as_folder(spark, path)
    if only is not None:
        r = r.option("pathGlobFilter", only)
    return r.parquet(folder)


def _as_folder(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A stream source must be a folder: a single file becomes (its folder, its name as filter)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(p):
        return p.getParent().toString(), p.getName()
    return path, None


def run_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    """A fresh (sink, checkpoint) pair under the session's shared checkpoint folder."""
    base = f"{ensure_checkpoint_dir(spark).rstrip('/')}/streams/{job}-{uuid.uuid4().hex}"
    return f"{base}/out", f"{base}/checkpoint"


def source_path(data_dir: str, name: str) -> str:
    return table_path(data_dir, name)
