"""Cutting lineage by computing an intermediate result once.

A reliable checkpoint writes the result into the session's shared checkpoint
folder (`spark.checkpoint.dir`), so later stages read it back instead of
recomputing it, and the loss of an executor loses nothing. An eager
`checkpoint()` alone computes its plan twice (one job to count, one to write
the files); persisting first makes the second pass read the cached blocks.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from clinicflow.config import ensure_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute df once, checkpoint it reliably, and return the checkpointed DataFrame."""
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
