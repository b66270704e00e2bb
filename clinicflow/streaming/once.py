"""Streams that store each row once, however late a copy of it arrives, with bounded state.

State holds the keys of rows that arrived lately and drops them when their time is up. A copy of a forgotten row is
found where that row is filed: the folders of the sink follow from the key, and a batch searches only
the folders of its own older rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.readwriter import DataStreamWriter

MEMORY = "7 days"


def file_once(rows: DataFrame, keys: list[str], stamp: str, folder: str, sink: str, memory: str = MEMORY,
              form: Callable[[DataFrame], DataFrame] = lambda new: new) -> DataStreamWriter:
    """A writer that appends the stream `rows` to Parquet files under `sink`, one row per `keys`.

    `form` makes what is stored from the new rows, several from one if need be; it keeps `keys` and `folder`.

    `folder` names a column that follows from the keys; files lie in `<folder>=<value>/batch=<id>`, so that a batch that
    is repeated after a restart replaces its own files. `stamp` is the time at which a row came
    into being. Rows must not arrive before it; those stamped later than their arrival are searched for as old ones
    are. Keys and `folder` are never null. No row is dropped for being late.
    """
    recent = rows.withColumn("_arrived", F.current_timestamp()).withWatermark(
        "_arrived", memory).dropDuplicatesWithinWatermark(keys)
    arrived = F.col("_arrived").cast("timestamp_ntz")
    remembered = F.coalesce(F.col(stamp).between(arrived - F.expr(f"interval '{memory}'"), arrived), F.lit(False))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            older = batch.where(~remembered).select(F.col(folder).cast("string")).distinct()
            new = form(batch.drop("_arrived"))
            filed = _filed(new, sink, folder, sorted(r[0] for r in older.collect()))
            if filed is not None:
                new = new.join(filed.where(F.col("batch") != batch_id).select(*keys), keys, "left_anti").select(*new.columns)
            (new.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(folder, "batch").parquet(sink))
        finally:
            batch.unpersist()

    return recent.writeStream.foreachBatch(append)


def _filed(like: DataFrame, sink: str, folder: str, values: list[str]) -> DataFrame | None:
    """Rows stored in these folders, with the columns of `like` and batch; None if there are none."""
    if not values:
        return None
    try:
        return like.sparkSession.read.schema(T.StructType([*like.schema, T.StructField("batch", T.LongType())])).option(
            "basePath", sink).parquet(f"{sink}/{folder}={{{','.join(values)}}}")
    except AnalysisException as e:  # any other fault must stop the stream
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
