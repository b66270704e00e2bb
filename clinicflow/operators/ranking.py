"""Global ranking of a whole table without funnelling it through one task.

A rank over all rows (not per key) is computed as: range-partition and sort on
the ordering, materialize that layout once, count rows per partition, turn the
counts into running offsets (one row per partition, so a bounded broadcast),
and add each row's position inside its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.operators.materialize import materialize


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based rank (bigint) over the whole DataFrame in `order`.

    `order` must end in a unique tie-breaker. The sorted layout is written to
    the session's checkpoint folder, so both passes see the same partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
            .withColumn("_pid", F.spark_partition_id()))
    laid = materialize(laid)
    counts = laid.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    ranked = laid.withColumn("_local", local).join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(rank_col, F.col("_off") + F.col("_local")).drop(
        "_pid", "_off", "_local")
