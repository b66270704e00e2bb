"""Gapless positions inside groups, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def gapless_slots(df: DataFrame, group: str, spread: Sequence[str], slot: str = "slot",
                  buckets: int | Column = 1024) -> DataFrame:
    """Number the rows of each `group` value 0, 1, 2, ... in the long column `slot`.

    Rows are dealt to `buckets` hash buckets per group by the `spread` columns, numbered
    inside their bucket, and shifted by the row counts of the buckets before it, so a
    group that holds most of the table is still numbered by many tasks. The number of
    distinct groups must be bounded: the table of shifts, at most `buckets` rows per
    group, is broadcast. `buckets` may be a column that is constant in each group. The order is fixed by the values in `spread`; rows equal in all
    of them are interchangeable. Columns `slot`, `_bucket` and `_shift` are replaced.
    """
    keyed = df.withColumn("_bucket", bucket_of(spread, buckets))
    counts = keyed.groupBy(group, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(F.col(group).alias("_group"), F.col("_bucket").alias("_b"),
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    inside = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*spread))
    numbered = keyed.drop(slot, "_shift").withColumn("_inside", inside)
    joined = numbered.join(F.broadcast(shifts), F.col(group).eqNullSafe(F.col("_group"))
                           & (F.col("_bucket") == F.col("_b")))
    return joined.withColumn(slot, F.col("_shift") + F.col("_inside") - 1).drop(
        "_bucket", "_b", "_group", "_shift", "_inside")


def bucket_of(columns: Sequence[str], buckets: int | Column) -> Column:
    """A bucket number from 0 to buckets - 1, decided by the values of `columns`."""
    return F.pmod(F.xxhash64(*columns, F.lit("bucket")), F.lit(buckets) if isinstance(buckets, int) else buckets)
