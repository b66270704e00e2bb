"""What differs between two snapshots of a table, row by row.

Most rows of two snapshots are equal. They are compared by key and hashes of their values, so only these few bytes are
shuffled; whole rows are fetched for the keys that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _prints(df: DataFrame, key: str, columns: list[str], name: str) -> DataFrame:
    """A 128-bit hash of each row; a null and an empty value differ, and values can't trade places with nulls."""
    values = [v for c in columns for v in (F.col(c), F.col(c).isNull())]
    return df.select(F.col(key).alias("_key"), F.struct(F.xxhash64(*values), F.xxhash64(F.lit(1), *values)).alias(name))


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """(operation, before, after) for every key whose row is new, gone or different; whole rows as structs, null if absent.

    Both sides need the same columns, in any order, and `key` names a row on each side. Null equals null, and the order of rows
    doesn't matter.
    """
    columns = before.columns
    keys = _prints(before, key, columns, "_old").join(_prints(after, key, columns, "_new"), "_key", "full").where(
        ~F.col("_old").eqNullSafe(F.col("_new"))).select("_key")
    old = before.select(F.col(key).alias("_key"), F.struct(*columns).alias("before"))
    new = after.select(F.col(key).alias("_key"), F.struct(*columns).alias("after"))
    operation = F.when(F.col("before").isNull(), "INSERT").when(F.col("after").isNull(), "DELETE").otherwise("UPDATE")
    return keys.join(old, "_key", "left").join(new, "_key", "left").select(operation.alias("operation"), "before", "after")


def changed_columns(columns: list[str]) -> Column:
    """Names of the columns in which `before` and `after` differ, in alphabetical order."""
    return F.array_compact(F.array(*(
        F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), c) for c in sorted(columns))))
