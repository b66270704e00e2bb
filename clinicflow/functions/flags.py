"""Row-state predicates shared by the plans.

Flags are three-valued: a null is neither true nor false, so `live()` drops
rows whose is_deleted is null, as `is_deleted = FALSE` does in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def live() -> Column:
    """is_deleted is false (null fails)."""
    return F.col("is_deleted") == F.lit(False)


def active() -> Column:
    """is_active is true (null fails)."""
    return F.col("is_active") == F.lit(True)
