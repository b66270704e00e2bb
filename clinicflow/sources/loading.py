"""The load job: typed, copy-free snapshots of the twelve raw clinic files.

Each file must carry exactly the declared columns and types (nothing is
coerced); re-delivered copies are dropped; values are kept as they are, dirty
ones included. Snapshots overwrite the previous run's output, so a rerun
replaces rather than appends.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.sources.schemas import TABLES
from clinicflow.sources.sinks import write_snapshot
from clinicflow.sources.tables import MAY_REPEAT, read_table_checked, table_path


def load_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every table's schema, drop copies, optionally write snapshots; one report row per table.

    Raises SchemaMismatch before anything is written when a file's columns or
    types differ from the declaration.
    """
    raw = {name: read_table_checked(spark, data_dir, name) for name in TABLES}
    # Equal in every column, not only in the key: rows that differ are never dropped here.
    kept = {name: df.distinct() if name in MAY_REPEAT else df for name, df in raw.items()}
    if out_dir is not None:
        for name, df in kept.items():
            write_snapshot(df, table_path(out_dir, name))
        kept = {name: spark.read.parquet(table_path(out_dir, name)) for name in TABLES}
    parts = [spark.range(1).select(
        F.lit(n).alias("table_name"), raw[n].select(F.count("*")).scalar().alias("rows_read"),
        kept[n].select(F.count("*")).scalar().alias("rows_kept")) for n in TABLES]
    return reduce(DataFrame.unionByName, parts)
