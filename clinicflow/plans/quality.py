"""Constraint reports over the stored tables: row rules, duplicate keys, orphans.

Each report is one pass per table. Duplicate keys and orphans are counted per
key value first (map-side partial aggregation), so a hot value costs one row
per task before any shuffle, and the orphan test joins distinct child values,
not child rows, against the parent keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.sources.schemas import SCHEMAS
from clinicflow.sources.tables import ClinicTables

# Columns declared NOT NULL, reported as 'not_null:<column>'.
NOT_NULL = {
    "users": ["full_name", "email", "phone", "password_hash", "role"],
    "appointments": ["patient_id", "doctor_id", "appointment_time"],
    "notifications": ["user_id", "message"],
    "files": ["file_url"],
    "doctor_availability": ["day_of_week", "start_time", "end_time"],
    "specializations": ["name"],
    "medications": ["name"],
    "audit_logs_all": ["table_name", "operation", "changed_at"],
}

# Value sets declared by CHECK constraints: (table, column, rule, allowed values).
VALUE_SETS = [
    ("users", "role", "role", ("patient", "doctor", "admin")),
    ("appointments", "status", "status", ("scheduled", "completed", "cancelled")),
    ("medical_records", "record_type", "record_type", ("diagnosis", "prescription", "test")),
    ("files", "file_type", "file_type", ("PDF", "JPG", "PNG", "DICOM")),
]

CHECKED_TABLES = ("specializations", "medications", "users", "appointments", "medical_records",
                  "notifications", "files", "doctor_availability", "audit_logs_all")

# Primary and unique keys: (table, key columns).
UNIQUE_KEYS = [
    ("specializations", ["id"]), ("medications", ["id"]), ("users", ["id"]), ("appointments", ["id"]),
    ("medical_records", ["id"]), ("notifications", ["id"]), ("files", ["id"]),
    ("doctor_availability", ["id"]), ("audit_logs_all", ["id"]),
    ("users", ["email"]), ("users", ["phone"]), ("system_settings", ["key"]),
    ("doctor_availability", ["doctor_id", "day_of_week"]),
    ("record_medications", ["record_id", "medication_id"]),
    ("audit_logs_all", ["id", "changed_at"]),
]

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("users", "specialization_id", "specializations", "id"),
    ("appointments", "patient_id", "users", "id"),
    ("appointments", "doctor_id", "users", "id"),
    ("medical_records", "patient_id", "users", "id"),
    ("medical_records", "doctor_id", "users", "id"),
    ("record_medications", "record_id", "medical_records", "id"),
    ("record_medications", "medication_id", "medications", "id"),
    ("notifications", "user_id", "users", "id"),
    ("files", "record_id", "medical_records", "id"),
    ("doctor_availability", "doctor_id", "users", "id"),
]

# So many reported values at most are sent to every task, however large the tables grow.
FEW_VALUES = 100_000


def _rules(table: str) -> list[Column]:
    rules: list[Column] = []
    for c in NOT_NULL.get(table, []):
        rules.append(F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")))
    for tbl, c, rule, allowed in VALUE_SETS:
        if tbl == table:
            rules.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(*allowed), F.lit(rule)))
    if table == "doctor_availability":
        rules.append(F.when(~F.col("day_of_week").between(0, 6), F.lit("day_of_week")))
    if table == "appointments":
        rules.append(F.when(F.col("patient_id") == F.col("doctor_id"), F.lit("same_person")))
    return rules


def check_violations(t: ClinicTables) -> DataFrame:
    """Stored rows breaking a not-null, value-set or row rule, one row per (table, row, rule)."""
    parts = []
    for table in CHECKED_TABLES:
        rules = _rules(table)
        df = t.table(table)
        parts.append(df.select(
            F.lit(table).alias("table_name"), F.col("id").cast("string").alias("row_key"),
            F.explode(F.array_compact(F.array(*rules))).alias("rule")))
    return reduce(DataFrame.unionByName, parts)


def key_text(df: DataFrame, col: str) -> Column:
    """A key part as text; timestamps as yyyy-MM-dd HH:mm:ss.SSSSSS."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(F.col(col), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.col(col).cast("string")


def unique_violations(t: ClinicTables) -> DataFrame:
    """Key values held by two or more stored rows (copies included); keys with a null part never collide."""
    parts = []
    for table, cols in UNIQUE_KEYS:
        df = t.raw(table)
        not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        counted = df.filter(not_null).groupBy(*cols).agg(F.count("*").alias("occurrences"))
        parts.append(counted.filter(F.col("occurrences") > 1).select(
            F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
            F.concat_ws("|", *[key_text(counted, c) for c in cols]).alias("key_value"),
            F.col("occurrences").cast("bigint").alias("occurrences")))
    return reduce(DataFrame.unionByName, parts)


def fk_violations(t: ClinicTables) -> DataFrame:
    """Non-null references without a parent row, with the number of child rows holding each.

    Child values are counted per (child, column, value) first; all references
    to the same parent are then checked with one anti join against that
    parent's keys, so each parent table is scanned and shuffled once.
    """
    parts = []
    for parent in dict.fromkeys(p for _, _, p, _ in FOREIGN_KEYS):
        refs = [(child, col, pcol) for child, col, p, pcol in FOREIGN_KEYS if p == parent]
        held = reduce(DataFrame.unionByName, [
            t.raw(child).filter(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("_k")).agg(
                F.count("*").alias("rows")).select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                                                   "_k", "rows")
            for child, col, _ in refs])
        parents = t.raw(parent).select(F.col(refs[0][2]).cast("string").alias("_k"))
        parts.append(held.join(parents, "_k", "left_anti").select(
            "table_name", "column_name", F.col("_k").alias("missing_key"), F.col("rows").cast("bigint").alias("rows")))
    return reduce(DataFrame.unionByName, parts)


def data_quality_report(t: ClinicTables) -> DataFrame:
    """The three constraint reports in one shape: source, table_name, rule, value."""
    chk = check_violations(t).select(F.lit("check").alias("source"), "table_name", "rule",
                                     F.col("row_key").alias("value"))
    unq = unique_violations(t).select(F.lit("unique").alias("source"), "table_name",
                                      F.col("key_columns").alias("rule"), F.col("key_value").alias("value"))
    fk = fk_violations(t).select(F.lit("fk").alias("source"), "table_name",
                                 F.col("column_name").alias("rule"), F.col("missing_key").alias("value"))
    return chk.unionByName(unq).unionByName(fk).distinct()


def split_offending(t: ClinicTables, table: str, report: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a stored table into (clean rows, offending rows with their reasons).

    A row offends when a check names its id, when it holds a duplicated key
    value, or when one of its references has no parent.

    The stored rows are only looked up in the reported values: they are not sorted, and while there are few such
    values, not moved either.
    """
    df = t.raw(table)
    # Checks name a row by its id, the others by the columns of their rule.
    rep = report.filter(F.col("table_name") == table).withColumn("named_by", F.when(F.col("source") == "check", "id").otherwise(F.col("rule")))
    found = {(r.source, r.named_by): r["count"] for r in rep.groupBy("source", "named_by").count().collect()}
    names = [("check", "id", F.col("id").cast("string"))] if "id" in df.columns else []
    names += [("unique", ",".join(cols), F.concat_ws("|", *[key_text(df, c) for c in cols])) for tbl, cols in UNIQUE_KEYS if tbl == table]
    names += [("fk", col, F.col(col).cast("string")) for child, col, _, _ in FOREIGN_KEYS if child == table]
    marked, reasons = df, [F.array().cast("array<string>")]
    for i, (source, named_by, text) in enumerate(names):
        if (source, named_by) not in found:
            continue
        values = rep.filter((F.col("source") == source) & (F.col("named_by") == named_by)).groupBy(F.col("value").alias(f"_value{i}")).agg(
            F.collect_set(F.concat_ws(":", "source", "rule")).alias(f"_reasons{i}"))
        values = values.hint("broadcast" if found[source, named_by] <= FEW_VALUES else "shuffle_hash")
        marked = marked.join(values, text == F.col(f"_value{i}"), "left")
        reasons.append(F.coalesce(f"_reasons{i}", reasons[0]))
    marked = marked.select(*df.columns, F.array_sort(F.array_compact(F.concat(*reasons))).alias("reasons"))
    return marked.filter(F.size("reasons") == 0).select(*df.columns), marked.filter(F.size("reasons") > 0).distinct()


def quality_tables() -> list[str]:
    return [n for n in SCHEMAS if n != "write_requests"]
