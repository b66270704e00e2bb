"""Medicines that patients take at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.flags import live
from clinicflow.operators.intervals import overlap_pairs
from clinicflow.operators.materialize import materialize
from clinicflow.sources.tables import ClinicTables


def courses(t: ClinicTables) -> DataFrame:
    """(patient_id, medication_id, doctor_id, start, end): when patients take what. Without a duration, `end` is null."""
    records = t.medical_records.where(live() & F.col("patient_id").isNotNull() & F.col("created_at").isNotNull()).select(
        F.col("id").alias("record_id"), "patient_id", "doctor_id", F.col("created_at").alias("start"))
    return t.record_medications.join(records, "record_id").select(
        "patient_id", "medication_id", "doctor_id", "start", F.timestamp_add("DAY", "duration_days", "start").alias("end"))


def medicines_taken_together(t: ClinicTables) -> DataFrame:
    """Pairs of medicines with the number of patients who take both at some moment, and of those who have them from two doctors.

    Courses of one medicine from one doctor are first joined to stretches without gaps, so a patient with endless repeat
    prescriptions has few intervals to compare.
    """
    taken = materialize(courses(t))
    # Two courses overlap if the later one starts inside the earlier one, so no end has to lie beyond the last start.
    last = taken.agg(F.timestamp_add("DAY", F.lit(1), F.max("start"))).scalar()
    taken = taken.withColumn("end", F.coalesce(F.least("end", last), last)).where(F.col("start") < F.col("end"))
    who = ["patient_id", "medication_id", "doctor_id"]
    order = Window.partitionBy(*who).orderBy("start")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = taken.withColumn("gap", F.when(F.col("start") <= before, 0).otherwise(1)).withColumn(
        "stretch", F.sum("gap").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    stretches = marked.groupBy(*who, "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end")).withColumn(
        "key", F.struct("medication_id", "doctor_id"))
    pairs = overlap_pairs(stretches, "patient_id", "key", "start", "end")
    one, other = F.col("first.key"), F.col("second.key")
    together = pairs.where(one["medication_id"] != other["medication_id"]).groupBy(
        F.least(one["medication_id"], other["medication_id"]).alias("first_id"),
        F.greatest(one["medication_id"], other["medication_id"]).alias("second_id"), "patient_id").agg(
        F.max(one["doctor_id"] != other["doctor_id"]).alias("apart"))
    counts = together.groupBy("first_id", "second_id").agg(F.count("*").alias("patients"), F.count_if("apart").alias("split"))
    for side in ("first", "second"):
        counts = counts.join(t.medications.select(F.col("id").alias(f"{side}_id"), F.col("name").alias(f"{side}_name")), f"{side}_id", "left")
    return counts.select("first_id", "second_id", "first_name", "second_name", "patients", "split")
