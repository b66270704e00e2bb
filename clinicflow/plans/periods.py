"""Distinct patients of any period of months, from small summaries of each month.

Distinct counts can't be added up, as a patient may come in several months. A sketch of a month's patients can be
merged with those of other months and still counts everyone once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.plans.scheduling import holding
from clinicflow.sources.tables import ClinicTables

# Sketches of 2 ** 13 registers have a standard error of about 1%; small ones are exact.
SKETCH_BITS = 13


def monthly_patients(t: ClinicTables) -> DataFrame:
    """(doctor_id, month, patients): a sketch of the patients that each doctor saw in a month, cancelled visits aside."""
    a = t.raw("appointments").where(holding())  # re-delivered copies don't change a sketch
    month = F.trunc(F.col("appointment_time").cast("date"), "month")
    return a.groupBy("doctor_id", month.alias("month")).agg(F.hll_sketch_agg("patient_id", SKETCH_BITS).alias("patients"))


def patients_by_period(monthly: DataFrame) -> DataFrame:
    """About how many patients each doctor saw from any month to any other in which they had visits, from the stored sketches."""
    starts = monthly.select("doctor_id", F.col("month").alias("first_month"))
    months = starts.join(monthly, "doctor_id").where("month >= first_month")
    since = Window.partitionBy("doctor_id", "first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select("doctor_id", "first_month", F.col("month").alias("last_month"), F.hll_sketch_estimate(
        F.hll_union_agg("patients").over(since)).cast("double").alias("patients"))
