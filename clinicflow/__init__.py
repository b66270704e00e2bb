"""clinicflow: batch and streaming analytics over clinic booking data on Spark.

The package answers, for every doctor, patient or user at once, the questions a
clinic booking system answers one caller at a time: dashboards, histories,
schedules and free slots, data-quality and access reports, and bulk application
of the write-request log to table snapshots.

Layout:
    sources/    typed table scans, snapshot and JSON sinks
    functions/  column expressions (labels, text search, AES columns, JSON bodies)
    operators/  reusable DataFrame operators (top-k, interval join, new ids, folds)
    plans/      one module per family of queries, DataFrames in and out
    streaming/  Structured Streaming versions of the change-driven jobs
    jobs        one (spark, data_dir) entry per query
"""

from clinicflow.config import AS_OF, clinic_session

__all__ = ["AS_OF", "clinic_session"]
