"""Display labels computed as JVM-side column expressions.

All formats are en-US as a UTC server prints them, with a plain space before
AM/PM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicflow.functions.dates import ts_lit

# Date label, e.g. 'Jan 5, 2024'.
DATE_LABEL = "MMM d, yyyy"
# Time label, e.g. '01:05 PM'.
TIME_LABEL = "hh:mm a"
# Time inside booking messages, e.g. 'Jan 5, 01:05 PM'.
MESSAGE_TIME = "MMM d, hh:mm a"

# Booking message prefixes: the doctor's message, then the patient's.
DOCTOR_MESSAGE = "New appointment booked by patient on "
PATIENT_MESSAGE = "Your appointment has been confirmed for "


def date_label(ts: Column | str) -> Column:
    return F.date_format(ts, DATE_LABEL)


def time_label(ts: Column | str) -> Column:
    return F.date_format(ts, TIME_LABEL)


def message_time(ts: Column | str) -> Column:
    return F.date_format(ts, MESSAGE_TIME)


def initial(name: Column | str) -> Column:
    """First character of a name, upper-cased (a leading space stays a space)."""
    return F.upper(F.substring(name, 1, 1))


def status_badge(status: Column | str) -> Column:
    """Agenda badge of an appointment status; unknown and null statuses are pending."""
    s = F.col(status) if isinstance(status, str) else status
    return (F.when(s == "scheduled", "confirmed")
            .when(s == "completed", "stable")
            .when(s == "cancelled", "cancelled")
            .otherwise("pending"))


def elapsed_days(ts: Column | str, as_of) -> Column:
    """Whole 24-hour periods from ts to as_of, floored (negative for the future)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    micros = F.timestamp_diff("MICROSECOND", t, ts_lit(as_of))
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")


def visit_label(ts: Column | str, as_of) -> Column:
    """Relative label of a last visit: 'Today', '1 day ago', 'n days ago', 'n weeks ago'."""
    t = F.col(ts) if isinstance(ts, str) else ts
    d = elapsed_days(t, as_of)
    return (F.when(t.isNull(), F.lit("No visits yet"))
            .when(d == 0, F.lit("Today"))
            .when(d == 1, F.lit("1 day ago"))
            .when(d < 7, F.concat(d.cast("string"), F.lit(" days ago")))
            .when(d < 14, F.lit("1 week ago"))
            .otherwise(F.concat(F.floor(d / 7).cast("bigint").cast("string"), F.lit(" weeks ago"))))
