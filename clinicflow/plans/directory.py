"""User and doctor directories, lookups and identity checks.

Lookups by one id become joins against a DataFrame of keys; the caller filters
the result for one user when needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.flags import active, live
from clinicflow.functions.labels import date_label, initial
from clinicflow.functions.requests import REGISTER, body_map, field
from clinicflow.functions.text import matches_any
from clinicflow.operators.topk import top_k
from clinicflow.sources.tables import ClinicTables



def _specialty(t: ClinicTables) -> DataFrame:
    return t.specializations.select(F.col("id").alias("specialization_id"),
                                    F.col("name").alias("specialization"))


def user_search(t: ClinicTables, role: str | None = None, search: str | None = None,
                limit: int = 50, offset: int = 0) -> DataFrame:
    """Admin user list: live users, optional role and search, newest first, one page."""
    u = t.users.filter(live())
    if role is not None:
        u = u.filter(F.col("role") == role)
    u = u.filter(matches_any(search, "full_name", "phone", "email"))
    page = top_k(u, [F.col("created_at").desc_nulls_first(), F.col("id").desc()], limit, offset)
    out = page.join(_specialty(t), "specialization_id", "left")
    return out.select("rank", "id", "full_name", "email", "phone", "role", "is_active", "created_at",
                      "specialization", initial("full_name").alias("initial"),
                      date_label("created_at").alias("joined"))


def user_profiles(t: ClinicTables) -> DataFrame:
    """The nine non-secret profile columns of every live user."""
    return t.users.filter(live()).select("id", "full_name", "phone", "date_of_birth", "email", "role",
                                       "specialization_id", "is_active", "created_at")


def patient_lookup(t: ClinicTables) -> DataFrame:
    """Contact card of every live patient, active or not."""
    return t.users.filter((F.col("role") == "patient") & live()).select("id", "full_name", "email", "phone")


def doctor_lookup(t: ClinicTables) -> DataFrame:
    """Contact details and specialty of every live, active doctor."""
    d = t.users.filter((F.col("role") == "doctor") & live() & active()).select(
        "id", "full_name", "phone", "email", F.col("specialization_id").alias("_sid"))
    s = t.specializations.select(F.col("id").alias("_sid"), F.col("id").alias("specialization_id"),
                                 F.col("name").alias("specialization"))
    return d.join(s, "_sid", "left").select("id", "full_name", "phone", "email", "specialization",
                                            "specialization_id")


def identity_resolve(t: ClinicTables) -> DataFrame:
    """Resolve every stored email or phone to the live, active user it names.

    Emails and phones are unpivoted into one identifier column, so one
    aggregation answers both kinds of login.
    """
    u = t.users.select("id", "email", "phone", (live() & active()).alias("ok"))
    ids = u.select("id", "ok", F.explode(F.array("email", "phone")).alias("identifier"))
    ids = ids.filter(F.col("identifier").isNotNull() & (F.col("identifier") != ""))
    ok_id = F.when(F.col("ok"), F.col("id"))
    return ids.groupBy("identifier").agg(
        F.min(ok_id).alias("user_id"), F.count_distinct(ok_id).alias("matches"))


def identity_exists(t: ClinicTables) -> DataFrame:
    """Whether each registration's phone, or its email when given, already belongs to a user."""
    r = t.write_requests.filter(F.col("route") == REGISTER).withColumn("b", body_map())
    r = r.filter(F.col("b").isNotNull()).select(
        "seq", F.col("b").getItem("phone").alias("phone"), field(F.col("b"), "email").alias("email"))
    phones = t.users.select("phone", F.lit(True).alias("_p")).dropDuplicates(["phone"])
    emails = t.users.select("email", F.lit(True).alias("_e")).dropDuplicates(["email"])
    j = r.join(phones, "phone", "left").join(emails, "email", "left")
    return j.select("seq", (F.coalesce(F.col("_p"), F.lit(False)) |
                            F.coalesce(F.col("_e"), F.lit(False))).alias("exists"))


def specialization_list(t: ClinicTables) -> DataFrame:
    """All specialties by name (byte order), ties by id.

    The specialty catalogue is a fixed, small table, so one ordered window over
    it is cheaper than a distributed ranking.
    """
    w = Window.orderBy(F.col("name").asc(), F.col("id").asc())
    return t.specializations.select(F.row_number().over(w).cast("int").alias("rank"),
                                    "id", "name", "description")
