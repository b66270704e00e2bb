"""People who hold several accounts, found although their details were entered differently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.operators.graph import components
from clinicflow.operators.materialize import materialize
from clinicflow.operators.similar import similar_pairs


def profiles_of(users: DataFrame) -> DataFrame:
    """`users` (id, full_name, phone, date_of_birth) with details that can be compared: name, phone and born."""
    digits = F.regexp_replace("phone", "[^0-9]", "")
    return users.select("id", F.trim(F.lower(F.regexp_replace("full_name", r"(?U)\s+", " "))).alias("name"),
                        F.when(digits != "", F.right(digits, F.lit(10))).alias("phone"), F.col("date_of_birth").alias("born"))


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """Accounts that match another one, with their group and `score`, the most details in which they agree with another account.

    Two accounts match if they agree on two of name, phone and birth date at least. Names agree if a fifth of the characters or fewer differ,
    phones by their last ten digits. So a match shares its phone or its birth date, and only such accounts are compared by name.
    Accounts with the same details count as one until the end; groups also form through others.
    """
    details = ["name", "phone", "born"]
    known = sum((F.col(c).isNotNull().cast("int") for c in details), F.lit(0))
    people = profiles_of(users)
    profiles = materialize(people.groupBy(*details).agg(F.count("*").alias("n")).where(known >= 2).withColumn(
        "node", F.monotonically_increasing_id()))
    blocks = [profiles.select(F.concat(F.lit(kind), F.col(kind).cast("string")).alias("block"), "node", "name") for kind in ("phone", "born")]
    named = similar_pairs(blocks[0].unionByName(blocks[1]), "block", "node", "name").distinct()
    side = lambda name: profiles.select(F.col("node").alias(name), F.struct("phone", "born").alias(f"_{name}"))
    agree = lambda c: F.coalesce(F.col(f"_first.{c}") == F.col(f"_second.{c}"), F.lit(False)).cast("int")
    matches = named.join(side("first"), "first").join(side("second"), "second").select(
        "first", "second", (1 + agree("phone") + agree("born")).alias("score"))
    # Accounts with one phone and one birth date all match: linking each to the first of them is enough.
    same = profiles.where("phone is not null and born is not null")
    stars = same.join(same.groupBy("phone", "born").agg(F.min("node").alias("first")), ["phone", "born"]).where("first != node").select(
        "first", F.col("node").alias("second"), F.lit(2).alias("score"))
    matches = materialize(matches.unionByName(stars))

    both = matches.select(F.col("first").alias("node"), "score").unionByName(matches.select(F.col("second").alias("node"), "score"))
    best = both.groupBy("node").agg(F.max("score").alias("other"))
    labels = components(matches.select(F.col("first").alias("a"), F.col("second").alias("b")))
    alone = F.when(F.col("n") > 1, known)  # accounts with the same details agree on all that are known
    found = materialize(profiles.join(best, "node", "left").join(labels, "node", "left").withColumn(
        "score", F.greatest("other", alone)).where("score is not null").select(
        *(F.col(c).alias(f"_{c}") for c in details), F.coalesce("label", "node").alias("label"), "score"))
    same_details = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in details]
    members = materialize(people.join(found, same_details).select("id", "label", "score"))
    groups = members.groupBy("label").agg(F.min("id").alias("group_id"), F.count("*").alias("accounts"))
    return members.join(groups, "label").select(F.col("id").alias("user_id"), "group_id", "accounts", F.col("score").cast("int").alias("score"))
