"""Mixing sources to target weights by pivotal dependent rounding.

A source that should give 0.7 of its words needs 0.7 copies of each of its documents.
The rounding takes two documents with fractional copies at a time and moves word mass from
one to the other, in a random direction, until one of the two is whole. The words
taken stay the same in every step and each document's expected copies stay as wished. So a
source misses its target by at most half of its last open document, not by the sum of many
independent draws.

Documents are dealt into small chunks, each folded to one open document; the open documents
of neighbouring chunks meet in the next level of a reduction tree until a source has one left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.llm.ranks import bucket_of
from clinicflow.operators.materialize import materialize

WORD = r"[^\x20\x09-\x0D]+"
FAN_IN = 128


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source: columns source, source_size, n_docs, target.

    `sizes` has one row per source. Sources in code-point order, null last, get the weights in
    turn, and share `share` times all words. No target exceeds `most` times its source; what is cut off goes
    to the others by weight. With the sources ordered by the level at which they fill up, the
    common level is found from running totals.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    wheel = F.array(*(F.lit(float(w)) for w in weights))
    weighted = sizes.select(
        "source", "source_size", "n_docs", (most * F.col("source_size")).alias("cap"),
        F.element_at(wheel, (F.row_number().over(order) - 1) % len(weights) + 1).alias("weight"))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    filled = weighted.select(
        "*", (min(share, most) * F.sum("source_size").over(everything)).alias("wanted"),
        F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)).alias("full"),
        F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)).alias("open_weight"))
    level = (F.col("wanted") - F.col("full")) / F.col("open_weight")
    common = F.max(F.when(level * F.col("weight") <= F.col("cap"), level)).over(everything)
    return filled.select("source", "source_size", "n_docs", F.least(
        F.col("cap"), F.coalesce(common * F.col("weight"), F.col("cap"))).alias("target"))


def _settle(a: Column, b: Column, seed: int) -> tuple[Column, Column]:
    """New copies of a and b after mass moved between them until one is whole."""
    up = F.least((1 - a["open"]) * a["size"], b["open"] * b["size"])
    down = F.least(a["open"] * a["size"], (1 - b["open"]) * b["size"])
    bits = F.shiftrightunsigned(F.xxhash64(a["doc_id"], b["doc_id"], F.lit(seed)), 11)
    rises = bits / float(1 << 53) * (up + down) < down
    a_fills = (1 - a["open"]) * a["size"] <= b["open"] * b["size"]
    a_empties = a["open"] * a["size"] <= (1 - b["open"]) * b["size"]
    new_a = F.when(rises, F.when(a_fills, 1.0).otherwise(a["open"] + up / a["size"])).otherwise(
        F.when(a_empties, 0.0).otherwise(a["open"] - down / a["size"]))
    new_b = F.when(rises, F.when(a_fills, b["open"] - up / b["size"]).otherwise(0.0)).otherwise(
        F.when(a_empties, b["open"] + down / b["size"]).otherwise(1.0))
    return new_a, F.greatest(F.lit(0.0), F.least(F.lit(1.0), new_b))


def _fold(items: Column, seed: int) -> Column:
    """Pass through the items with one open item in hand; gives the settled ones and the last open one."""
    def item(x: Column, copies: Column) -> Column:
        return F.struct(x["doc_id"].alias("doc_id"), x["size"].alias("size"), copies.alias("open"))

    def step(state: Column, x: Column) -> Column:
        held = state["held"]
        a, b = _settle(held, x, seed)
        whole = (a == 0) | (a == 1)
        return F.struct(
            F.when(whole, item(x, b)).otherwise(item(held, a)).alias("held"),
            F.concat(state["settled"], F.array(F.when(whole, item(held, a)).otherwise(item(x, b)))).alias("settled"))

    start = F.struct(items[0].alias("held"), F.slice(items, 1, 0).alias("settled"))
    return F.aggregate(F.slice(items, 2, F.size(items)), start, step)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 7) -> DataFrame:
    """How often each document of `docs` (doc_id, text, source) enters a mix of its sources.

    Returns doc_id, source, size (words of the text), source_size, target (words wanted from its
    source) and copies (long, at most `most` rounded up). The same documents give the same mix
    again. Documents without words (null or blank text) get no copies, as does an empty table;
    a null source is a source of its own. Other columns are ignored. A doc_id
    that occurs twice stands for two documents.
    """
    sized = materialize(docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = materialize(source_targets(per_source, weights, share, most)).withColumnRenamed("source", "_source")
    wished = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = (sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("whole", F.when(F.col("size") > 0, F.floor(wished)).otherwise(0).cast("long"))
              .withColumn("open", F.when(F.col("size") > 0, wished - F.floor(wished)).otherwise(0.0)))
    same = ["source", "source_size", "target", "whole"]
    chunks = F.ceil(F.col("n_docs") / FAN_IN)
    level = wanted.where("open > 0").withColumn("chunk", bucket_of(["doc_id", "size"], chunks))
    settled = [wanted.where("open = 0").select("doc_id", *same, "size", "open")]
    most_chunks = targets.agg(F.max(F.ceil(F.col("n_docs") / FAN_IN))).first()[0] or 0
    while most_chunks:
        items = F.sort_array(F.collect_list(F.struct(
            F.xxhash64("doc_id", F.lit(seed)).alias("turn"), "doc_id", "size", "open")))
        plain = F.transform(items, lambda x: F.struct(x["doc_id"].alias("doc_id"), x["size"].alias("size"), x["open"].alias("open")))
        folded = materialize(level.groupBy(*same, "chunk").agg(plain.alias("items"))
                             .select(*same, "chunk", _fold(F.col("items"), seed).alias("end")))
        settled.append(folded.select(*same, F.explode("end.settled").alias("x")).select("x.doc_id", *same, "x.size", "x.open"))
        level = folded.select(*same, F.floor(F.col("chunk") / FAN_IN).alias("chunk"), "end.held.*")
        most_chunks = 0 if most_chunks == 1 else -(-most_chunks // FAN_IN)
    if len(settled) > 1:  # one open document a source: the nearer side keeps the source near its target
        settled.append(level.select("doc_id", *same, "size", F.round("open").alias("open")))
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.select("doc_id", "source", "size", "source_size", "target",
                      (F.col("whole") + F.col("open").cast("long")).alias("copies"))
