"""Texts within an edit distance of each other, found by shared pieces instead of comparing all of them.

A text that may differ in k edits is cut into k + 1 pieces. One piece must be left whole in the other text, close to its
old place, so the texts meet on that piece. Only pairs that share one are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Longer texts meet by length alone: they are rare, and have too many pieces.
LONG = 60


def cuts(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and length of the edits + 1 pieces of a text, as equal as they can be."""
    ends = [length * i // (edits + 1) for i in range(edits + 2)]
    return [(a, b - a) for a, b in zip(ends, ends[1:])]


def own_pieces(text: str, share: int) -> set[str]:
    """Pieces of a text, if the other one is no longer. One in `share` characters may differ."""
    n = len(text)
    if n > LONG:
        return {f"{n}"}
    return {f"{n} {i} {text[a:a + size]}" for i, (a, size) in enumerate(cuts(n, n // share))}


def sought_pieces(text: str, share: int) -> set[str]:
    """What the pieces of a text that is as long or longer can be, if it is within reach."""
    n, found = len(text), set()
    longest = n
    while longest + 1 - (longest + 1) // share <= n:
        longest += 1
    for length in range(n, longest + 1):
        if length > LONG:
            found.add(f"{length}")
            continue
        k, shorter = length // share, length - n
        for i, (a, size) in enumerate(cuts(length, k)):
            # Some whole piece has at most i edits before it and at most k - i after it.
            for at in range(max(a - i, a - shorter - (k - i), 0), min(a + i, a - shorter + (k - i), n - size) + 1):
                found.add(f"{length} {i} {text[at:at + size]}")
    return found


def similar_pairs(rows: DataFrame, block: str, key: str, text: str, share: int = 5) -> DataFrame:
    """(first, second): keys of rows with the same `block` whose texts differ in at most one edit per `share` characters.

    The length that counts is that of the longer text. `key` is unique in a block and sortable; each pair comes once, the smaller key first. Nulls
    are similar to nothing.
    """
    def pieces(of) -> object:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), 1000):
                    part = batch.slice(start, 1000)
                    found = [sorted(of(t, share)) for t in part.column(text).to_pylist()]
                    at = pa.array([i for i, each in enumerate(found) for _ in each], pa.int32())
                    yield pa.RecordBatch.from_arrays([*(c.take(at) for c in part.columns), pa.array([p for each in found for p in each], pa.string())],
                                                     [*part.schema.names, "_piece"])
        return run

    rows = rows.where(F.col(block).isNotNull() & F.col(text).isNotNull()).select(block, key, text)
    schema = rows.withColumn("_piece", F.lit("")).schema
    owned = rows.mapInArrow(pieces(own_pieces), schema).select(block, "_piece", F.col(key).alias("_k1"), F.col(text).alias("_t1"))
    sought = rows.mapInArrow(pieces(sought_pieces), schema).select(block, "_piece", F.col(key).alias("_k2"), F.col(text).alias("_t2"))
    near = share * F.levenshtein("_t1", "_t2") <= F.greatest(F.length("_t1"), F.length("_t2"))
    return owned.join(sought, [block, "_piece"]).where("_k1 != _k2").select(
        F.least("_k1", "_k2").alias("first"), F.greatest("_k1", "_k2").alias("second"), "_t1", "_t2").dropDuplicates(
        ["first", "second"]).where(near).select("first", "second")
