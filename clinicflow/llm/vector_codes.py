"""Short codes for vectors: each part of a vector is replaced by the number of the nearest entry of a codebook.

The codebooks are fitted to all vectors by rounds of assigning parts to entries and moving the entries to the mean of their
parts. Most parts stay with their entry, so a part is compared with all entries only if it has to be. When it last was, in
some round, the distance to its second nearest entry was noted with that round's number. Since then no other entry can have come
nearer by more than it has moved in total, start to end. The history of the codebooks gives this net displacement, which is shorter than
the sum of the moves of each round. If the part's own entry is nearer than what is left of the noted distance, it still is the nearest.

All components are whole numbers (floor of `scale` times the value) and all sums and distances exact, so the result does not depend on
how the vectors are partitioned. Only sums a part and entry reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.operators.materialize import materialize

# What is known of one part of a vector: its entry, and the distance to the next best one with the round that measured it.
PART = np.dtype([("entry", "u1"), ("round", "u1"), ("next", "f8")])
CELLS = 4_000_000  # numbers that a task compares at once
SLACK = 1e-9  # for rounding in square roots


@dataclass
class VectorCodes:
    """`rows`: the input's columns but for the vector, with `code` (one byte a part) and `error` (squared distance, scaled)."""

    rows: DataFrame
    codebooks: np.ndarray  # part, entry, component
    scale: int

    def restored(self) -> DataFrame:
        """The rows with `embedding`, the vector that the code stands for."""
        books, scale, schema = self.codebooks, self.scale, self.rows.withColumn("embedding", F.array(F.lit(0.0))).schema

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(len(batch), len(books))
                vectors = (books[np.arange(len(books)), codes].reshape(len(batch), books.shape[0] * books.shape[2]) + 0.5) / scale
                yield batch.append_column("embedding", pa.array(list(vectors), pa.list_(pa.float64())))

        return self.rows.mapInArrow(run, schema)


def squared(parts: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances of each part (row) to each entry of its codebook."""
    top = max(int(np.abs(parts).max(initial=0)), int(np.abs(book).max(initial=0)))
    reach = 4 * top * top * book.shape[1]
    if reach >= 1 << 63:
        raise ValueError("components are too large for exact distances")
    if reach < 1 << 53:  # whole numbers stay exact in floating point, where products are fast
        parts, book = parts.astype(float), book.astype(float)
    return ((parts * parts).sum(1)[:, None] - 2 * (parts @ book.T) + (book * book).sum(1)).astype(np.int64)


def assign(parts: np.ndarray, known: np.ndarray | None, history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What is now known of the parts (vector, part, component), and their squared distances to their entries.

    `history` holds the codebooks of all rounds (round, part, entry, component); the last ones count. Of equally near entries,
    the first is taken.
    """
    now = len(history) - 1
    fresh = np.zeros(parts.shape[:2], PART) if known is None else known.copy()
    errors = np.zeros(parts.shape[:2], np.int64)
    n_entries = history.shape[2]
    moved = np.sqrt(((history - history[-1]) ** 2).sum(3))  # net displacement of each entry since each round
    for p, book in enumerate(history[-1]):
        todo = np.arange(len(parts))
        if known is not None:
            entry, since = known["entry"][:, p], known["round"][:, p]
            errors[:, p] = ((parts[:, p] - book[entry]) ** 2).sum(1)
            order = np.sort(moved[:, p], axis=1)
            own = moved[since, p, entry]
            others = np.where(own == order[since, -1], order[since, -2] if n_entries > 1 else 0, order[since, -1])
            bound = known["next"][:, p] - others
            todo = np.flatnonzero(np.sqrt(errors[:, p]) + SLACK * (1 + known["next"][:, p]) >= bound)
        for rows in np.array_split(todo, len(todo) * n_entries // CELLS + 1):
            away = squared(parts[rows, p], book)
            best = away.argmin(1)
            errors[rows, p] = away[np.arange(len(rows)), best]
            away[np.arange(len(rows)), best] = np.iinfo(np.int64).max
            fresh["entry"][rows, p], fresh["round"][rows, p] = best, now
            fresh["next"][rows, p] = np.sqrt(away.min(1).astype(float))
    return fresh, errors


def whole_vectors(batch: pa.RecordBatch, shape: tuple[int, int]) -> np.ndarray:
    lists = batch.column("whole")
    if np.any(lists.value_lengths().to_numpy() != shape[0] * shape[1]):
        raise ValueError("vectors differ in length")
    return lists.flatten().to_numpy().reshape(len(batch), *shape)


def coded(vectors: DataFrame, history: np.ndarray) -> DataFrame:
    """`vectors` with `known` brought up to the last codebooks, and each vector's `error`."""
    shape = history.shape[1], history.shape[3]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = None
            if "known" in batch.schema.names:
                known = np.frombuffer(b"".join(batch.column("known").to_pylist()), PART).reshape(len(batch), shape[0])
            fresh, errors = assign(whole_vectors(batch, shape), known, history)
            yield pa.RecordBatch.from_arrays(
                [batch.column("given"), batch.column("whole"), pa.array([row.tobytes() for row in fresh], pa.binary()),
                 pa.array([row["entry"].tobytes() for row in fresh], pa.binary()), pa.array(errors.sum(1))],
                ["given", "whole", "known", "code", "error"])

    schema = vectors.select("given", "whole", F.lit(b"").alias("known"), F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return materialize(vectors.mapInArrow(run, schema))


def moved_entries(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means of the parts assigned to them, rounded down; unused entries stay."""
    shape = books.shape[0], books.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(len(batch), shape[0])
            at = np.broadcast_to(np.arange(shape[0]), codes.shape), codes
            np.add.at(sums, at, whole_vectors(batch, shape))
            np.add.at(counts, at, 1)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
                                          pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    totals = rows.select("whole", "code").mapInArrow(run, "part long, entry long, n long, sums array<long>").groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(shape[1]))).alias("sums"))
    new = books.copy()
    for r in totals.collect():  # one row an entry at most
        new[r.part, r.entry] = [s // r.n for s in r.sums]
    return new


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> VectorCodes:
    """Codes of `parts` bytes for all of `vectors` (vec_id, embedding, ...), with codebooks of `entries` entries (256 at most).

    Codebooks start as the parts of the vectors with the smallest vec_id (null last; of equal ones, the smallest vector) and are
    fitted in `rounds` rounds. If there are fewer vectors than entries, the codebooks are as small. Vectors that are null or hold null or
    non-finite components are left out; repeated rows each get a row. All vectors must have one length, a multiple of `parts`. An
    empty table gives no rows and empty codebooks. Other columns stay; columns named code and error are replaced.
    """
    e = F.col("embedding")
    sound = e.isNotNull() & ~F.exists(e, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    others = [c for c in vectors.columns if c not in ("embedding", "code", "error")]
    rows = vectors.where(F.coalesce(sound, F.lit(False))).select(
        F.struct(*others).alias("given"), F.transform(e, lambda x: F.floor(x.cast("double") * scale)).alias("whole"))
    first = rows.orderBy(F.col("given.vec_id").asc_nulls_last(), "whole").limit(entries).select("whole").collect()
    if len({len(r.whole) for r in first}) > 1 or (first and len(first[0].whole) % parts):
        raise ValueError(f"vectors need one length, a multiple of {parts}")
    width = len(first[0].whole) // parts if first else 0
    start = np.array([r.whole for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    if not first:
        empty = rows.select("given.*", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
        return VectorCodes(empty, start, scale)
    history = start[None]
    rows = coded(rows, history)
    for _ in range(rounds):
        history = np.concatenate([history, moved_entries(rows, history[-1])[None]])
        rows = coded(rows, history)
    return VectorCodes(rows.select("given.*", "code", "error"), history[-1], scale)
