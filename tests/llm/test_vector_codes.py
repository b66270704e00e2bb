"""Vector codes against a plain version that compares every part with every entry in every round."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from clinicflow.llm import queries
from clinicflow.llm.vector_codes import assign, compress_vectors, squared

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def plain(rows, parts=16, entries=64, rounds=2):
    """Codes, errors and codebooks by plain Python."""
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = [[math.floor(256 * float(np.float32(x))) for x in r[1]] for r in kept]
    width = len(whole[0]) // parts
    cut = [[tuple(w[p * width:(p + 1) * width]) for p in range(parts)] for w in whole]
    order = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, kept[i][0] or 0, whole[i]))[:entries]
    books = [[cut[i][p] for i in order] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for turn in range(rounds + 1):
        near = [[min(range(len(books[p])), key=lambda e: away(c[p], books[p][e])) for p in range(parts)] for c in cut]
        if turn < rounds:
            for p in range(parts):
                for e in range(len(books[p])):
                    mine = [c[p] for c, n in zip(cut, near) if n[p] == e]
                    if mine:
                        books[p][e] = tuple(sum(x) // len(mine) for x in zip(*mine))
    errors = [sum(away(c[p], books[p][n[p]]) for p in range(parts)) for c, n in zip(cut, near)]
    return [(r[0], bytes(n).hex(), err, r[2]) for r, n, err in zip(kept, near, errors)], books


def made_up_vectors(n: int) -> list[tuple]:
    """Made-up vectors around a few centres, on a coarse grid so that many distances are equal."""
    draw = random.Random(11)
    centres = [[draw.gauss(0, 1) for _ in range(32)] for _ in range(9)]
    rows = [(3 * i, [round(c + draw.gauss(0, 0.3), 1) for c in draw.choice(centres)], draw.choice([1, 2, None]), "x") for i in range(n)]
    odd = [None, [None] + [0.5] * 31, [float("nan")] * 32, [float("inf")] + [0.0] * 31, [0.0] * 32, [100.0] * 32]
    return rows + [(1 + 3 * i, v, None, None) for i, v in enumerate(odd)] + [rows[5]] * 4 + [(None, [0.25] * 32, 1, None)]


@pytest.mark.parametrize("n", [10, 250])
def test_every_column_of_the_query(spark, scratch, n):
    rows = made_up_vectors(n)
    spark.createDataFrame(rows, VECTORS).repartition(3).write.parquet(f"{scratch}/embeddings.parquet")
    want, books = plain(rows)
    total = {label: sum(r[2] for r in want if r[3] == label) for label in (1, 2, None)}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    got = queries.compressed_vectors(spark, scratch).collect()
    assert sorted(map(tuple, got), key=str) == sorted(((i, code, e, total[label], digest) for i, code, e, label in want), key=str)


def test_restored_vectors_are_as_far_off_as_stated(spark):
    rows = made_up_vectors(100)[:100]
    codes = compress_vectors(spark.createDataFrame(rows, VECTORS), parts=8, entries=10)
    given = {r[0]: np.floor(256 * np.float32(r[1]).astype(float)) for r in rows}
    for r in codes.restored().collect():
        assert np.sum((np.floor(256 * np.array(r.embedding)) - given[r.vec_id]) ** 2) == r.error


def test_bounds_never_change_an_assignment():
    draw = np.random.default_rng(2)
    parts = draw.integers(-40, 40, (500, 3, 4))
    history = [draw.integers(-40, 40, (3, 12, 4))]
    known = None
    for _ in range(6):
        known, errors = assign(parts, known, np.array(history))
        every = np.stack([squared(parts[:, p], history[-1][p]) for p in range(3)], 1)
        assert (known["entry"] == every.argmin(2)).all() and (errors == every.min(2)).all()
        history.append(history[-1] + draw.integers(-2, 3, (3, 12, 4)))
    assert (known["round"] < 5).any()  # some parts were not compared with all entries again


def test_nothing_and_unequal_lengths(spark):
    assert compress_vectors(spark.createDataFrame([], VECTORS)).rows.count() == 0
    assert compress_vectors(spark.createDataFrame([(1, None, 1, "x")], VECTORS)).rows.count() == 0
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [1.0] * 32, 1, "x"), (2, [1.0] * 16, 1, "x")], VECTORS))
