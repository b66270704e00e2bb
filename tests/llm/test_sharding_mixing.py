"""Shard placement and source mixing on small made-up documents."""

from __future__ import annotations

import pytest

from clinicflow.llm.mixing import mix_sources, source_targets
from clinicflow.llm.ranks import gapless_slots
from clinicflow.llm.sharding import Shard, assign_shards, regular_topology

DOCS = "doc_id long, text string, source string, shard string"


def shards(spark, topology, n=4000):
    rows = assign_shards(spark.range(n).withColumnRenamed("id", "doc_id"), topology).collect()
    return {r.doc_id: r.shard for r in rows}


def test_new_region_takes_rows_only_into_itself(spark):
    before, after = shards(spark, regular_topology(24)), shards(spark, regular_topology(25))
    moved = {d for d in before if before[d] != after[d]}
    assert moved and {after[d] for d in moved} == {24}
    assert len(moved) == pytest.approx(4000 / 25, rel=0.3)


def test_changed_weight_moves_rows_only_into_its_subtree(spark):
    old = regular_topology(16)
    heavier = [Shard(s.shard, s.rack, s.region, 3.0 if s.shard == 2 else 1.0) for s in old]
    before, after = shards(spark, old), shards(spark, heavier)
    region = {s.shard: s.region for s in old}
    for d in before:
        if region[before[d]] != region[after[d]]:
            assert region[after[d]] == region[2]
    counts = [sum(v == s for v in after.values()) for s in range(16)]
    assert counts[2] > 2 * max(c for s, c in enumerate(counts) if s != 2) * 0.8


def test_slots_are_gapless_with_nulls_ties_and_clashing_columns(spark):
    rows = spark.createDataFrame([(None, "a", None, "x")] * 3 + [(1, None, "s", None)] * 4 + [(i, "t", "s", "x") for i in range(50)], DOCS)
    placed = gapless_slots(assign_shards(rows, regular_topology(3)), "shard", ["doc_id"], buckets=4).collect()
    for shard in {r.shard for r in placed}:
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len(placed) == 57
    assert assign_shards(rows.limit(0), regular_topology(3)).count() == 0
    with pytest.raises(ValueError):
        assign_shards(rows, [Shard(0, 0, 0, 0.0)])


def filled_by_rounds(sizes: dict, weights, share, most) -> dict:
    """Reshare what exceeds the caps until nothing does."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = min(share, most) * sum(sizes.values()), set(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        if not over:
            return out | {s: unit * weight[s] for s in open_}
        for s in over:
            out[s] = most * sizes[s]
            left -= out[s]
        open_ -= over
    return out


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100, None: 50}, {"a": 10, "b": 1000, "c": 7, "d": 900, "e": 0}, {"é": 5, "z": 500, "Z": 40, "": 3}, {None: 9}])
def test_targets_equal_repeated_resharing(spark, sizes):
    df = spark.createDataFrame([(k, v, 1) for k, v in sizes.items()], "source string, source_size long, n_docs long")
    got = {r.source: r.target for r in source_targets(df, (5, 2, 1), 1.5, 2.0).collect()}
    want = filled_by_rounds(sizes, (5, 2, 1), 1.5, 2.0)
    assert got == {k: pytest.approx(v) for k, v in want.items()}


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, "w " * (i % 37), ["a", "b", "c", None][min(i % 7, 3)], "x") for i in range(3000)] + [(9000, None, "a", "x"), (9001, "", "only", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    first = sorted(map(tuple, mix_sources(docs).collect()), key=str)
    assert first == sorted(map(tuple, mix_sources(docs.repartition(5)).collect()), key=str)
    assert len(first) == len(rows)
    taken, target = {}, {}
    for doc_id, source, size, _, wanted, copies in first:
        assert 0 <= copies <= 2
        taken[source] = taken.get(source, 0) + copies * size
        target[source] = wanted
    assert all(abs(taken[s] - target[s]) <= 36 / 2 + 1e-6 for s in taken)


def test_mix_of_nothing(spark):
    assert mix_sources(spark.createDataFrame([], DOCS)).count() == 0
    assert [r.copies for r in mix_sources(spark.createDataFrame([(1, None, None, None)], DOCS)).collect()] == [0]
