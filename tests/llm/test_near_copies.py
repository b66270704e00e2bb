"""Groups of near copies against a comparison of every pair."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clinicflow.llm.near_copies import PrefixTree, connected, near_copy_groups

DOCS = "doc_id long, text string, print string, component_id string"


def shingle_set(text):
    words = (text or "").split()
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def grouped(keys, similar):
    group = {k: k for k in keys}
    for a in keys:
        for b in keys:
            if a < b and similar(a, b) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def made_up_corpus(seed):
    """Invented texts, near copies of them with changed words, chains of copies of copies, and blanks."""
    rng = random.Random(seed)
    rows, texts = [], []
    for i in range(40):
        texts.append([f"w{rng.randint(0, 300)}" for _ in range(rng.choice([2, 4, 5, 30, 120]))])
    for i in range(160):
        text = list(rng.choice(texts))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
            text[rng.randrange(len(text))] = f"W{rng.randint(0, 300)}"
        texts.append(text)
    ids = rng.sample(range(10 ** 6), len(texts))
    rows = [(d, rng.choice([" ", "\n"]).join(t), "x", None) for d, t in zip(ids, texts)]
    return rows + [(10 ** 7, None, "x", "x"), (10 ** 7 + 1, "", None, None), (10 ** 7 + 2, " \n", None, None)]


@pytest.mark.parametrize("seed, chunk", [(1, 4_000_000), (2, 4_000_000), (3, 300)])
def test_groups_equal_comparing_all_pairs(spark, seed, chunk):
    rows = made_up_corpus(seed)
    sets = {r[0]: shingle_set(r[1]) for r in rows}
    want = grouped(list(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    got = near_copy_groups(spark.createDataFrame(rows, DOCS).repartition(5), chunk=chunk).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.n_shingles for r in got} == {d: len(s) for d, s in sets.items()}


@pytest.mark.parametrize("seed", range(20))
def test_prefix_tree_finds_every_link(seed):
    rng = random.Random(seed)
    bases = [rng.sample(range(1, 400), rng.randint(1, 40)) for _ in range(6)]
    sets = []
    for _ in range(60):
        s = set(rng.choice(bases))
        for _ in range(rng.randint(0, 5)):
            s ^= {rng.randint(1, 400)}
        sets.append(s or {1})
    tree = PrefixTree([np.array(sorted(s), np.uint64) for s in sets], 75)
    want = grouped(range(60), lambda a, b: 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    for a in range(60):
        for b in range(a):
            assert (tree.group[a] == tree.group[b]) == (want[a] == want[b])


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901)], "a long, b long")
    got = {r.node: r.component for r in connected(edges).collect()}
    assert got == {**{i: 0 for i in range(301)}, 900: 900, 901: 900}


def test_rows_without_id_and_no_rows(spark):
    rows = [(None, "a b c d e f", "x", "x"), (4, "a b c d e f", "x", "x"), (4, "a b c d e f", "x", "x"), (9, "A b C d e f", "x", "x")]
    got = sorted((r.doc_id or 0, r.component_id) for r in near_copy_groups(spark.createDataFrame(rows, DOCS)).collect())
    assert got == [(0, None), (4, 4), (4, 4), (9, 4)]
    assert near_copy_groups(spark.createDataFrame([], DOCS)).count() == 0
