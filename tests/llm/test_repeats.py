"""Removal of repeated passages and strings against plain counting of every window."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from clinicflow.llm.passages import remove_repeated_passages
from clinicflow.llm.suffix_arrays import common_prefixes, remove_repeated_strings, suffix_array

DOCS = "doc_id long, text string, row string, spans string"  # two names that the operators use themselves


def made_up_corpus(seed: int, words: int = 40) -> list[tuple]:
    """Invented documents with shared passages, copies, periodic text, nulls and blanks."""
    rng = random.Random(seed)
    vocabulary = ["w%d" % i for i in range(words)] + ["é", "Ü,", "."]

    def prose(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    passages = [prose(rng.randint(8, 40)) for _ in range(4)]
    rows = []
    for i in range(60):
        text = prose(rng.randint(0, 40))
        for _ in range(rng.randint(0, 2)):
            text += rng.choice(passages) + prose(rng.randint(0, 9))
        rows.append((rng.randint(0, 10 ** 9), rng.choice([" ", "\n", "  "]).join(text), "x", None))
    rows += [(10 ** 9 + 1 + i, rows[i % 3][1], "x", None) for i in range(8)]
    return rows + [(2 * 10 ** 9, "a b " * 50, "x", None), (2 * 10 ** 9 + 1, "a " * 80, None, None), (5, None, "x", None), (6, "", "x", None)]


def kept_words(rows, width):
    first = {}
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        for i in range(len(words) - width + 1):
            window = tuple(words[i:i + width])
            first[window] = min(first.get(window, doc_id), doc_id)
    out = {}
    for doc_id, text, *_ in rows:
        words, gone = (text or "").split(), set()
        for i in range(len(words) - width + 1):
            if first[tuple(words[i:i + width])] < doc_id:
                gone.update(range(i, i + width))
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


@pytest.mark.parametrize("seed,width,limits", [
    (1, 12, {}), (2, 5, {"chunk_bytes": 200}), (3, 9, {"most_classes": 1}), (4, 50, {"most_classes": 0})])
def test_passages_equal_counting_of_windows(spark, seed, width, limits):
    rows = made_up_corpus(seed)
    got = remove_repeated_passages(spark.createDataFrame(rows, DOCS).repartition(5), width, **limits).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, " ".join((r.text or "").split())) for r in got} == kept_words(rows, width)


def test_passages_of_repeated_rows_null_ids_and_no_rows(spark):
    text = " ".join("w%d" % i for i in range(20))
    rows = [(3, text, "x", None)] * 3 + [(None, text, "x", None)] * 2 + [(None, "alone", "x", None)]
    got = sorted((r.doc_id is None, r.n_removed) for r in remove_repeated_passages(spark.createDataFrame(rows, DOCS), 10).collect())
    assert got == [(False, 0)] * 3 + [(True, 0), (True, 20), (True, 20)]
    assert remove_repeated_passages(spark.createDataFrame([], DOCS), 10).count() == 0


@pytest.mark.parametrize("seed", range(30))
def test_suffix_array_and_prefixes_equal_sorting(seed):
    rng = random.Random(seed)
    text = [rng.randint(1, rng.choice([1, 2, 5, 250])) for _ in range(rng.randint(1, 300))] * rng.choice([1, 1, 2]) + [0]
    array = suffix_array(np.array(text), 258)
    assert array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    shared = common_prefixes(np.array(text), array)
    for a, b in zip(array[:-1], array[1:]):
        n = 0
        while text[a + n] == text[b + n]:
            n += 1
        assert shared[b] == n


def kept_bytes(rows, width):
    counts = Counter()
    for _, text, *_ in rows:
        data = (text or "").encode()
        counts.update(data[i:i + width] for i in range(len(data) - width + 1))
    out = {}
    for doc_id, text, *_ in rows:
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - width + 1):
            if counts[data[i:i + width]] > 1:
                gone.update(range(i, i + width))
        out[doc_id] = (len(data), sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(data) if i not in gone))
    return out


@pytest.mark.parametrize("seed,width,limits", [(1, 40, {}), (2, 12, {"chunk_bytes": 500}), (3, 70, {"most_classes": 1}), (4, 33, {"most_classes": 0})])
def test_strings_equal_counting_of_windows(spark, seed, width, limits):
    rows = made_up_corpus(seed)
    got = remove_repeated_strings(spark.createDataFrame(rows, DOCS).repartition(5), width, **limits).collect()
    assert {r.doc_id: (r.n_bytes, len(r.spans), bytes(r.kept)) for r in got} == kept_bytes(rows, width)


def test_strings_of_repeated_rows_and_no_rows(spark):
    rows = [(None, "x" * 30 + "é", "x", None)] * 2 + [(1, "unlike all others, quite", "x", None)]
    got = remove_repeated_strings(spark.createDataFrame(rows, DOCS), 20).collect()
    assert sorted(len(r.kept) for r in got) == [0, 0, 24]
    assert remove_repeated_strings(spark.createDataFrame([], DOCS)).count() == 0
