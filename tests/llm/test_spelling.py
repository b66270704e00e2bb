"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from clinicflow.llm import queries
from clinicflow.llm.spelling import neighbourhood, spelling_variants

DOCS = "word long, text string, n string"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a != b and len(b) - len(a) < 2 and a[i + (len(a) == len(b)):] == b[i + 1:]


def expected(texts) -> list[tuple]:
    counts = Counter()
    for text in texts:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        counts.update(w for w in re.findall("[a-zÀ-ÿ]+", low) if len(w) >= 6)
    words = {w: n for w, n in counts.items() if n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted(((w, n, len(near[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()), key=str)


def made_up_texts() -> list[str | None]:
    """Made-up words with planted spelling mistakes, in chains of ever rarer forms."""
    draw = random.Random(5)
    texts = [None, "", "short", "×÷×÷×÷ " * 5, "A" * 5000 + " " + ("a" * 4999 + " ") * 6 + "ÀÉÎÕÜÿ " * 30 + "àÉÎÕÜÿ " * 5]
    for word in ("garden", "wonderful", "straße", "étudiant", "neighbour"):
        n = 700
        while n >= 4:
            texts.append(f"{word}, " * n)
            i = draw.randrange(len(word))
            word = draw.choice([word[:i] + word[i + 1:], word[:i] + draw.choice("xyzé") + word[i:], word[:i] + "Q" + word[i + 1:]])
            n //= draw.choice([4, 5, 6])
    return texts + [" ".join("".join(draw.choice("abÉ") for _ in range(7)) for _ in range(9000))]


def test_equals_a_comparison_of_all_words(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    got = queries.spelling_groups(docs.repartition(3)).select("word", "n", "n_near", "form", "form_n", "root").collect()
    want = expected(texts)
    assert sorted(map(tuple, got), key=str) == want
    assert any(w[3] and w[5] != w[3] for w in want)  # some forms lead on to others


def test_nothing(spark):
    assert spelling_variants(spark.createDataFrame([], DOCS)).count() == 0
    assert spelling_variants(spark.createDataFrame([(1, None, None)], DOCS)).count() == 0


def test_neighbourhood_has_each_edit_once():
    word = np.array([1, 2], np.uint64)
    around = [[1, 2], [1], [2], [1, 1], [2, 2], [1, 1, 2], [2, 1, 2], [1, 2, 2], [1, 2, 1]]
    hashes = [neighbourhood(np.array(w, np.uint64), 2)[0] for w in around]
    got = neighbourhood(word, 2)
    assert got[0] == hashes[0] and sorted(got) == sorted(hashes)
