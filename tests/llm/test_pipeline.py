"""The pipeline on a small corpus: every stage takes effect and clean documents stay whole."""

from __future__ import annotations

import os
from collections import Counter

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    ids = [{r.doc_id: r.text for r in docs.collect()}]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf0001)
        assert out.dtypes == docs.dtypes
        docs = spark.createDataFrame(out.collect(), out.schema)
        ids.append({r.doc_id: r.text for r in docs.collect()})
        assert set(ids[-1]) <= set(ids[-2])
    assert len(ids[1]) < len(ids[0])
    assert len(ids[2]) < len(ids[1]) and all(ids[1][d] == t for d, t in ids[2].items())
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert {r.doc_id for r in pieces.collect()} == set(ids[4])


def test_pipeline_runs_from_start_to_end(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).count() > 0


def test_null_and_repeated_ids(spark):
    def text(word):  # made-up words for the test
        return " ".join(f"{word}{i}" for i in range(60))

    rows = [(1, text("a")), (2, text("a")), (2, text("b")), (3, text("c")), (3, text("c")), (None, text("d")), (None, text("e")),
            (None, text("a")), (4, ""), (4, "")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = Counter((r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect())
    assert kept == Counter([(1, text("a")), (2, text("b")), (3, text("c")), (None, text("d")), (None, text("e")), (4, ""), (4, "")])
    # One source gives one and a half times its words: 12 copies of 8 documents of equal length, each once or twice.
    mixed = Counter((r.doc_id, r.text) for r in corpus_pipeline.mix(spark, docs, "").collect())
    times = Counter(x for x in rows if x[1])
    assert set(mixed) == set(times) and sum(mixed.values()) == 12
    assert all(times[x] <= n <= 2 * times[x] for x, n in mixed.items())


def test_further_columns_and_empty_tables(spark):
    further = ["row", "spans", "turn", "copy", "copies", "n_words", "n_removed", "component_id", "size"]
    types = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in further)
    made_up = lambda n: "".join("bdfgklmnprstvz"[n // 14 ** k % 14] + "aeiou"[n // 5 ** k % 5] for k in range(4))
    line = "The {} of {} and {} went to {} with {} that {} is in {}."
    text = lambda n: "\n".join(line.format(*(made_up(n * 1000 + 7 * i + k) for k in range(7))) for i in range(12))
    rows = [(i, text(i), "en", "web", len(text(i)), *(f"{c} {i}" for c in further)) for i in range(4)]
    docs = spark.createDataFrame(rows, types)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.schema.simpleString() == docs.schema.simpleString(), name
        assert {tuple(r) for r in out.collect()} == set(rows), name
        assert stage(spark, docs.limit(0), "").count() == 0, name
