"""Recall of the vector search against brute force, and accuracy of the language model on unseen texts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clinicflow.llm.languages import predict, sample_of_each, train
from clinicflow.llm.neighbours import grow_tree, nearest, part_keys, parts_of_leaves


def brute_force(vectors: dict, queries: list, k: int) -> dict:
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids])
    out = {}
    for q in queries:
        scores = (matrix * vectors[q]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != q][:k]
        out[q] = [(int(ids[j]), float(scores[j])) for j in order]
    return out


def test_recall_on_embeddings(spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    vectors = {r.vec_id: np.array(r.embedding, float) for r in rows.collect()}
    got = {}
    for r in nearest(rows, F.col("vec_id") % 20 == 0, k=20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = brute_force(vectors, [i for i in vectors if i % 20 == 0], 20)
    assert set(got) == set(want)
    assert all(len(v) == 20 for v in got.values())
    hits = [len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]
    print("recall", np.mean(hits))
    assert np.mean(hits) >= 0.95
    for q, found in got.items():
        assert found == sorted(found, key=lambda x: (-x[1], x[0]))
        assert all(abs(s - float((vectors[i] * vectors[q]).sum())) < 1e-12 for i, s in found)


def test_recall_holds_on_larger_tables(spark, scratch):
    points = np.random.default_rng(5).normal(size=(50_000, 64))
    points /= np.linalg.norm(points, axis=1)[:, None]
    pq.write_table(pa.table({"vec_id": range(len(points)), "embedding": list(points)}), f"{scratch}/points.parquet")
    got = {}
    for r in nearest(spark.read.parquet(f"{scratch}/points.parquet"), F.col("vec_id") % 200 == 0, k=20).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    want = brute_force(dict(enumerate(points)), range(0, len(points), 200), 20)
    assert np.mean([len(got[q] & {i for i, _ in want[q]}) / 20 for q in want]) >= 0.95


def test_large_leaves_are_cut_without_losing_neighbours(spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    whole, cut = (nearest(rows, F.col("vec_id") % 20 == 0, most_in_part=most).orderBy("query_id", "rank").collect() for most in (10_000, 5))
    assert cut == whole
    points = np.random.default_rng(5).normal(size=(50_000, 8))
    forest = [grow_tree(points[:1000], 200, np.random.default_rng(t)) for t in range(2)]
    keys = part_keys(forest, parts_of_leaves(forest, len(points), 500), points, np.arange(len(points)))
    assert all(np.unique(key, return_counts=True)[1].max() < 1000 for key in keys)


def test_odd_vectors_and_many_copies(spark):
    rows = [(i, [1.0, 0.0], "x") for i in range(100)] + [(200, [0.5, 2.0], "x"), (201, None, None), (202, [0.0, 0.0], "x"),
            (203, [1.0, None], "x"), (204, [float("nan"), 1.0], "x"), (205, [1.0], "x"), (None, [1.0, 1.0], "x"), (206, [float("inf"), 1.0], "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string")
    got = nearest(df, F.col("vec_id").isin(3, 200, 202), k=4).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in got] == [
        (3, 1, 0, 1.0), (3, 2, 1, 1.0), (3, 3, 2, 1.0), (3, 4, 4, 1.0), (200, 1, 0, 0.5), (200, 2, 1, 0.5), (200, 3, 2, 0.5), (200, 4, 3, 0.5)]
    assert nearest(df.limit(0), F.lit(True)).count() == 0


def test_languages_of_unseen_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    model = train(docs.where("doc_id % 4 != 0"))
    rows = predict(docs.where("doc_id % 4 = 0"), model).collect()
    right = [r.lang_pred == r.lang for r in rows]
    assert np.mean(right) > 0.97
    assert abs(np.mean(right) - np.mean([r.score for r in rows])) < 0.1
    assert (model.weights == 0).mean() > 0.5


def test_texts_without_letters_and_labels(spark):
    docs = spark.createDataFrame([(1, None, "en", 0), (2, "12 _ !", "en", 0), (3, "", None, 0), (4, "the cat", "en", 1), (5, "le chat", "fr", 1), (5, "le chat", "fr", 1)],
                                 "doc_id long, text string, lang string, score long")
    got = {r.doc_id: (r.lang_pred, r.score > 0) for r in predict(docs, train(docs)).collect()}
    assert got == {1: ("und", False), 2: ("und", False), 3: ("und", False), 4: ("en", True), 5: ("fr", True)}
    assert {r.lang_pred for r in predict(docs, train(docs.limit(0))).collect()} == {"und"}
    assert predict(docs.limit(0), train(docs)).count() == 0


def test_numerals_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "½ ² Ⅷ", "en"), (2, "½ a", "en")], "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang_pred for r in predict(docs, train(docs)).collect()} == {1: "und", 2: "en"}


def test_samples_are_bounded_for_repeated_ids_and_rows(spark):
    rows = [(7, f"text {i}", "en") for i in range(300)] + [(None, "same", "fr")] * 200 + [(1, "x", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = sample_of_each(docs, 50, parts=3).groupBy("lang").count().collect()
    assert {r.lang: r["count"] for r in got} == {"en": 50, "fr": 1, "de": 1}
