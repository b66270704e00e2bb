"""Language identification by sparse logistic regression on character n-grams.

A text is a vector of TF-IDF weights of its one- to three-letter strings. One set of weights a language is trained
with the follow-the-regularised-leader rule: each weight has its own learning rate, and the elastic net keeps
weights at zero until the data insist on them. A temperature, fitted on texts that training did not see, makes
the winning probability an honest one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1 << 16
MAYBE_LETTER = re.compile(r"[^\W\d_]")  # fractions and other numerals match too
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    return any(m.group().isalpha() for m in MAYBE_LETTER.finditer(text))


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's character n-grams and how often each occurs."""
    c = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    one = c * np.uint32(0x9E3779B1)
    two = one[:-1] * np.uint32(31) + one[1:]
    three = two[:-1] * np.uint32(131) + one[2:]
    mixed = np.concatenate([one, two ^ np.uint32(0x5BD1E995), three ^ np.uint32(0x1B873593)])
    counts = np.bincount(((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(16), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found]


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # BUCKETS x languages
    rarity: np.ndarray
    temperature: float = 1.0

    def features(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = (1 + np.log(counts)) * self.rarity[found]
        return x / max(1e-12, np.sqrt((x * x).sum()))

    def probabilities(self, found: np.ndarray, x: np.ndarray) -> np.ndarray:
        z = x @ self.weights[found] / self.temperature
        e = np.exp(z - z.max())
        return e / e.sum()

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and its probability; `und` and 0 for a text without letters."""
        if not self.languages or not text or not has_letter(text):
            return UNKNOWN, 0.0
        found, counts = ngrams(text)
        p = self.probabilities(found, self.features(found, counts))
        return self.languages[int(p.argmax())], float(p.max())


def follow_the_leader(model: Model, rows: list[tuple], epochs: int = 3, rate: float = 1.0, smooth: float = 1.0,
                      l1: float = 1e-3, l2: float = 1e-3) -> None:
    """Train `model.weights` on (buckets, features, language number), one row at a time in random order."""
    z, squares = np.zeros_like(model.weights), np.zeros_like(model.weights)
    rng = np.random.default_rng(1)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            found, x, label = rows[i]
            leader = z[found]
            w = np.where(np.abs(leader) <= l1, 0.0, (np.sign(leader) * l1 - leader) / ((smooth + np.sqrt(squares[found])) / rate + l2))
            model.weights[found] = w
            error = model.probabilities(found, x)
            error[label] -= 1
            g = x[:, None] * error
            more = squares[found] + g * g
            z[found] += g - (np.sqrt(more) - np.sqrt(squares[found])) / rate * w
            squares[found] = more
    model.weights[:] = np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((smooth + np.sqrt(squares)) / rate + l2))


def fit_temperature(model: Model, rows: list[tuple]) -> float:
    """The temperature under which the right languages of `rows` are most likely."""
    def loss(t: float) -> float:
        model.temperature = t
        return -sum(np.log(max(1e-12, model.probabilities(found, x)[label])) for found, x, label in rows)
    return min(np.geomspace(0.02, 5, 24), key=loss) if rows else 1.0


def sample_of_each(rows: DataFrame, most_texts: int, parts: int = 64) -> DataFrame:
    """At most `most_texts` different rows of each language, chosen by a hash of doc_id and text.

    The first choice is made in parts of each language, so no task sees all hashes of a large one.
    """
    rows = rows.withColumn("mark", F.xxhash64("doc_id", "text"))
    marks = rows.select("lang", "mark").distinct()
    for keys in (["lang", F.pmod("mark", F.lit(parts))], ["lang"]):
        turn = F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64("mark")))
        marks = marks.withColumn("turn", turn).where(F.col("turn") <= most_texts).drop("turn")
    return rows.join(marks, ["lang", "mark"]).dropDuplicates(["lang", "mark"])


def train(labelled: DataFrame, most_texts: int = 1200) -> Model:
    """Fit a model on `labelled` (doc_id, text, lang).

    How rare an n-gram is comes from all rows; weights are fitted on at most `most_texts` texts a
    language, each only once, of which every fifth only sets the temperature. Rows with a null text or lang
    teach nothing; without any other row the model knows no language.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(BUCKETS + 1, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                total[ngrams(text.as_py())[0]] += 1
                texts += 1
        total[BUCKETS] = texts
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    spread_over = np.zeros(BUCKETS + 1)
    for r in rows.select("text").mapInArrow(spread, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        spread_over[r["bucket"]] = r["n"]
    rarity = np.log((1 + spread_over[-1]) / (1 + spread_over[:-1])) + 1

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngrams(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f.astype(np.int32) for f, _ in found], pa.list_(pa.int32())),
                                              pa.array([c.astype(np.int32) for _, c in found], pa.list_(pa.int32()))], ["lang", "found", "counts"])

    sample = sample_of_each(rows, most_texts).select("lang", "text").mapInArrow(
        describe, "lang string, found array<int>, counts array<int>").toArrow().to_pydict()
    order = sorted(range(len(sample["lang"])), key=lambda i: (sample["lang"][i], len(sample["found"][i]), sample["found"][i]))
    languages = sorted(set(sample["lang"]))
    model = Model(languages, np.zeros((BUCKETS, len(languages))), rarity)
    known = []
    for i in order:
        found = np.array(sample["found"][i], np.int64)
        known.append((found, model.features(found, np.array(sample["counts"][i])), languages.index(sample["lang"][i])))
    if known:
        follow_the_leader(model, [r for i, r in enumerate(known) if i % 5] or known)
        model.temperature = fit_temperature(model, known[::5])
    return model


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """`docs` (text and others) with lang_pred and score, which replace columns of those names.

    Null and empty texts and those without a letter are `und` with score 0. Repeated rows each get a row; an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS numbers a language
    rest = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(batch.schema.get_field_index("text"))]
            names, scores = list(zip(*found)) or ((), ())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "lang_pred", "score"])

    return rest.mapInArrow(run, ", ".join(f"`{n}` {t}" for n, t in rest.dtypes) + ", lang_pred string, score double")
