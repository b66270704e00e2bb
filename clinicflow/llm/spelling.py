"""Spelling variants: words one edit apart, each led back to its most frequent form.

Comparing all words with each other is out of reach, and one-edit neighbourhoods over a real alphabet are large. So letters
are first hashed to a few symbols. If two words are one edit apart, their reduced words are at most one edit apart, and a reduced
word has few neighbours. All of these are generated and joined with the reduced vocabulary; the original words of each pair
found decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.hashing import powers
from clinicflow.operators.materialize import materialize

LETTERS = "A-Za-zÀ-ÿ"
MOST_COUNTS = 200_000  # distinct words that a task counts before it hands them on
LONG_TEXT = 1_000_000


def lower_ascii(text: str) -> str:
    """The text with A to Z in lower case; all other letters stay as they are."""
    return text.lower() if text.isascii() else text.encode().lower().decode()


def count_words(docs: DataFrame, min_length: int, letters: str = LETTERS) -> DataFrame:
    """(word, n) for all maximal runs of `letters` with at least `min_length` code points in the whole of `text`."""
    run = f"[{letters}]{{{min_length},}}"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern, counts = re.compile(run), Counter()

        def handed_on() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                text = lower_ascii(text.as_py() or "")
                counts.update(pattern.findall(text) if len(text) < LONG_TEXT else (m.group() for m in pattern.finditer(text)))
                if len(counts) > MOST_COUNTS:
                    yield handed_on()
        yield handed_on()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def reduced(word: str, symbols: int) -> np.ndarray:
    """The word's letters, each hashed to one of the symbols 1, 2, ..."""
    letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
    return (letters * np.uint64(0x9E3779B1) >> np.uint64(16)) % np.uint64(symbols) + np.uint64(1)


def neighbourhood(word: np.ndarray, symbols: int) -> np.ndarray:
    """Hashes of a reduced word, which comes first, and of all that are one edit away from it, each once.

    A hash is a sum over the symbols times powers of a number, so an edit only shifts or changes parts of the sum.
    """
    n = len(word)
    power, inverse = powers(n + 1)
    every = np.arange(1, symbols + 1, dtype=np.uint64)[:, None]
    before = np.zeros(n + 1, np.uint64)
    np.cumsum(word * power[:n], out=before[1:])
    whole, after = before[-1], before[-1] - before
    deleted = before[:-1] + after[1:] * inverse[1]
    replaced = whole + (every - word) * power[:n]
    inserted = before + every * power[:n + 1] + after * power[1]
    around = np.unique(np.concatenate([deleted, replaced.ravel(), inserted.ravel()]))
    return np.concatenate([[whole], around[around != whole]]).view(np.int64)


def near_words(words: DataFrame, symbols: int = 8) -> DataFrame:
    """(word, n, near, near_n) for every two of the distinct `words` (word, n) that are one edit apart, both ways round."""
    def patterns(edits: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), 1000):
                    part = batch.slice(start, 1000)
                    found = [neighbourhood(reduced(w, symbols), symbols)[:None if edits else 1] for w in part.column(1).to_pylist()]
                    ids = np.repeat(part.column(0).to_numpy(), list(map(len, found)))
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(ids)], ["pattern", "id"])
        return run

    # Neighbours carry a number for their word, as a long word has many.
    words = materialize(words.select(F.monotonically_increasing_id().alias("id"), "word", "n"))
    asking, known = (words.select("id", "word").mapInArrow(patterns(edits), "pattern long, id long") for edits in (True, False))
    pairs = asking.join(known.withColumnRenamed("id", "near_id"), "pattern").where("id != near_id").drop("pattern")
    near = words.select(F.col("id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.join(words, "id").join(near, "near_id").where(F.levenshtein("word", "near", 1) == 1).drop("id", "near_id")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the links from `word` to `form` end. Each round doubles the links that a word has followed."""
    links = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = materialize(links.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if links.where("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5, symbols: int = 8) -> DataFrame:
    """Every frequent word of `docs` (text, ...) with the number of words one edit away and the form it is a variant of.

    Words are maximal runs of Latin letters, A to Z in lower case, with `min_length` code points and `min_count` occurrences at
    least. A word's form is the most frequent of its near words (of equals, the first in code-point order) if that is
    `ratio` times as frequent as the word itself. Its root is where the forms lead in the end; each is more frequent than the
    one before, so there are no rings. Returns word, n, n_near, form, form_n and root. Null and empty texts have no
    words; repeated rows count each time; an empty table has no words. Other columns are ignored.
    """
    words = materialize(count_words(docs, min_length).where(F.col("n") >= min_count))
    best = near_words(words, symbols).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    led = -F.col("best.less") >= ratio * F.col("n")
    near = materialize(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(led, F.col("best.form")).alias("form"),
        F.when(led, -F.col("best.less")).alias("form_n")))
    return near.join(roots(near.where("form is not null")), "word", "left").withColumn("root", F.coalesce("root", "word"))
