"""Repeated windows of a corpus, found without comparing documents in pairs.

A window is a run of `width` symbols: bytes, or words. Among the short strings inside a
window, the one with the smallest hash is its key. Equal windows have equal keys, wherever they stand, so
every repeat lies within one key. Neighbouring windows mostly share their key and travel as
one stretch of text. The steps are:

1. every document lists its stretches as (key, fingerprint, place), without text;
2. equal stretches become one class, counted where they are found, so thousands of copies are one row;
3. only classes whose key occurs at least twice fetch their text, from one of their places;
4. the classes of a key meet in one task, where `examine` tells which windows repeat;
5. the verdict of a class returns to all of its places, and each document merges its spans.

A key with very many classes, such as a notice that stands in a third of all documents amid other text, would
be too large for one task. Its stretches are cut again by strings twice as long, until each key fits a task. At
the latest, strings as long as a window leave one class a key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.hashing import Prints
from clinicflow.operators.materialize import materialize

LAST = (1 << 63) - 1
CLASS = ["key", "print", "windows"]


@dataclass
class Stretch:
    """Text of a class: `windows` windows, found `copies` times, first in document `first_doc`."""

    data: bytes
    windows: int
    copies: int
    first_doc: int


@dataclass(frozen=True)
class Repeats:
    """What to look for.

    `symbols` gives the start, end and hash of each symbol of a text. `examine` takes stretches
    and yields for each a list of (from, to, doc): windows `from` to `to` also stand in another
    place, the first of which is in `doc`. With `only_later`, only documents after `doc` lose them.
    """

    symbols: Callable[[bytes], tuple[np.ndarray, np.ndarray, np.ndarray]]
    examine: Callable[[list[Stretch]], list[list[tuple[int, int, int]]]]
    width: int
    gram: int
    only_later: bool = False
    chunk_bytes: int = 4 << 20
    most_classes: int = 10_000

    def stretches(self, hashes: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Key (of `gram` symbols), fingerprint, first window and number of windows of each stretch of a text."""
        n = len(hashes) - self.width + 1
        if n < 1:
            return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
        prints = Prints(hashes)
        grams = prints.grams(gram)
        low = np.uint64(0xFFFFFFFF)
        least, size, span = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1, self.width - gram + 1
        while 2 * size <= span:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < span:
            least = np.minimum(least[:size - span], least[span - size:])
        at = least & low
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        count = np.diff(np.append(first, n))
        return grams[at[first].astype(np.int64)], prints.of(first, first + count + self.width - 1), first, count

    def spans(self, docs: DataFrame) -> DataFrame:
        """Symbols to remove: row, and an array of (from, to) in order of their start, by row of `docs`.

        `docs` needs the columns row (long, names a row; equal rows may share it), doc_id and text. All its
        columns are dealt by row to fetch text, so that a caller who joins the spans to `docs` reuses that shuffle.
        """
        found = materialize(docs.select("row", F.coalesce("doc_id", F.lit(LAST)).alias("doc"), "text").mapInArrow(
            self._list, "key long, print long, windows int, row long, doc long, start int"))
        classes = found.groupBy(*CLASS).agg(F.min(F.struct("doc", "row", "start")).alias("at"), F.count("*").alias("copies"))
        hits = found.join(self._judged(docs, classes, self.gram), CLASS)
        if self.only_later:
            hits = hits.where("_first < doc")
        return hits.groupBy("row").agg(F.sort_array(F.collect_set(F.struct(
            (F.col("start") + F.col("_from")).alias("from"),
            (F.col("start") + F.col("_to") + self.width - 1).alias("to")))).alias("spans"))

    def _judged(self, docs: DataFrame, classes: DataFrame, gram: int) -> DataFrame:
        """Repeated windows (_from, _to, _first) of each class, whose keys are strings of `gram` symbols."""
        shared = (classes.groupBy("key").agg(F.sum("copies").alias("n"), F.count("*").alias("classes")).where("n > 1")
                  .select("key", ((F.col("classes") > self.most_classes) & F.lit(gram < self.width)).alias("crowded")))
        wanted = materialize(classes.join(shared, "key").groupBy(F.col("at.row").alias("row")).agg(
            F.collect_list(F.struct(*CLASS, "copies", "at.doc", "at.start", "crowded")).alias("wanted")))
        parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        texts = self._fetched(docs, wanted, False, self._fetch, "key long, print long, windows int, copies long, doc long, data binary")
        verdicts = texts.repartition(4 * parts, "key").sortWithinPartitions("key").mapInArrow(
            self._examine, "key long, print long, windows int, _from int, _to int, _first long")
        if wanted.where(F.exists("wanted", lambda w: w["crowded"])).isEmpty():
            return verdicts
        longer = min(2 * gram, self.width)
        pieces = materialize(self._fetched(
            docs, wanted, True, lambda texts: self._cut(texts, longer),
            "of struct<key: long, print: long, windows: int>, skipped int, key long, print long, windows int, copies long, "
            "row long, doc long, start int"))
        inner = self._judged(docs, pieces.groupBy(*CLASS).agg(
            F.min(F.struct("doc", "row", "start")).alias("at"), F.sum("copies").alias("copies")), longer)
        return verdicts.unionByName(pieces.join(inner, CLASS).select(
            "of.*", (F.col("skipped") + F.col("_from")).alias("_from"), (F.col("skipped") + F.col("_to")).alias("_to"), "_first"))

    def _list(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "print", "windows", "row", "doc", "start"]
        for batch in batches:
            parts = []
            for row, doc, text in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2)):
                key, mark, first, count = self.stretches(self.symbols((text.as_py() or "").encode())[2], self.gram)
                parts.append((key.view(np.int64), mark.view(np.int64), count.astype(np.int32),
                              np.full(len(key), row), np.full(len(key), doc), first.astype(np.int32)))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], names)

    @staticmethod
    def _fetched(docs: DataFrame, wanted: DataFrame, crowded: bool, fetch: Callable, schema: str) -> DataFrame:
        """What `fetch` makes of the row, text and wanted classes of each document, for classes with crowded keys or the others."""
        chosen = wanted.select("row", F.filter("wanted", lambda w: w["crowded"] == crowded).alias("wanted")).where("size(wanted) > 0")
        at = [*(c for c in docs.columns if c != "row")].index("text") + 1  # the join puts row first

        def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return fetch(zip(b.column(0), b.column(at), b.column(b.num_columns - 1)) for b in batches)

        return docs.join(chosen, "row").mapInArrow(fetched, schema)

    def _fetch(self, batches: Iterator[Iterator[tuple]]) -> Iterator[pa.RecordBatch]:
        """The text of each wanted class."""
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        for _, text, wanted in chain.from_iterable(batches):
            data = text.as_py().encode()
            starts, ends, _ = self.symbols(data)
            rows = [(w["key"], w["print"], w["windows"], w["copies"], w["doc"],
                     data[starts[w["start"]]:ends[w["start"] + w["windows"] + self.width - 2]]) for w in wanted.as_py()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [*CLASS, "copies", "doc", "data"])

    def _cut(self, batches: Iterator[Iterator[tuple]], gram: int) -> Iterator[pa.RecordBatch]:
        """The stretches that each wanted class falls into with keys of `gram` symbols."""
        names = ["of", "skipped", *CLASS, "copies", "row", "doc", "start"]
        for row, text, wanted in chain.from_iterable(batches):
            hashes = self.symbols(text.as_py().encode())[2]
            for w in wanted.as_py():
                begin = w["start"]
                key, mark, first, count = self.stretches(hashes[begin:begin + w["windows"] + self.width - 1], gram)
                n, skipped = len(key), first.astype(np.int32)
                of = pa.StructArray.from_arrays([pa.array(np.full(n, w[c]), t) for c, t in zip(CLASS, (pa.int64(), pa.int64(), pa.int32()))], CLASS)
                yield pa.RecordBatch.from_arrays([of, *map(pa.array, (
                    skipped, key.view(np.int64), mark.view(np.int64), count.astype(np.int32), np.full(n, w["copies"]),
                    np.full(n, row.as_py()), np.full(n, w["doc"]), skipped + np.int32(begin)))], names)

    def _examine(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= self.chunk_bytes and row[0] != held[-1][0]:
                    yield self._verdicts(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[5])
        if held:
            yield self._verdicts(held)

    def _verdicts(self, held: list[tuple]) -> pa.RecordBatch:
        runs = self.examine([Stretch(data, windows, copies, doc) for _, _, windows, copies, doc, data in held])
        rows = [(*h[:3], *run) for h, found in zip(held, runs) for run in found]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 6, types)],
                                          ["key", "print", "windows", "_from", "_to", "_first"])


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Sorted spans with those that overlap or touch put together."""
    out: list[list[int]] = []
    for s in spans or ():
        if out and s["from"] <= out[-1][1]:
            out[-1][1] = max(out[-1][1], s["to"])
        else:
            out.append([s["from"], s["to"]])
    return [tuple(s) for s in out]


def with_row(docs: DataFrame) -> DataFrame:
    """`docs` with `row`, a hash of doc_id and text that names a row; rows equal in both share it."""
    return docs.withColumn("row", F.xxhash64("doc_id", "text"))


def runs_of(flags: np.ndarray, value: np.ndarray) -> list[tuple[int, int, int]]:
    """(from, to, value) for each longest run of set flags with one value."""
    edge = np.ones(len(flags) + 1, bool)
    edge[1:-1] = (flags[1:] != flags[:-1]) | (value[1:] != value[:-1])
    at = np.flatnonzero(edge)
    return [(a, b, int(value[a])) for a, b in zip(at[:-1].tolist(), at[1:].tolist()) if flags[a]]
