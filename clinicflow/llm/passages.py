"""Removal of passages that an earlier document has already, by prefix-partitioned suffix trees.

Suffixes that begin with the same words belong to one subtree. The tree is built from the root down: each
step takes the groups of suffixes whose prefixes agree so far and splits them by a longer prefix. A
suffix that is alone in its group is a leaf and is dropped at once, so groups stay as small as
the repeats in them. Nodes as deep as a whole window with two or more suffixes are the maximal repeats,
and the smallest document among their suffixes keeps the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clinicflow.llm.hashing import Prints, words
from clinicflow.llm.repeats import Repeats, Stretch, merged, runs_of, with_row


def deep_nodes(stretches: list[Stretch], width: int) -> list[list[tuple[int, int, int]]]:
    """For each stretch, its windows that occur at least twice and the first document with each."""
    _, _, hashes = words(b"\n".join(s.data for s in stretches))
    prints = Prints(hashes)
    windows = np.array([s.windows for s in stretches])
    first = np.cumsum(np.append(0, windows + width - 1))[:-1]
    owner = np.repeat(np.arange(len(stretches)), windows)
    begin = np.cumsum(np.append(0, windows))
    suffix = np.arange(begin[-1]) - begin[owner] + first[owner]
    copies = np.array([s.copies for s in stretches])[owner]
    docs = np.array([s.first_doc for s in stretches], np.int64)[owner]
    repeated, earliest = np.zeros(len(suffix), bool), docs.copy()
    alive, node, depth = np.arange(len(suffix)), np.zeros(len(suffix), np.int64), 0
    while depth < width and len(alive):
        step = min(max(4, depth), width - depth)
        branch = prints.of(suffix[alive] + depth, suffix[alive] + depth + step)
        order = np.lexsort((branch, node))
        new = np.ones(len(order), bool)
        new[1:] = (node[order][1:] != node[order][:-1]) | (branch[order][1:] != branch[order][:-1])
        group = np.cumsum(new) - 1
        shared = np.bincount(group, weights=copies[alive[order]])[group] > 1
        alive, node, depth = alive[order][shared], group[shared], depth + step
    if len(alive):
        starts = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        repeated[alive] = True
        earliest[alive] = np.repeat(np.minimum.reduceat(docs[alive], starts), np.diff(np.append(starts, len(alive))))
    return [runs_of(repeated[a:b], earliest[a:b]) for a, b in zip(begin[:-1], begin[1:])]


def remove_repeated_passages(docs: DataFrame, width: int = 50, **limits: int) -> DataFrame:
    """`docs` (doc_id, text) without words of any `width`-word passage that a document with a smaller id has.

    Returns the columns of `docs`, with the text cut, and n_words and n_removed (before and by the cut). What stays
    keeps its blanks, but for those after a removed word. Windows are judged on
    the input. A null text has no words and stays null; a null doc_id counts as larger than all others, and such
    rows do not remove each other's text. Columns named n_words, n_removed, row or spans are replaced or
    dropped. `limits` are those of Repeats.
    """
    rows = with_row(docs.drop("n_words", "n_removed", "spans"))
    search = Repeats(words, lambda s: deep_nodes(s, width), width, gram=min(8, width), only_later=True, **limits)
    joined = rows.join(search.spans(rows), "row", "left").drop("row")
    names = joined.columns[:-1]
    at = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, gone = [], [], []
            for text, spans in zip(batch.column(at).to_pylist(), batch.column(len(names))):
                data, spans = (text or "").encode(), merged(spans.as_py())
                starts, _, _ = words(data)
                place = [*starts.tolist(), len(data)]
                edges = [0, *(place[x] for span in spans for x in span), len(data)]
                texts.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode() if spans else text)
                counts.append(len(starts))
                gone.append(sum(b - a for a, b in spans))
            columns = list(batch.columns[:-1])
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(gone, pa.int64())],
                                             [*names, "n_words", "n_removed"])

    schema = joined.drop("spans").schema
    return joined.mapInArrow(cut, schema.add("n_words", "long").add("n_removed", "long"))
