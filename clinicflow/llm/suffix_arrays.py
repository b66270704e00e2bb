"""Removal of long byte strings that occur more than once, found with suffix arrays.

Candidate stretches of text are gathered into shards of bounded size (see `repeats`). Each shard gets its suffix
array by induced sorting: suffixes are classed as smaller (S) or larger (L) than their right
neighbour, the substrings between leftmost S suffixes are sorted and named, the shorter text of
names is sorted in turn, and its order induces that of all suffixes in two linear passes. Where
neighbours in the array share a long prefix, the string occurs twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clinicflow.llm.hashing import BYTE, Prints, mix
from clinicflow.llm.repeats import Repeats, Stretch, merged, runs_of, with_row


def _ranks_in_groups(values: np.ndarray, kinds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stable order by value, each item's rank among its equals, and the number of items a value.

    numpy sorts 16-bit numbers in linear time, so texts of symbols come in that type.
    """
    order = np.argsort(values, kind="stable")
    counts = np.bincount(values, minlength=kinds)
    return order, np.arange(len(values)) - np.repeat(np.cumsum(counts) - counts, counts), counts


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, kinds: int) -> np.ndarray:
    """Order all suffixes from that of the leftmost S suffixes in `seeds`.

    A bucket holds the suffixes with one first symbol, L before S. Buckets are scanned upwards to
    place L suffixes and downwards to place S suffixes. All entries of a bucket that are known at a time are
    handled at once; a run of one symbol takes a turn for each repetition.
    """
    counts = np.bincount(text, minlength=kinds)
    ends = np.cumsum(counts)
    starts = ends - counts
    array = np.full(len(text), -1, np.int64)
    order, rank, seeded = _ranks_in_groups(text[seeds], kinds)
    symbols = text[seeds][order]
    array[ends[symbols] - seeded[symbols] + rank] = seeds[order]
    used = np.flatnonzero(counts)

    head = starts.copy()

    def place_larger(suffixes: np.ndarray) -> None:
        before = suffixes[suffixes > 0] - 1
        before = before[~smaller[before]]
        order, rank, n = _ranks_in_groups(text[before], kinds)
        array[head[text[before][order]] + rank] = before[order]
        np.add(head, n, out=head)

    for c in used:
        at = starts[c]
        while at < head[c]:
            at, now = head[c], array[at:head[c]]
            place_larger(now)
        if seeded[c]:
            place_larger(array[ends[c] - seeded[c]:ends[c]])

    tail = ends.copy()
    tail[0] -= 1  # the end mark is an S suffix that nothing induces

    def place_smaller(suffixes: np.ndarray) -> None:
        before = suffixes[suffixes > 0] - 1
        before = before[smaller[before]]
        order, rank, n = _ranks_in_groups(text[before], kinds)
        array[tail[text[before][order]] - 1 - rank] = before[order]
        np.subtract(tail, n, out=tail)

    for c in used[::-1]:
        at = ends[c]
        while at > tail[c]:
            at, now = tail[c], array[tail[c]:at]
            place_smaller(now[::-1])
        place_smaller(array[starts[c]:head[c]][::-1])
    return array


def _order_of_names(names: np.ndarray) -> np.ndarray:
    """Suffix order of the text of names: pairs of neighbours get new names until all differ."""
    rank, step = names, 1
    while True:
        pair = rank * (len(rank) + 1)
        pair[:-step] += rank[step:] + 1
        kinds, rank = np.unique(pair, return_inverse=True)
        if len(kinds) == len(rank):
            return np.argsort(rank)
        step *= 2


def suffix_array(text: np.ndarray, kinds: int) -> np.ndarray:
    """Start of every suffix in sorted order. `text` holds numbers below `kinds` and ends in its only 0."""
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int64)
    change = np.flatnonzero(text[1:] != text[:-1])  # last place of each run of one symbol
    smaller = np.append(np.repeat(text[change] < text[change + 1], np.diff(change, prepend=-1)), True)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    array = _induce(text, smaller, leftmost, kinds)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    by_substring = array[is_leftmost[array]]
    next_one = np.full(n, n)
    next_one[leftmost[:-1]] = leftmost[1:] + 1
    marks = Prints(mix(text.astype(np.uint64) + np.uint64(1))).of(by_substring, next_one[by_substring])
    name = np.zeros(n, np.int64)
    name[by_substring] = np.cumsum(np.append(False, marks[1:] != marks[:-1]))
    return _induce(text, smaller, leftmost[_order_of_names(name[leftmost])], kinds)


def common_prefixes(text: np.ndarray, array: np.ndarray) -> np.ndarray:
    """For every place of `text`, the prefix that its suffix shares with the one before it in the array.

    If the symbols before both suffixes agree, the value is one less than that of the place before. Only
    the other places are compared with the text, four symbols at a time.
    """
    n = len(text)
    previous = np.full(n, n - 1)
    previous[array[1:]] = array[:-1]
    own = np.ones(n, bool)
    own[1:] = (text[:-1] != np.where(previous[1:] > 0, text[previous[1:] - 1], -1)) | (previous[1:] == 0)
    own[array[0]] = True
    if array[0] + 1 < n:
        own[array[0] + 1] = True
    padded = np.append(text, np.zeros(4, text.dtype)).astype(np.uint64)
    four = sum(padded[i:n + i] << np.uint64(16 * i) for i in range(4))
    a = np.flatnonzero(own)
    a = a[a != array[0]]
    length = np.zeros(n, np.int64)
    for block, step in ((four, 4), (padded, 1)):
        open_ = a
        while len(open_):
            open_ = open_[block[open_ + length[open_]] == block[previous[open_] + length[open_]]]
            length[open_] += step
    last = np.maximum.accumulate(np.where(own, np.arange(n), 0))
    return length[last] + last - np.arange(n)


def repeated_windows(stretches: list[Stretch], width: int) -> list[list[tuple[int, int, int]]]:
    """For each stretch, the runs of its windows that occur twice, in another stretch or in a copy of their own."""
    pieces = [np.append(np.frombuffer(s.data, np.uint8).astype(np.int16) + np.int16(2), np.int16(1)) for s in stretches]
    begin = np.cumsum([0, *map(len, pieces)])
    text = np.concatenate([*pieces, np.zeros(1, np.int16)])
    array = suffix_array(text, 258)
    shared = common_prefixes(text, array)[array] >= width
    shared[0] = False
    repeated = np.zeros(len(text), bool)
    repeated[array] = shared | np.append(shared[1:], False)
    for b, s in zip(begin, stretches):
        repeated[b:b + s.windows] |= s.copies > 1
    none = np.zeros(len(text), np.int8)
    return [runs_of(repeated[b:b + s.windows], none[:s.windows]) for b, s in zip(begin, stretches)]


def byte_symbols(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    places = np.arange(len(data) + 1)
    return places[:-1], places[1:], BYTE[np.frombuffer(data, np.uint8)]


def remove_repeated_strings(docs: DataFrame, width: int = 400, **limits: int) -> DataFrame:
    """`docs` (doc_id, text) without the UTF-8 bytes of any `width`-byte string that occurs twice in the corpus.

    Every place of a repeated string goes, also within one document; strings are judged on the input and
    never run across documents. Returns doc_id, n_bytes, spans (removed byte ranges: from, to) and
    kept (the other bytes, which may cut a character). A null text is empty. Other columns are ignored. `limits` are
    those of Repeats.
    """
    rows = with_row(docs.select("doc_id", "text"))
    search = Repeats(byte_symbols, lambda s: repeated_windows(s, width), width, gram=min(96, width),
                     **{"chunk_bytes": 1 << 20} | limits)
    joined = rows.join(search.spans(rows), "row", "left").select("doc_id", "text", "spans")
    spans_type = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                data, gone = (text.as_py() or "").encode(), merged(spans.as_py())
                edges = [0, *(x for span in gone for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((doc_id, len(data), [{"from": a, "to": b} for a, b in gone], kept))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                list(zip(*out)) or [()] * 4, (pa.int64(), pa.int64(), spans_type, pa.binary()))], ["doc_id", "n_bytes", "spans", "kept"])

    return joined.mapInArrow(keep, "doc_id long, n_bytes long, spans array<struct<from: int, to: int>>, kept binary")
