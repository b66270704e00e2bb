"""Packing token pieces into sequences of fixed length, after Martello and Toth's reduction.

Pieces of equal length are interchangeable, so packing is decided on the table of how many
pieces have which length. It has at most as many rows as a sequence has tokens, however
large the corpus is. The largest piece is looked at first: when some small set of others fills its sequence so
well that no other choice can be better, that sequence is fixed for good and leaves the problem.
What no such rule settles is packed by best fit in descending order. Spark then numbers the
pieces of each length and deals them to the places that the plan has for that length.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.ranks import gapless_slots
from clinicflow.llm.tokens import WordEncoder
from clinicflow.operators.materialize import materialize

PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64()), ("ids", pa.binary())])


def cut_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, with_ids: bool = True) -> DataFrame:
    """The token ids of `docs` (doc_id, text) in pieces of at most `capacity` ids; only longer documents are cut.

    Every document ends in `end_id`, so a null or empty text is one piece of length 1. `ids` holds
    unsigned 32-bit ids, little-endian, and is left out if `with_ids` is false. Other
    columns are ignored.
    """
    schema = PIECES if with_ids else pa.schema(list(PIECES)[:-1])
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordEncoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, data in zip(batch.column(0).to_pylist(), words.ids(x.as_py() for x in batch.column(1))):
                data += end
                for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                    ids = data[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(ids) // 4, crc32(ids), ids)[:len(schema)])
            columns = list(zip(*rows)) or [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids)


class Plan:
    """Sequences to fill: `bins` holds (how many, {length: pieces of it in each})."""

    def __init__(self, lengths: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {size: n for size, n in lengths.items() if n}
        if self.left and not 0 < min(self.left) <= max(self.left) <= capacity:
            raise ValueError("lengths must lie between 1 and the capacity")
        self.sizes = sorted(self.left)
        self.bins: list[tuple[int, dict[int, int]]] = []
        self._fix_dominating_sets()
        self._best_fit()

    def _take(self, times: int, content: dict[int, int]) -> None:
        self.bins.append((times, content))
        for size, n in content.items():
            self.left[size] -= times * n
            if not self.left[size]:
                del self.left[size]
                self.sizes.pop(bisect_left(self.sizes, size))

    def _fix_dominating_sets(self) -> None:
        """Fix sequences that no other choice can better, the largest piece first, and stop at none.

        A set with the largest piece dominates every other set with it if each of those can be
        exchanged, part by part, for pieces no smaller. That holds if nothing fits beside the piece; if
        one other piece fills the rest exactly; and if at most one other piece fits at all, or two whose
        sum is no more than the largest single one that fits.
        """
        for size in list(reversed(self.sizes)):
            while (count := self.left.get(size)):
                room = self.capacity - size
                at = bisect_right(self.sizes, room) - 1
                if at < 0:
                    self._take(count, {size: 1})
                    continue
                partner = self.sizes[at]
                available = self.left[partner] - (partner == size)
                if not available:  # the piece itself is the only one of its length
                    if at == 0:
                        self._take(1, {size: 1})
                        continue
                    break
                if partner < room and not self._single_is_best(partner, room, size):
                    break
                if partner == size:
                    self._take(self.left[size] // 2, {size: 2})
                else:
                    self._take(min(count, available), {size: 1, partner: 1})

    def _single_is_best(self, partner: int, room: int, size: int) -> bool:
        """Whether no two others that fit together beside the piece are worth more than `partner` alone."""
        small = []
        for s in self.sizes[:3]:
            small += [s] * min(3, self.left[s] - (s == size))
        if len(small) < 2 or small[0] + small[1] > room:
            return True
        if len(small) > 2 and sum(small[:3]) <= room:
            return False
        best, low, high = 0, 0, bisect_right(self.sizes, room) - 1
        while low <= high:  # largest sum of two lengths within the room
            a, b = self.sizes[low], self.sizes[high]
            if a + b > room or (low == high and self.left[a] - (a == size) < 2):
                high -= 1
            else:
                best, low = max(best, a + b), low + 1
        return best <= partner

    def _best_fit(self) -> None:
        """Best fit in descending order; sequences that are filled alike are handled together."""
        rooms: list[int] = []
        open_bins: dict[int, list] = defaultdict(list)

        def put(times: int, room: int, content: dict[int, int]) -> None:
            if not open_bins[room]:
                insort(rooms, room)
            open_bins[room].append((times, content))

        for size in sorted(self.left, reverse=True):
            count = self.left[size]
            while count:
                at = bisect_left(rooms, size)
                if at < len(rooms):
                    room = rooms[at]
                    times, content = open_bins[room].pop()
                    if not open_bins[room]:
                        rooms.pop(at)
                else:
                    room, content = self.capacity, {}
                    times = max(1, count // (room // size))
                each = min(room // size, count)
                used = min(times, count // each)
                if used < times:
                    put(times - used, room, content)
                put(used, room - each * size, content | {size: each})
                count -= used * each
        self.left = {}
        self.bins += [b for same in open_bins.values() for b in same]

    def places(self) -> list[tuple[int, int, int, int, int, int]]:
        """Per length and kind of sequence: length, first and end of the numbers of its pieces, pieces in
        each sequence, first sequence, offset there."""
        out, sequence, used = [], 0, defaultdict(int)
        for times, content in self.bins:
            offset = 0
            for size, each in content.items():
                out.append((size, used[size], used[size] + times * each, each, sequence, offset))
                used[size] += times * each
                offset += each * size
            sequence += times
        return out


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """`pieces` (doc_id, piece, length and others) with the long columns sequence_id and offset.

    Pieces lie in their sequences without gaps. `pieces` is read more than once, so it should be
    materialized. Input columns of the two names are replaced; an empty table stays empty.
    """
    spark = pieces.sparkSession
    lengths = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    rows = Plan(lengths, capacity).places()
    places = spark.createDataFrame(rows, "_length long, _from long, _to long, _each long, _first long, _at long")
    # Frequent lengths get more buckets: together at most 1024 and one for each length.
    total = max(1, sum(lengths.values()))
    shares = F.broadcast(spark.createDataFrame(
        [(size, 1 + 1024 * n // total) for size, n in lengths.items()], "length long, _parts long"))
    spread = pieces.drop("sequence_id", "offset").join(shares, "length")
    numbered = gapless_slots(spread, "length", ["doc_id", "piece"], slot="_slot", buckets=F.col("_parts"))
    inside = F.col("_slot") - F.col("_from")
    placed = numbered.join(F.broadcast(places), (F.col("length") == F.col("_length"))
                           & (F.col("_slot") >= F.col("_from")) & (F.col("_slot") < F.col("_to")))
    return placed.select(
        *[c for c in pieces.columns if c not in ("sequence_id", "offset")],
        (F.col("_first") + F.floor(inside / F.col("_each"))).alias("sequence_id"),
        (F.col("_at") + inside % F.col("_each") * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Where every token of `docs` (doc_id, text) lies in sequences of `capacity` ids.

    Returns doc_id, piece, start, length, ids_crc32 (of the piece's ids), sequence_id and offset.
    """
    return pack(materialize(cut_pieces(docs, tokenizer_file, end_id, capacity, with_ids=False)), capacity)
