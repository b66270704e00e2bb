"""Near copies by a prefix-tree join on word shingles.

A document is the set of its five-word shingles, written as hashes in one global order. Sets that begin alike
share a path of a prefix tree, and a search for partners adds up the overlap on shared paths once. It leaves
a path when even the rest of both sets could not lift the similarity to the threshold.

One tree over all documents would fit no machine, so the root's branches are dealt to many tasks. The join
is repeated under 24 random global orders, each branching on two shingles that the order puts first; sets
with similarity 0.75 share a branch with probability 0.56 in each, and miss each other in all 24 with
probability 2e-9. Equal sets are one class from the start, and branches with the same members are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.hashing import LOWER, Prints, mix, words
from clinicflow.operators.materialize import materialize

ORDERS = 24
TURNS = np.random.default_rng(5).integers(1, 1 << 63, 2 * ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, length: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles, A-Z as a-z; a shorter text is one shingle, a blank one none."""
    hashes = words((text or "").encode(), LOWER)[2]
    if 0 < len(hashes) < length:
        return Prints(hashes).of(np.array([0]), np.array([len(hashes)]))
    return np.unique(Prints(hashes).grams(length))


def set_print(tokens: np.ndarray) -> int:
    return int(mix(tokens ^ np.uint64(len(tokens))).sum(dtype=np.uint64).view(np.int64))


def branches(tokens: np.ndarray) -> np.ndarray:
    """The branch of the set under each global order."""
    least = np.full(len(TURNS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(tokens), 4096):
        np.minimum(least, (tokens[at:at + 4096, None] * TURNS).min(axis=0), out=least)
    return mix(least[::2] * np.uint64(3) + mix(least[1::2]) + np.arange(ORDERS, dtype=np.uint64)).view(np.int64)


class Node:
    """A stretch of shingles in the tree, below its parent's stretch."""

    __slots__ = ("tokens", "children", "depth", "deepest", "smallest", "ends")

    def __init__(self, tokens: np.ndarray, depth: int, deepest: int, smallest: int):
        self.tokens, self.depth = tokens, depth
        self.deepest, self.smallest = deepest, smallest  # most shingles in the tree, and least size, of a set below
        self.children: dict[int, Node] = {}
        self.ends: list[int] = []


class PrefixTree:
    """Groups the sets of one branch by links to each other; `group` has a number for each set.

    Inside a branch, shingles are ordered by how many of its sets have them, frequent ones first, so near copies share long
    paths. Shingles of one set alone can be in no overlap and stay out of the tree. Many sets go down the tree
    together: each stretch adds to their overlaps once for all sets below it, and a set leaves a path
    when the rest of both sets is too short. Links between connected sets tell nothing new, so the largest
    group is never searched for: its links to others are found from the others' side.
    """

    CELLS = 1 << 23  # shingles times sets that go down together, which bounds the memory of a search

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.sizes = percent, np.array([len(s) for s in sets])
        _, number, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.shared = int((counts > 1).sum())
        rank = np.empty(len(counts), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        self.sets = [np.sort(x[x < self.shared]) for x in np.split(rank[number], np.cumsum(self.sizes)[:-1])]
        self.root = Node(np.zeros(0, np.int64), 0, 0, 0)
        for i, tokens in enumerate(self.sets):
            self._insert(i, tokens)
        self.group = np.arange(len(sets))
        waiting, together = np.arange(len(sets)), 64
        while True:
            labels, count = np.unique(self.group[waiting], return_counts=True)
            others = waiting[self.group[waiting] != labels[np.argmax(count)]]
            if not len(others):
                return
            some = others[:max(1, min(together, self.CELLS // (self.shared + 1)))]
            self._search(some)
            waiting, together = np.setdiff1d(waiting, some, assume_unique=True), together * 8

    def _insert(self, me: int, tokens: np.ndarray) -> None:
        node, rest, size = self.root, tokens, int(self.sizes[me])
        while len(rest):
            child = node.children.get(int(rest[0]))
            if child is None:
                child = node.children[int(rest[0])] = Node(rest, len(tokens), len(tokens), size)
            n = min(len(rest), len(child.tokens))
            differ = np.flatnonzero(rest[:n] != child.tokens[:n])
            n = int(differ[0]) if len(differ) else n
            if n < len(child.tokens):  # the paths part inside the stretch
                upper = Node(child.tokens[:n], child.depth - len(child.tokens) + n, child.deepest, child.smallest)
                child.tokens = child.tokens[n:]
                upper.children[int(child.tokens[0])] = child
                node.children[int(rest[0])] = child = upper
            child.deepest, child.smallest = max(child.deepest, len(tokens)), min(child.smallest, size)
            node, rest = child, rest[n:]
        node.ends.append(me)

    def _search(self, some: np.ndarray) -> None:
        """Connect each of `some` sets with all sets that it links with."""
        has = np.zeros((self.shared + 1, len(some)), bool)
        for column, i in enumerate(some):
            has[self.sets[i] + 1, column] = True
        before = np.cumsum(has, axis=0, dtype=np.int32)  # row t: shingles up to the t-th
        sizes, paths = self.sizes[some], [(self.root, np.arange(len(some)), np.zeros(len(some), np.int64))]
        while paths:
            node, who, overlap = paths.pop()
            if len(node.tokens):
                overlap = overlap + has[node.tokens[:, None] + 1, who].sum(axis=0)
            for i in node.ends:
                enough = overlap * (100 + self.percent) >= self.percent * (sizes[who] + self.sizes[i])
                self._connect(np.append(some[who[enough]], i))
            if node.children:
                rest = before[-1, who] - before[node.tokens[-1] + 1 if len(node.tokens) else 0, who]
                for child in node.children.values():
                    most = overlap + np.minimum(rest, child.deepest - node.depth)
                    stay = most * (100 + self.percent) >= self.percent * (sizes[who] + child.smallest)
                    if stay.any():
                        paths.append((child, who[stay], overlap[stay]))

    def _connect(self, linked: np.ndarray) -> None:
        labels = np.unique(self.group[linked])
        if len(labels) > 1:
            self.group[np.isin(self.group, labels)] = labels[0]


def connected(edges: DataFrame) -> DataFrame:
    """Smallest node (long `component`) reachable from each `node` of the edges (a, b).

    Every round a node takes the smallest label around it, and then the label of that label, so
    a chain halves with every round.
    """
    both = materialize(edges.select(F.col("a").alias("node"), F.col("b").alias("next")).union(
        edges.select("b", "a")).distinct())
    labels = materialize(both.groupBy("node").agg(F.least("node", F.min("next")).alias("component")))
    while True:
        around = both.join(labels.select(F.col("node").alias("next"), "component"), "next").groupBy("node").agg(
            F.min("component").alias("near"))
        nearer = labels.join(around, "node").select("node", "component", F.least("component", "near").alias("near"))
        jump = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        new = materialize(nearer.join(jump, "near", "left").select(
            "node", F.least("near", "far").alias("component"), (F.least("near", "far") < F.col("component")).alias("moved")))
        labels = new.select("node", "component")
        if not new.where("moved").head(1):
            return labels


def near_copy_groups(docs: DataFrame, percent: int = 75, chunk: int = 4_000_000) -> DataFrame:
    """The group of near copies of each row of `docs` (doc_id, text).

    Documents link when their shingle sets have a Jaccard similarity of `percent` or more. Returns doc_id,
    n_shingles, and component_id, the smallest doc_id reachable by links. A document without
    words links with nothing, and neither does a row without doc_id, whose component is null. Rows with the same
    doc_id share a component only if their texts are linked. Other columns are ignored.

    A branch with more than `chunk` shingles is cut into chunks, and every two chunks meet in a task of their own, so
    no task holds a whole large branch and no link is lost.
    """
    sketches = materialize(docs.select("doc_id", "text").mapInArrow(
        _sketch, "doc_id long, n_shingles long, print long, branches array<long>"))
    linked = sketches.where("doc_id is not null and n_shingles > 0")
    classes = linked.groupBy("print").agg(F.min(F.struct("doc_id", "n_shingles", "branches")).alias("first")).select("print", "first.*")
    places = classes.select("print", "doc_id", "n_shingles", F.explode("branches").alias("branch"))
    members = [F.sum(F.xxhash64("print", F.lit(i)) % (1 << 31)).alias(f"members_{i}") for i in range(3)]
    crowded = places.groupBy("branch").agg(
        F.count("*").alias("n"), F.ceil(F.sum("n_shingles") / chunk).alias("chunks"), *members).where("n > 1")
    searched = crowded.groupBy("n", "chunks", "members_0", "members_1", "members_2").agg(F.min("branch").alias("branch"))
    own = F.pmod(F.xxhash64("print"), F.col("chunks"))
    meetings = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1),
                           lambda other: F.xxhash64("branch", F.least(own, other), F.greatest(own, other)))
    wanted = places.join(searched.select("branch", "chunks"), "branch").select(
        "doc_id", "print", F.explode(meetings).alias("branch")).groupBy("doc_id", "print").agg(F.collect_list("branch").alias("wanted"))
    sets = docs.select("doc_id", "text").join(wanted, "doc_id").select("print", "text", "wanted").mapInArrow(
        _sets, "print long, wanted array<long>, tokens binary").select(F.explode("wanted").alias("branch"), "print", "tokens")
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _links(batches, percent)

    edges = sets.repartition(parts, "branch").sortWithinPartitions("branch", "print").mapInArrow(join, "a long, b long")
    groups = connected(edges)
    named = classes.select("print", "doc_id").join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "doc_id", F.coalesce("component", "print").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = named.join(smallest, "component").select("print", "component_id")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return sketches.select("doc_id", "n_shingles", "print").join(ids, "print", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(len(s), set_print(s), branches(s) if len(s) else []) for s in (shingles(t.as_py()) for t in batch.column(1))]
        size, mark, paths = list(zip(*rows)) or ((), (), ())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size, pa.int64()), pa.array(mark, pa.int64()),
                                          pa.array(paths, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "print", "branches"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = [shingles(t.as_py()) for t in batch.column(1)]
        own = np.array([set_print(s) for s in tokens], np.int64) == batch.column(0).to_numpy()  # ids may repeat
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array([s.tobytes() for s in tokens], pa.binary())],
                                         ["print", "wanted", "tokens"]).filter(pa.array(own))


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links of each set to one other of its connected sets, branch by branch."""
    branch, held = None, {}

    def links() -> pa.RecordBatch:
        prints = list(held)
        group = PrefixTree(list(held.values()), percent).group.tolist()
        pairs = [(p, prints[g]) for p, g, i in zip(prints, group, range(len(prints))) if g != i]
        a, b = list(zip(*pairs)) or ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    for batch in batches:
        for key, mark, tokens in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            if key != branch:
                if len(held) > 1:
                    yield links()
                branch, held = key, {}
            held[mark] = np.frombuffer(tokens.as_py(), np.uint64)
    if len(held) > 1:
        yield links()
