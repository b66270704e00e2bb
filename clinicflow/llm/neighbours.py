"""Approximate nearest neighbours with a forest of random-projection trees.

Every tree cuts space by hyperplanes between two random points, down to small leaves. The planes are
fitted on a bounded sample, then every vector is filed in one leaf of each tree. A query walks all trees
from one shared priority queue: it always opens the branch, of whichever tree, that lies least on the wrong side of
a plane, until the leaves it reached hold enough vectors. Their vectors are scored exactly. How many are enough
depends on the number of vectors, their width and their clusters, so it is measured: a few hundred queries are compared
with every vector, and the leaves that hold their true neighbours show how far a search has to go.

Nearness is the inner product. Vectors get one more coordinate that brings all of them to the length of the longest,
which turns the largest inner product into the smallest angle.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.operators.materialize import materialize


@dataclass
class Tree:
    """Inner nodes by number: plane, offset, and children; a child below zero is leaf -1 - child."""

    planes: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    sizes: np.ndarray  # share of the sample in each leaf

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point."""
        node = np.zeros(len(points), np.int64) if len(self.planes) else np.full(len(points), -1)
        while len(inner := np.flatnonzero(node >= 0)):
            at = node[inner]
            side = np.einsum("ij,ij->i", points[inner], self.planes[at]) > self.offsets[at]
            node[inner] = self.children[at, side.astype(int)]
        return -1 - node


def grow_tree(sample: np.ndarray, leaf_size: int, rng: np.random.Generator) -> Tree:
    """Split the sample between two random points again and again until leaves have at most `leaf_size` points."""
    planes, offsets, children, sizes = [], [], [], []

    def grow(points: np.ndarray) -> int:
        for _ in range(5 if len(points) > leaf_size else 0):
            a, b = points[rng.choice(len(points), 2, replace=False)]
            along = points @ (a - b)
            offset = float(np.median(along))
            right = along > offset
            if 0.1 < right.mean() < 0.9:
                me = len(planes)
                planes.append(a - b)
                offsets.append(offset)
                children.append(None)
                children[me] = (grow(points[~right]), grow(points[right]))
                return me
        sizes.append(len(points) / max(1, len(sample)))
        return -len(sizes)

    grow(sample)
    width = sample.shape[1]
    return Tree(np.array(planes).reshape(-1, width), np.array(offsets), np.array(children, np.int64).reshape(-1, 2), np.array(sizes))


def open_leaves(forest: list[Tree], query: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """(held, tree, leaf) in the order in which the shared queue opens all leaves; the leaves before hold the share `held`."""
    queue = [(0.0, t, 0 if len(tree.planes) else -1) for t, tree in enumerate(forest)]
    margins = [tree.planes @ query - tree.offsets for tree in forest]
    held = 0.0
    while queue:
        wrong, t, node = heapq.heappop(queue)
        while node >= 0:
            margin = margins[t][node]
            near, far = (1, 0) if margin > 0 else (0, 1)
            heapq.heappush(queue, (max(wrong, abs(margin)), t, forest[t].children[node, far]))
            node = forest[t].children[node, near]
        yield held, t, int(-1 - node)
        held += forest[t].sizes[-1 - node]


def parts_of_leaves(forest: list[Tree], n: int, most: int) -> list[np.ndarray]:
    """Into how many parts each leaf of each tree is cut, so that a part holds about `most` of n vectors or fewer."""
    return [np.ceil(tree.sizes * n / most).astype(np.int64) for tree in forest]


def part_keys(forest: list[Tree], parts: list[np.ndarray], points: np.ndarray, salt: np.ndarray) -> Iterator[np.ndarray]:
    """For each tree, the key of the part in which each point is filed; `salt` decides between the parts of a leaf."""
    for t, tree in enumerate(forest):
        leaf = tree.leaves(points)
        yield (t << 48) + (leaf << 24) + salt % parts[t][leaf]


def share_to_search(points: DataFrame, probes: np.ndarray, forest: Broadcast, longest: float, k: int, recall: float) -> float:
    """The share of the vectors after which searches for `probes` have met `recall` of their `k` true neighbours.

    Every vector of `points` (v) is scored for every probe; a vector equal to the probe does not count.
    """
    reach = [np.zeros((len(probes), len(tree.sizes))) for tree in forest.value]
    for i, v in enumerate(probes):
        for held, t, leaf in open_leaves(forest.value, np.append(v, 0.0)):
            reach[t][i, leaf] = held
    asked = points.sparkSession.sparkContext.broadcast((probes, reach))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        probes, reach = asked.value
        scores, found = np.empty((len(probes), 0)), np.empty((len(probes), 0, probes.shape[1]))
        for batch in batches:
            if len(batch):
                matrix = np.stack(batch["v"])
                new = probes @ matrix.T
                top = np.argpartition(-new, min(k, len(matrix) - 1), axis=1)[:, :k + 1]
                scores = np.hstack([scores, np.take_along_axis(new, top, 1)])
                found = np.hstack([found, matrix[top]])
                top = np.argsort(-scores, axis=1)[:, :k + 1]
                scores, found = np.take_along_axis(scores, top, 1), np.take_along_axis(found, top[:, :, None], 1)
        probe = np.repeat(np.arange(len(probes)), scores.shape[1])
        at = _even(found.reshape(-1, probes.shape[1]), longest)
        held = np.min([reach[t][probe, tree.leaves(at)] for t, tree in enumerate(forest.value)], axis=0)
        other = (found != probes[:, None]).any(axis=2).ravel()
        yield pd.DataFrame({"probe": probe, "score": scores.ravel(), "held": held})[other]

    rank = F.row_number().over(Window.partitionBy("probe").orderBy(F.desc("score"), "held"))
    true = points.select("v").mapInPandas(best, "probe long, score double, held double").withColumn("rank", rank)
    held = [r["held"] for r in true.where(F.col("rank") <= k).select("held").collect()]
    return float(np.quantile(held, recall, method="higher")) if held else 0.0


def nearest(vectors: DataFrame, is_query, k: int = 20, trees: int = 16, leaf_size: int = 200, recall: float = 0.97,
            most_sampled: int = 20_000, most_probes: int = 300, most_in_part: int = 10_000) -> DataFrame:
    """The `k` largest inner products found for each row of `vectors` (vec_id, embedding) where `is_query` holds.

    Returns query_id, rank (from 1), vec_id, score (double precision); ties go to the smaller vec_id and a
    query is no neighbour of itself. Vectors that are null, zero or of another length than most, or hold null or non-finite numbers,
    take no part. Equal vectors are filed once, with their k + 1 smallest ids, as no query can want more of
    them. A query looks at the share of the vectors that finds `recall` of all true neighbours of `most_probes` of the
    queries, however large the table is; without clusters that share hardly falls as tables grow. Planes are fitted on at most
    `most_sampled` vectors. So leaves grow with the table; one with over `most_in_part` vectors is cut into parts, and
    its queries go to every part. A task holds one part at a time. Other columns are ignored.
    """
    usable = vectors.where(F.col("vec_id").isNotNull()).select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(
        F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("v", lambda x: x != 0))
    width = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if width is None:
        return usable.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    usable = usable.where(F.size("v") == width["n"])
    turn = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    points = materialize(usable.withColumn("turn", turn).where(F.col("turn") <= k + 1).groupBy("v").agg(
        F.sort_array(F.collect_list("vec_id")).alias("ids")))
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    longest, n = points.agg(F.max(square), F.count("*")).first()
    sample = np.array([r["v"] for r in points.orderBy(F.xxhash64("v")).limit(most_sampled).select("v").collect()])
    forest_rng = np.random.default_rng(11)
    forest = [grow_tree(_even(sample, longest), leaf_size, forest_rng) for _ in range(trees)]
    shared = vectors.sparkSession.sparkContext.broadcast(forest)  # at most trees x most_sampled planes
    queries = usable.where(is_query).select("v", F.col("vec_id").alias("query_id"))
    probes = queries.select("v").distinct().orderBy(F.xxhash64("v", F.lit("probe"))).limit(most_probes).collect()
    share = share_to_search(points, np.array([r["v"] for r in probes]), shared, longest, k, recall) if probes else 0.0

    parts = parts_of_leaves(forest, n, most_in_part)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                at = _even(np.stack(batch["v"]), longest)
                keys = part_keys(shared.value, parts, at, batch.pop("salt").to_numpy())
                yield pd.concat([batch.assign(part=key, query_id=None) for key in keys])

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [[(t << 48) + (leaf << 24) + part
                     for _, t, leaf in takewhile(lambda x: x[0] <= share, open_leaves(shared.value, np.append(v, 0.0)))
                     for part in range(parts[t][leaf])] for v in batch["v"]]
            yield batch.assign(part=keys, ids=None).explode("part")

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, matrix, ids = None, None, None
        for batch in batches:  # sorted: the vectors of a part come before its queries
            for part, rows in batch.groupby("part"):
                filed = rows["query_id"].isna()
                if filed.any():
                    new, new_ids = np.stack(rows.loc[filed, "v"]), rows.loc[filed, "ids"].to_numpy()
                    matrix, ids = (np.concatenate([matrix, new]), np.concatenate([ids, new_ids])) if part == held else (new, new_ids)
                    held = part
                queries = rows[~filed] if part == held else rows[:0]
                for start in range(0, len(queries), 256):
                    yield _scores(matrix, ids, queries[start:start + 256], k, longest)

    schema = "v array<double>, ids array<long>, part long, query_id long"
    filed = points.withColumn("salt", F.xxhash64("v")).mapInPandas(file, schema)
    asked = queries.mapInPandas(
        ask, "v array<double>, query_id long, part long, ids array<long>").select("v", "ids", "part", "query_id")
    tasks = 2 * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = filed.union(asked).repartition(tasks, "part").sortWithinPartitions("part", "query_id").mapInPandas(
        score, "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _even(points: np.ndarray, longest: float) -> np.ndarray:
    """The points with one more coordinate, all of the same length."""
    rest = np.maximum(0.0, longest - np.einsum("ij,ij->i", points, points))
    return np.column_stack([points, np.sqrt(rest)])


def _scores(matrix: np.ndarray, ids: np.ndarray, queries: pd.DataFrame, k: int, longest: float) -> pd.DataFrame:
    """The best candidates for each query among the vectors of `matrix`, which stand for the rows `ids`."""
    asked = np.stack(queries["v"])
    rough = asked @ matrix.T
    if len(matrix) > k + 1:
        # The product's last digits depend on its shape: it only chooses, with a margin, whom to score exactly.
        margin = 4 * matrix.shape[1] * np.finfo(float).eps * longest
        query, at = np.nonzero(rough >= np.partition(rough, -(k + 1), axis=1)[:, [-(k + 1)]] - margin)
    else:
        query, at = (x.ravel() for x in np.indices(rough.shape))
    times = [len(x) for x in ids[at]]
    out = pd.DataFrame({
        "query_id": np.repeat(queries["query_id"].to_numpy("int64")[query], times), "vec_id": np.concatenate(ids[at]),
        "score": np.repeat((matrix[at] * asked[query]).sum(axis=1), times)})
    return out[out["query_id"] != out["vec_id"]]
