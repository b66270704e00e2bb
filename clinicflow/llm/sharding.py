"""Placement of rows on storage shards by a hierarchical weighted hash tree.

The tree has regions, racks and shards. A row descends it level by level: every child
of the current node draws a number from the hash of (row key, child), scaled by the
child's weight, and the highest draw wins. A child's draw depends on nothing but the key,
the child and its own weight. So when a weight changes, rows move only into or out of the
subtrees whose weights changed, and a shard that arrives in a region of its own takes
rows from the others without moving any row between them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shard:
    """One leaf of the tree; `weight` is its share of the rows relative to the others."""

    shard: int
    rack: int
    region: int
    weight: float = 1.0


def regular_topology(shards: int, racks_per_region: int = 2, shards_per_rack: int = 4) -> list[Shard]:
    """Equal shards numbered from 0, filling rack after rack and region after region."""
    return [Shard(i, i // shards_per_rack, i // (shards_per_rack * racks_per_region)) for i in range(shards)]


def place(key: Column, topology: Sequence[Shard]) -> Column:
    """The shard (int) that `key` belongs to.

    A null key has a place like any other value. Shards of weight 0 take no rows; at least one
    weight must be positive.
    """
    if not any(s.weight > 0 for s in topology):
        raise ValueError("a topology needs a shard of positive weight")
    below_root, below_region, below_rack = (defaultdict(lambda: defaultdict(float)) for _ in range(3))
    for s in topology:
        if s.weight > 0:
            below_root[0][s.region] += s.weight
            below_region[s.region][s.rack] += s.weight
            below_rack[s.rack][s.shard] += s.weight
    node = F.lit(0)
    for level, children in (("region", below_root), ("rack", below_region), ("shard", below_rack)):
        node = _heaviest_draw(key, level, node, children)
    return node


def _heaviest_draw(key: Column, level: str, parent: Column, children: dict) -> Column:
    """The child of `parent` with the highest weighted draw: ln(u) / weight, u uniform in (0, 1)."""
    table = F.create_map(*(x for node, below in sorted(children.items()) for x in (
        F.lit(node), F.array(*(F.struct(F.lit(c).alias("id"), F.lit(float(w)).alias("weight"))
                               for c, w in sorted(below.items()))))))

    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), child["id"]), 11)
        return F.struct((F.log((bits + 0.5) / float(1 << 53)) / child["weight"]).alias("draw"), child["id"].alias("id"))

    return F.array_max(F.transform(table[parent], draw))["id"]


def assign_shards(rows: DataFrame, topology: Sequence[Shard], key: str = "doc_id",
                  column: str = "shard") -> DataFrame:
    """`rows` with the int column `column` naming each row's shard; a column of that name is replaced.

    No shuffle: each row is placed on its own. Rows with equal keys share a shard.
    """
    return rows.withColumn(column, place(F.col(key), topology))
