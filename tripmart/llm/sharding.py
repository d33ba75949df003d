"""Shards chosen by a hierarchical weighted hash tree, in Spark expressions alone.

Regions hold racks and racks hold shards.  A key descends from the top: at each level
every child draws a waiting time from the hash of key and child, shortened by the weight
below it, and the shortest wins.  Other children never enter a child's draw, so a changed
weight moves rows only into or out of the subtrees it belongs to.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.session import checkpoint_root


class Shard(NamedTuple):
    """A shard's number, where it stands, and its share of the rows."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, racks: int = 2, shards_per_rack: int = 2) -> list[Shard]:
    """Equal shards, ``shards_per_rack`` to a rack and ``racks`` to a region."""
    return [
        Shard(n, f"region {n // (racks * shards_per_rack)}", f"rack {n // shards_per_rack}") for n in range(shards)
    ]


def with_own_region(tree: Sequence[Shard]) -> list[Shard]:
    """The tree with one more shard, alone in a new region, so that rows move only into it."""
    number = max(s.number for s in tree) + 1
    return [*tree, Shard(number, f"region of {number}", f"rack of {number}")]


def _children(weights: dict[str, float]) -> Column:
    return F.array(*[F.struct(F.lit(n).alias("name"), F.lit(float(w)).alias("weight")) for n, w in weights.items()])


def _winner(key: Column, children: Column) -> Column:
    """Name of the child with the shortest exponential waiting time."""

    def wait(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.ln(uniform) / child["weight"]).alias("wait"), child["name"].alias("name"))

    return F.array_min(F.transform(children, wait))["name"]


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """Shard number (int) of a key.

    It depends on the key and the tree only; NULL is a key like any other.  Shards without
    weight get no rows.
    """
    if len({s.number for s in tree}) < len(tree):
        raise ValueError("shard numbers must differ")
    levels: list[dict[str, dict[str, float]]] = [{}, {}, {}]
    for shard in tree:
        path = ["", shard.region, f"{shard.region}/{shard.rack}", str(shard.number)]
        for level, (parent, child) in zip(levels, zip(path, path[1:])):
            if shard.weight > 0:
                below = level.setdefault(parent, {})
                below[child] = below.get(child, 0.0) + shard.weight
    if not levels[0]:
        raise ValueError("no shard has a weight")
    node = _winner(key, _children(levels[0][""]))
    for level in levels[1:]:
        known = F.create_map(*[c for parent, below in level.items() for c in (F.lit(parent), _children(below))])
        node = _winner(key, F.element_at(known, node))
    return node.cast("int")


def number_in_groups(rows: DataFrame, group: str, name: str) -> DataFrame:
    """``rows`` with a number from 0, without gaps, among those with an equal ``group``.

    Each task's rows are numbered apart, after the counts of the tasks before, so no group
    is gathered in one task.  ``rows`` should be narrow: they are checkpointed.
    """
    checkpoint_root(rows.sparkSession)
    fixed = rows.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at")).checkpoint()
    # The upper bits of that id are the task's number.
    parts = fixed.select("row", "at", F.col(f"row.`{group}`").alias("key"), F.shiftright("at", 33).alias("part"))
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("key", "part").count().select(
        F.col("key").alias("of"), F.col("part").alias("after"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start")
    )
    within = F.row_number().over(Window.partitionBy("key", "part").orderBy("at")) - 1
    return (
        parts.withColumn("within", within)
        .join(starts, F.col("key").eqNullSafe(F.col("of")) & (F.col("part") == F.col("after")))
        .select("row.*", (F.col("start") + F.col("within")).alias(name))
    )


def write_shards(docs: DataFrame, path: str, tree: Sequence[Shard], key: str = "doc_id", column: str = "shard") -> None:
    """Write all rows as Parquet, one folder a shard; large shards get several files."""
    placed = docs.withColumn(column, shard_of(F.col(key), tree))
    placed.hint("rebalance", column).write.partitionBy(column).parquet(path)
