"""Placing rows on shards through a weighted tree of regions, racks and shards.

At every level each child of a node draws ``-ln(u) / weight`` from a hash of
the row's key and the child's own name, and the smallest draw wins.  A draw
depends on nothing but key, name and weight, so after a change of weights a
row moves only where a changed subtree gains or loses it: re-weighing shards
of one rack moves rows within that rack, and a new branch takes rows only into
itself.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.llm.words import mix

#: Row numbers of a shard are given out in this many independent ranges.
NUMBER_RANGES = 64


class Node(NamedTuple):
    """A region, rack or shard.  Only shards have a number, only others have children."""

    name: str
    weight: float
    children: tuple[Node, ...] = ()
    shard: int | None = None


def branch(name: str, children: list[Node]) -> Node:
    """A node as heavy as its children together."""
    return Node(name, sum(c.weight for c in children), tuple(children))


def even_tree(regions: int, racks: int, shards: int) -> Node:
    """A tree of equal shards, numbered from 0 in order."""
    numbers = iter(range(regions * racks * shards))
    return branch(
        "all",
        [branch(f"region{r}", [branch(f"rack{k}", [Node(f"shard{s}", 1, shard=next(numbers)) for s in range(shards)]) for k in range(racks)]) for r in range(regions)],
    )


def grown(tree: Node, shard: int) -> Node:
    """``tree`` with one more shard of weight 1 in a region of its own, so no other shard gains rows."""
    leaf = Node(f"shard{shard}", 1, shard=shard)
    return branch(tree.name, [*tree.children, branch(f"region-of-{shard}", [branch("rack", [leaf])])])


def _descend(node: Node, path: str, keys: np.ndarray, rows: np.ndarray, out: np.ndarray) -> None:
    if node.shard is not None:
        out[rows] = node.shard
        return
    children = [c for c in node.children if c.weight > 0]
    best, winner = np.full(len(rows), np.inf), np.zeros(len(rows), np.int64)
    for i, child in enumerate(children):
        salt = np.uint64(xxhash.xxh64_intdigest(f"{path}/{child.name}"))
        uniform = ((mix(keys[rows] ^ salt) >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)
        draw = -np.log(uniform) / child.weight
        better = draw < best
        best[better], winner[better] = draw[better], i
    for i, child in enumerate(children):
        _descend(child, f"{path}/{child.name}", keys, rows[winner == i], out)


def shard_of(key: Column, tree: Node) -> Column:
    """The shard of each key; null keys share one shard, and nodes without weight get nothing."""

    @F.pandas_udf("int")
    def place(hashes: pd.Series) -> pd.Series:
        keys = hashes.to_numpy(np.int64).view(np.uint64)
        out = np.zeros(len(keys), np.int32)
        _descend(tree, "", keys, np.arange(len(keys)), out)
        return pd.Series(out)

    return place(F.xxhash64(key))


def numbered(rows: DataFrame, shard: str, *order: str) -> DataFrame:
    """``rows`` with ``slot``, which counts each shard's rows from 0 without gaps.

    A shard's rows are spread over ranges that are sorted apart; only a count
    for each range is added up over the whole shard.  Rows equal in ``order``
    get their numbers in any order.  ``rows`` is read twice, so store it first.
    """
    spread = rows.withColumn("_range", F.pmod(F.xxhash64(*order), F.lit(NUMBER_RANGES)))
    before = Window.partitionBy(shard).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = spread.groupBy(shard, "_range").count().select(shard, "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(shard, "_range").orderBy(*order)) - 1
    return spread.withColumn("slot", within).join(starts, [shard, "_range"]).withColumn("slot", F.col("slot") + F.col("_start")).drop("_range", "_start")
