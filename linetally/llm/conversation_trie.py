"""Totals over the tree of shared conversation beginnings.

Each distinct beginning of a conversation is a node: conversations that start with
the same turns share the nodes of these turns.  What a subtree adds up to (its leaves,
and the tokens that need no second pass when beginnings are shared) is found by
depth bands.  Levels of the tree are cut into bands of ``BAND``.  A node adds its own
numbers to its ancestors within its band only, so it turns into ``BAND`` rows at most.
The sums below the nodes where bands meet are completed first: these nodes
form a tree of their own, ``BAND`` times less deep, which is added up in the same way.  So the
number of steps grows with the logarithm of the longest conversation.

Nothing here needs a whole conversation, or all conversations of a node, in
one task: turns are numbered over sorted ranges, and grouped by conversation and band.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.mixture import word_count
from linetally.sources.storage import clearing, stored

BAND = 16
ROOT = b"\0"
#: Members of a node that are written into one row before they are hashed.
MEMBERS = 1000


def numbered_turns(turns: DataFrame, *order: str) -> DataFrame:
    """``turns`` with ``at``, which counts those of each conv_id (a number) from 1 in the given order.

    Rows are sorted over any number of tasks; a long conversation may fill several.
    Rows without conv_id belong to no conversation and are left out.
    """
    spark = turns.sparkSession

    def count(batches):
        part, last, seen = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not len(batch):
                continue
            ids = batch["conv_id"].to_numpy()
            starts = np.concatenate([[0], np.flatnonzero(ids[1:] != ids[:-1]) + 1])
            sizes = np.diff(starts, append=len(ids))
            at = np.arange(1, len(ids) + 1) - np.repeat(starts, sizes)
            if ids[0] == last:
                at[: sizes[0]] += seen
            last, seen = ids[-1], int(at[-1])
            yield pa.record_batch([*batch.columns, pa.array(at, pa.int64()), pa.repeat(pa.scalar(part, pa.int32()), len(ids))], names=[*batch.schema.names, "at", "_part"])

    ordered = turns.where("conv_id is not null").repartitionByRange("conv_id", *order).sortWithinPartitions("conv_id", *order)
    schema = ", ".join(f"`{c}` {kind}" for c, kind in turns.dtypes)
    found = stored(ordered.mapInArrow(count, f"{schema}, at long, _part int"), "turns")
    # one row for each task
    ends = found.groupBy("_part").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "at")).alias("last")).orderBy("_part").collect()
    before, last, seen = [], None, 0
    for part in ends:
        more = seen if part["first"] == last else 0
        if more:
            before.append((part["_part"], last, more))
        seen = part["last"]["at"] + (more if part["last"]["conv_id"] == last else 0)
        last = part["last"]["conv_id"]
    before = spark.createDataFrame(before, "_part int, conv_id long, _more long")
    return found.join(F.broadcast(before), ["_part", "conv_id"], "left").withColumn("at", F.col("at") + F.coalesce("_more", F.lit(0))).select(*turns.columns, "at")


def _digest(data: Column) -> Column:
    return F.substring(F.unhex(F.sha2(data, 256)), 1, 16)


def _bands(turns: DataFrame, height: int) -> list[DataFrame]:
    """Nodes of each tree, the deepest first: conv_id, at, words, and ``path``, the ids from the band's top to the node.

    ``turns`` has conv_id, at, key and words.  In the next tree, a turn is a whole band of this one.
    """
    band = F.floor((F.col("at") - 1) / BAND).alias("band")
    # at most BAND turns
    bands = turns.groupBy("conv_id", band).agg(F.sort_array(F.collect_list(F.struct("at", "key", "words"))).alias("turns"))
    top, upper = F.lit(ROOT), []
    if height > BAND:
        bands = stored(bands, "bands")
        whole = F.aggregate("turns", F.lit(b""), lambda all_, turn: F.concat(all_, turn["key"]))
        upper = _bands(bands.select("conv_id", (F.col("band") + 1).alias("at"), _digest(whole).alias("key"), F.lit(0).cast("long").alias("words")), -(-height // BAND))
        met = upper[0].select("conv_id", (F.col("at") - 1).alias("band"), F.element_at("path", -2).alias("top"), F.element_at("path", -1).alias("bottom"))
        bands, top = bands.join(met, ["conv_id", "band"]), F.col("top")
    path = F.aggregate("turns", F.array(top).cast("array<binary>"), lambda ids, turn: F.array_append(ids, _digest(F.concat(F.element_at(ids, -1), turn["key"]))))
    bands = bands.withColumn("path", path)
    if upper:  # the last node of a full band is the top of the next
        bands = bands.withColumn("path", F.when(F.size("turns") == BAND, F.array_append(F.slice("path", 1, BAND), F.col("bottom"))).otherwise(F.col("path")))
    nodes = bands.select("conv_id", "path", F.posexplode("turns").alias("k", "turn"))
    return [nodes.select("conv_id", "turn.at", "turn.words", F.slice("path", 1, F.col("k") + 2).alias("path")), *upper]


def _subtrees(nodes: DataFrame, upper: list[DataFrame]) -> DataFrame:
    """Sums over the subtree of each node (path, n_leaves, saved_tokens), by id; and its children."""
    sums = [F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")]
    if upper:
        inside = nodes.where(F.size("path") > 1).groupBy(F.element_at("path", 1).alias("id")).agg(*sums)
        paths = upper[0].select(F.element_at("path", -1).alias("id"), "path").distinct()
        below = _subtrees(stored(paths.join(inside, "id").drop("id"), "tops"), upper[1:]).where(F.col("id") != F.lit(ROOT))
        below = below.select("id", F.col("n_leaves").alias("_leaves"), F.col("saved_tokens").alias("_saved"))
        nodes = nodes.withColumn("id", F.element_at("path", -1)).join(below, "id", "left").select(
            "path",
            (F.col("n_leaves") + F.coalesce("_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("_saved", F.lit(0))).alias("saved_tokens"),
        )
    given = nodes.select("n_leaves", "saved_tokens", F.size("path").alias("n"), F.posexplode("path").alias("k", "id"))
    # the top of a band has what lies below already, but for the root
    counted = (F.col("k") > 0) | (F.col("id") == F.lit(ROOT))
    sums = [F.sum(F.when(counted, F.col(c)).otherwise(0)).alias(c) for c in ("n_leaves", "saved_tokens")]
    return given.groupBy("id").agg(*sums, F.count_if(F.col("k") == F.col("n") - 2).alias("n_children"))


def _member_hashes(ends: DataFrame) -> DataFrame:
    """For each id of ``ends`` (conv_id, id): n_ends, and the SHA-256 of its conv_ids in order, joined by commas.

    Members are written into longer pieces where they are sorted; then the pieces of a
    node are hashed as they pass, never held together.
    """

    def join(batches):
        for batch in batches:
            ids, convs = batch["id"].to_pylist(), batch["conv_id"].to_pylist()
            out = []
            for (id_, _), run in groupby(enumerate(ids), lambda x: (x[1], x[0] // MEMBERS)):
                rows = [k for k, _ in run]
                out.append((id_, convs[rows[0]], len(rows), ",".join(map(str, convs[rows[0] : rows[-1] + 1]))))
            columns = zip(*out, strict=True) if out else [[]] * 4
            kinds = pa.binary(), pa.int64(), pa.int64(), pa.string()
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["id", "first", "n", "members"])

    def digest(batches):
        last, n, hash_ = None, 0, None

        def out(rows):
            ids, counts, hashes = zip(*rows, strict=True) if rows else ([], [], [])
            return pa.record_batch([pa.array(ids, pa.binary()), pa.array(counts, pa.int64()), pa.array(hashes, pa.string())], names=["id", "n_ends", "ends_sha256"])

        for batch in batches:
            done = []
            for id_, more, members in zip(*(batch[c].to_pylist() for c in ("id", "n", "members")), strict=True):
                if id_ == last:
                    hash_.update(b",")
                else:
                    if last is not None:
                        done.append((last, n, hash_.hexdigest()))
                    last, n, hash_ = id_, 0, hashlib.sha256()
                n += more
                hash_.update(members.encode())
            yield out(done)
        if last is not None:
            yield out([(last, n, hash_.hexdigest())])

    pieces = ends.repartitionByRange("conv_id").sortWithinPartitions("id", "conv_id").select("id", "conv_id").mapInArrow(join, "id binary, first long, n long, members string")
    return pieces.repartition("id").sortWithinPartitions("id", "first").mapInArrow(digest, "id binary, n_ends long, ends_sha256 string")


@clearing
def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) may name more, which have no turns.  Turns go by ``turn``, null first;
    equal ones keep an order of their own.  A null role or text is empty.  Rows without conv_id
    are left out, and other columns are ignored.  Without any conversation there are no rows.

    Returns conv_id (the smallest member), depth (turns), parent_conv_id (null for the root, which has no turn),
    n_convs, n_children, n_leaves, saved_tokens and ends_sha256.  Leaves and saved tokens include
    the node itself.  It saves the words of its last turn for each member but one.  ``ends_sha256`` is
    taken over the conv_ids of members without further turns, in order and joined by commas.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = _digest(F.encode(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), "UTF-8"))
    narrow = turns.select("conv_id", "turn", key.alias("key"), word_count(text).alias("words"))
    placed = numbered_turns(narrow, "turn", "key").drop("turn")
    height = placed.agg(F.max("at")).first()[0] or 0
    places, *upper = _bands(placed, height)
    places = stored(places, "places")

    ends = places.groupBy("conv_id").agg(F.max(F.struct("at", F.element_at("path", -1).alias("id"))).alias("end")).select("conv_id", "end.id")
    if conversations is not None:
        silent = conversations.select("conv_id").where("conv_id is not null").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.union(silent.select("conv_id", F.lit(ROOT)))
    ends = stored(ends, "ends")

    members = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    root = ends.agg(*members).where("n_convs > 0").select(F.array(F.lit(ROOT)).alias("path"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"), "conv_id", "n_convs")
    nodes = places.groupBy("path", F.col("at").alias("depth"), "words").agg(*members).union(root).withColumn("id", F.element_at("path", -1))
    nodes = nodes.join(_member_hashes(ends), "id", "left").select(
        "id",
        "path",
        "conv_id",
        "depth",
        "n_convs",
        (F.col("n_convs") == F.coalesce("n_ends", F.lit(0))).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
    nodes = stored(nodes, "nodes")
    parents = nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.select("id", "conv_id", "depth", F.try_element_at("path", F.lit(-2)).alias("parent"), "n_convs", "ends_sha256")
    return found.join(_subtrees(nodes.select("path", "n_leaves", "saved_tokens"), upper), "id").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
