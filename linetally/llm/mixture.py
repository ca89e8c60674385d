"""Mixing sources to target weights, in whole blocks of words.

Every source gets a target number of words.  Sainte-Laguë apportionment turns
the targets into whole numbers of equal blocks, first for the sources, then
for the shards of each source.  Within a shard, documents in a seeded order
form one stream of words, and its first blocks are taken until the shard's
quota is met, after whole passes where the quota exceeds the shard.  Of the
document at which the quota ends, only some words count; the mix itself takes it
whole or leaves it.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.sources.storage import stored

MOST_SOURCES = 1_000_000
BLOCK_WORDS = 256
SHARD_WORDS = 1_000_000
MOST_SHARDS = 4096


def apportion(shares: list[float], seats: int) -> list[int]:
    """Whole seats by highest quotients ``share / (2 * seats so far + 1)``; ties go to the first."""
    total = sum(shares)
    if total <= 0:
        return [0] * len(shares)
    # rounding at the common divisor is exact but for a few seats
    given = [int(s * seats / total + 0.5) for s in shares]
    over = sum(given) - seats
    if over < 0:
        queue = [(-s / (2 * g + 1), i) for i, (s, g) in enumerate(zip(shares, given, strict=True)) if s > 0]
    else:
        queue = [(s / (2 * g - 1), -i) for i, (s, g) in enumerate(zip(shares, given, strict=True)) if g]
    heapq.heapify(queue)
    for _ in range(abs(over)):
        _, i = heapq.heappop(queue)
        i, step = (i, 1) if over < 0 else (-i, -1)
        given[i] += step
        if step > 0:
            heapq.heappush(queue, (-shares[i] / (2 * given[i] + 1), i))
        elif given[i]:
            heapq.heappush(queue, (shares[i] / (2 * given[i] - 1), -i))
    return given


def targets(sizes: list[int], weights: list[float], budget: float, most: float) -> list[float]:
    """Share ``budget`` times all words by weight; no source gets over ``most`` times its own.

    What a source can't take is shared again among the others.
    """
    found, left = [0.0] * len(sizes), budget * sum(sizes)
    open_ = [i for i, size in enumerate(sizes) if size]
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > most * sizes[i]]
        for i in full or open_:
            found[i] = most * sizes[i] if full else left * weights[i] / total
        left -= sum(found[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return found


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixed(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), budget: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How many words of each row the mix takes: ``row`` (the input row), source_size, target, taken.

    ``docs`` has doc_id, source and size (words).  Sources in code point order,
    null last, weigh ``weights`` in turn.  Rows equal in doc_id and size are
    treated alike, so where a quota ends at such rows it is met to within them.
    Rows of no words are never taken.  ``docs`` is read twice.
    """
    spark = docs.sparkSession
    row = docs.select(F.struct("*").alias("row"), F.xxhash64(F.lit(seed), "doc_id", "size").alias("key"), "source", "size")
    sizes_only = stored(row.select("source", "key", "size"), "sizes")
    totals = sizes_only.groupBy("source").agg(F.sum("size").alias("n")).orderBy(F.col("source").asc_nulls_last()).limit(MOST_SOURCES + 1).collect()
    if len(totals) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources: mix by a coarser column")
    sizes = [t["n"] for t in totals]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], budget, most)
    block = max(1, min(BLOCK_WORDS, int(min((w for w in wanted if w), default=0)) // 64))
    quotas = apportion(wanted, round(sum(wanted) / block))
    shards = [max(1, min(MOST_SHARDS, -(-n // SHARD_WORDS))) for n in sizes]
    source = spark.createDataFrame(
        [(t["source"], i, n, float(w), k) for i, (t, n, w, k) in enumerate(zip(totals, sizes, wanted, shards, strict=True))],
        "source string, place int, source_size long, target double, shards int",
    )
    # one row per source, at most MOST_SOURCES of them
    def in_shards(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(source), rows["source"].eqNullSafe(source["source"])).drop("source").withColumn("shard", F.pmod("key", "shards"))

    placed = in_shards(sizes_only)

    # at most MOST_SHARDS per source, and no more than one for each SHARD_WORDS
    by_source: dict[int, list] = {}
    for cell in placed.groupBy("place", "shard").agg(F.sum("size").alias("n")).orderBy("place", "shard").collect():
        by_source.setdefault(cell["place"], []).append(cell)
    cells = []
    for place, own in by_source.items():
        for cell, quota in zip(own, apportion([c["n"] for c in own], quotas[place]), strict=True):
            take = min(quota * block, int(most * cell["n"]))
            passes, rest = divmod(take, cell["n"]) if cell["n"] else (0, 0)
            cells.append((place, cell["shard"], passes, rest))
    cells = spark.createDataFrame(cells, "place int, shard long, passes long, rest long")

    order = Window.partitionBy("place", "shard").orderBy("key", "size")
    stream = placed.select("place", "shard", "key", "size").withColumn("end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    last = (
        stream.join(F.broadcast(cells), ["place", "shard"])
        .where("end >= rest and end - size < rest")
        .groupBy("place", "shard")
        .agg(F.min(F.struct("key", (F.col("rest") - F.col("end") + F.col("size")).alias("part"))).alias("last"))
    )
    ends = cells.join(last, ["place", "shard"], "left").select("place", "shard", "passes", F.col("last.key").alias("last"), F.col("last.part").alias("part"))
    part = F.when(F.col("key") < F.col("last"), F.col("size")).when(F.col("key") == F.col("last"), F.least("part", "size")).otherwise(0)
    return in_shards(row).join(F.broadcast(ends), ["place", "shard"]).select(
        "row", "source_size", "target", (F.col("passes") * F.col("size") + part).alias("taken")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: whole texts, again for each repeat.

    The document at which a shard's quota ends is taken once more if the quota
    covers half of it or more, and left otherwise.  Rows without words are never taken; a null
    source is a source of its own; equal rows are taken alike.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("document"))
    taken = mixed(sized, **options).select("row.document", F.round(F.try_divide("taken", "row.size")).cast("int").alias("times"))
    return taken.where("times > 0").select("document", F.explode(F.sequence(F.lit(1), "times"))).select("document.*")
