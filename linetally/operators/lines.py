"""Operators on stored lines: copies, header slots, order within a file.

Lines arrive as rows ``(file or doc id, line_no, text)``.  A row may be
stored twice; both copies are equal, so keeping any one of them is exact.

Order-dependent work (a line's rank in its document, the word carried from
one line to the next) must not put a whole document into one task: one
document may hold a large share of all lines.  These operators therefore
cut each document into blocks of ``block_size`` consecutive line numbers,
do the ordered work inside each block with a window partitioned by
``(document, block)``, and link neighbouring blocks through a per-block
summary table whose size is the number of blocks, not lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from linetally.sources.storage import stored

# Line numbers per block.  A block is the unit of ordered work in one task.
DEFAULT_BLOCK_SIZE = 1 << 13

# Text that one task orders.  Its words and pairs take about twenty times as much memory.
TASK_BYTES = 16 << 20

# Text of whole groups whose pairs one task orders and counts.  A longer group is cut into blocks.
WHOLE_BYTES = 4 << 20

# Most long groups that are told apart by name.  The driver never holds more of them.
MOST_LONG_GROUPS = 1000


def distinct_lines(df: DataFrame) -> DataFrame:
    """Keep one row per stored line.

    Rows stored twice are equal in every column (the same line key means the
    same content), so whole-row ``distinct`` keeps exactly one row per line
    key.  It plans as a hash aggregate on the row, with a partial aggregate
    before the shuffle; ``dropDuplicates`` on the key alone would carry the
    text through ``first()`` and sort every line twice.
    """
    return df.distinct()


def drop_first_line(df: DataFrame, line_no: str = "line_no") -> DataFrame:
    """Drop the header slot, line 1 of every file, whatever it holds.

    A plain predicate on the line number, so it reaches the Parquet scan.
    """
    return df.where(F.col(line_no) != 1)


def block_of(line_no: str, block_size: int) -> Column:
    """Block number of a line: its line number divided by the block size."""
    return F.floor(F.col(line_no) / F.lit(block_size)).cast("long")


def _text_bytes(df: DataFrame) -> Column:
    """Bytes of text in a row, and a few for the rest of it."""
    text = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if f.dataType == StringType()]
    return sum(text, F.lit(16)).cast("long")


def ordering_tasks(df: DataFrame, task_bytes: int | None = None) -> int:
    """Number of tasks that order ``df``: enough for each to hold about ``task_bytes`` of text, however much there is.

    By default that is ``TASK_BYTES``.
    """
    size = df.agg(F.sum(_text_bytes(df))).first()[0] or 0
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-size // (task_bytes or TASK_BYTES)))


def is_long(df: DataFrame, group: str) -> Column:
    """True for the rows of groups with more than ``WHOLE_BYTES`` of text; for all rows if very many groups are so long."""
    sizes = df.groupBy(group).agg(F.sum(_text_bytes(df)).alias("_size"))
    long = [r[0] for r in sizes.where(F.col("_size") > WHOLE_BYTES).select(group).limit(MOST_LONG_GROUPS + 1).collect()]
    if len(long) > MOST_LONG_GROUPS:
        return F.lit(True)
    return F.coalesce(F.col(group).isin([g for g in long if g is not None]), F.lit(None in long))


def _blocked(df: DataFrame, group: Sequence[str], order: str, block_size: int) -> DataFrame:
    """Hash-partition by (group, block) so each block sits in one task, and no task holds more as the table grows."""
    return df.withColumn("_blk", block_of(order, block_size)).repartition(ordering_tasks(df), *group, "_blk")


def _whole(df: DataFrame, group: Sequence[str], order: str) -> DataFrame:
    """Hash-partition by group.  Lines without number are a block of their own, as they have no place among the others."""
    return df.withColumn("_blk", F.col(order).isNull()).repartition(ordering_tasks(df, WHOLE_BYTES), *group)


def _first_copies(df: DataFrame, group: Sequence[str], order: str) -> tuple[DataFrame, Window]:
    """Sort each block by line number and keep the first copy of each line."""
    w = Window.partitionBy(*group, "_blk").orderBy(order)
    kept = (
        df.withColumn("_prev_order", F.lag(order).over(w))
        .where(F.col("_prev_order").isNull() | (F.col("_prev_order") != F.col(order)))
        .drop("_prev_order")
    )
    return kept, w


def with_sequence(
    df: DataFrame,
    group: Sequence[str],
    order: str = "line_no",
    seq: str = "seq",
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """One row per distinct (group, order) with its 1-based rank in the group.

    Ranks run 1, 2, 3 without gaps even where line numbers skip values.
    """
    group = list(group)
    kept, w = _first_copies(_blocked(df, group, order, block_size), group, order)
    whole_block = Window.partitionBy(*group, "_blk")
    ranked = kept.withColumn("_local", F.row_number().over(w)).withColumn(
        "_block_lines", F.count(F.lit(1)).over(whole_block)
    )
    blocks = ranked.where(F.col("_local") == 1).select(*group, "_blk", "_block_lines")
    before = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        *group,
        "_blk",
        F.coalesce(F.sum("_block_lines").over(before), F.lit(0)).alias("_offset"),
    )
    return (
        ranked.join(offsets, on=[*group, "_blk"], how="inner")
        .withColumn(seq, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_blk", "_local", "_block_lines", "_offset")
    )


def _neighbour_pairs(words: Column) -> Column:
    """Array of (word1, word2) structs for neighbours within one array."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.arrays_zip(
        F.slice(words, 1, n).alias("word1"),
        F.slice(words, 2, n).alias("word2"),
    )


def pairs_within(df: DataFrame, words: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per adjacent pair inside each row's word array; no shuffle."""
    return df.select(*keep, F.inline(_neighbour_pairs(F.col(words))))


def pairs_across_lines(
    df: DataFrame,
    group: Sequence[str],
    words: str | Column,
    order: str = "line_no",
    carry_empty: bool = True,
    block_size: int = DEFAULT_BLOCK_SIZE,
    whole: bool = False,
) -> DataFrame:
    """Adjacent word pairs over each group's lines in order, crossing lines.

    Within a line, word i pairs with word i+1.  Lines without words are
    skipped; otherwise the last word of the previous line with words pairs
    with the first word of this one.  With ``carry_empty=False`` an empty
    carried word (the empty word) starts no pair, which is how a blank line
    breaks the chain in the single-pass pair job.

    ``words`` is a column of word arrays or an expression over ``line`` that
    yields one; it is computed after lines were dealt out by block, so a large
    file is not cleaned by the few tasks that read it.

    ``df`` holds one row per stored line and may hold copies: they are
    removed here, in the same shuffle that orders the lines.  Returns
    ``(*group, word1, word2)``, one row per pair occurrence.

    With ``whole`` groups are not cut into blocks.  All pairs of a group then come from one
    task and can be counted there, so no group may be long (see :func:`is_long`).
    """
    group = list(group)
    words = F.col(words) if isinstance(words, str) else words
    dealt = _whole(df, group, order) if whole else _blocked(df, group, order, block_size)
    blocked = dealt.select(*group, order, "_blk", words.alias("_w"))

    def starts_pair(carried: Column) -> Column:
        ok = carried.isNotNull()
        return ok if carry_empty else ok & (carried != "")

    # Pairs inside each block: within lines, and from one line to the next.
    kept, w = _first_copies(blocked, group, order)
    lines = kept.where(F.size("_w") > 0).withColumn(
        "_carried", F.lag(F.element_at("_w", -1)).over(w)
    )
    bridge = F.when(
        starts_pair(F.col("_carried")),
        F.array(F.struct(F.col("_carried").alias("word1"), F.element_at("_w", 1).alias("word2"))),
    ).otherwise(F.array().cast("array<struct<word1:string,word2:string>>"))
    inside = lines.select(*group, F.inline(F.concat(bridge, _neighbour_pairs(F.col("_w")))))
    if whole:
        return inside

    # Pairs from the last line of one block to the first line of the next.
    # Copies of a line carry the same words, so they need no removal here.
    # Lines without words get a null ordering instead of a filter: a filter
    # would be pushed below the repartition and the two branches would no
    # longer share one shuffle.
    with_words = F.when(F.size("_w") > 0, F.col(order))
    ends = (
        blocked.groupBy(*group, "_blk")
        .agg(
            F.min_by(F.try_element_at("_w", F.lit(1)), with_words).alias("_first"),
            F.max_by(F.try_element_at("_w", F.lit(-1)), with_words).alias("_last"),
        )
        .where(F.col("_first").isNotNull() | F.col("_last").isNotNull())
    )
    by_block = Window.partitionBy(*group).orderBy("_blk")
    across = (
        ends.withColumn("_carried", F.lag("_last").over(by_block))
        .where(starts_pair(F.col("_carried")))
        .select(*group, F.col("_carried").alias("word1"), F.col("_first").alias("word2"))
    )
    return inside.unionByName(across)


def lag_in_order(df: DataFrame, order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous row in the global ``order``.

    A distributed lag without a single-task window: rows are range-partitioned
    on ``order``, lagged inside each partition, and each partition's first
    row takes the last value of the nearest earlier non-empty partition from
    a table with one row per partition.  The partition numbers are stored, since
    a second run of the same sort may draw other boundaries.
    """
    order = list(order)
    ranged = stored(df.repartitionByRange(*order).withColumn("_lag_part", F.spark_partition_id()), "lag")
    in_part = Window.partitionBy("_lag_part").orderBy(*order)
    local = ranged.withColumn(out, F.lag(value).over(in_part)).withColumn("_lag_head", F.row_number().over(in_part) == 1)
    ends = local.groupBy("_lag_part").agg(F.max_by(F.col(value), F.struct(*order)).alias("_lag_part_last"))
    before = Window.orderBy("_lag_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_lag_part", F.last("_lag_part_last").over(before).alias("_lag_before"))
    return (
        local.join(F.broadcast(carried), "_lag_part")
        .withColumn(out, F.when(F.col("_lag_head"), F.col("_lag_before")).otherwise(F.col(out)))
        .drop("_lag_part", "_lag_head", "_lag_before")
    )
