"""Plain text files read once, as parsed rows that know their line number.

``spark.read.text`` yields lines but not their numbers.  Each input split is read
in order, so the running id of its rows (``monotonically_increasing_id``)
counts its lines without gaps.  What a job needs of each line is parsed in that same
scan and stored; a table with one row per split then says how many lines stand
before each split of a file.  Whole lines are never shuffled, and a large file stays
divided across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.sources.storage import stored


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(value)`` for every line under ``path``, for jobs to which order means nothing."""
    return spark.read.text(path).select("value")


def read_numbered_lines(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = ("value",),
    parse: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> DataFrame:
    """``(file_id, line_no, *columns)`` for every line under ``path``.

    ``parse`` adds columns to the lines (file_id, file_name, arrived_at, value) and keeps
    all rows in place.  Only ``columns`` are stored.  ``file_id`` is a 64-bit hash of
    the file path, ``arrived_at`` the file's modification time, ``line_no``
    1-based in file order.
    """
    lines = spark.read.text(path).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
        "value",
    )
    rows = stored(parse(lines).select("file_id", "_split", "_row", *columns), "lines")
    splits = rows.groupBy("file_id", "_split").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("file_id").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file_id", "_split", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return rows.join(starts, ["file_id", "_split"]).select("file_id", (F.col("_row") + F.col("_shift")).alias("line_no"), *columns)
