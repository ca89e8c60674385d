"""Per-file checks of received CSV files: what each delivery held, and repeats.

A *file* is a ``file_id``; its content is its lines in ``line_no`` order.
Everything is computed per line and aggregated, never by assembling a file,
so a very large file stays spread across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.lines import distinct_lines
from linetally.sources.storage import stored


def file_attributes(lines: DataFrame) -> DataFrame:
    """``(file_id, file_name, arrived_at)``, one row per file.

    A whole-row ``distinct`` collapses to about one row per file inside each
    map task, so only that little reaches the per-file aggregate; picking
    the name with a string aggregate over every line would sort all lines.
    """
    per_file = lines.select("file_id", "file_name", "arrived_at").distinct()
    return per_file.groupBy("file_id").agg(
        F.min("file_name").alias("file_name"), F.min("arrived_at").alias("arrived_at")
    )


def delivery_summary(lines: DataFrame, records: DataFrame, header: str, measure: str, total: str) -> DataFrame:
    """Per file: lines, header present, accepted and rejected lines, measure total.

    ``records`` are the parsed lines (``file_id``, ``line_no``, ``value``,
    ``reason``, ``measure``) of the raw ``lines``.  Line 1 is the header
    slot: it counts as a line, and as a header when it equals ``header``.
    Counts come from a hash aggregate over narrow per-line flags; the file
    name and arrival are joined on ``file_id`` (one row per file each side).
    """
    flags = distinct_lines(
        records.select(
            "file_id",
            "line_no",
            (F.col("value") == F.lit(header)).alias("is_header"),
            measure,
            F.col("reason").isNull().alias("parsed"),
        )
    )
    data = F.col("line_no") != 1
    ok = data & F.col("parsed")
    counts = flags.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.max(F.when(~data, F.col("is_header"))), F.lit(False)).alias("has_header"),
        F.count(F.when(ok, 1)).alias("n_accepted"),
        F.count(F.when(data & ~ok, 1)).alias("n_rejected"),
        F.coalesce(F.sum(F.when(ok, F.col(measure))), F.lit(0).cast("long")).alias(total),
    )
    return counts.join(file_attributes(lines), "file_id").select(
        "file_id", "file_name", "arrived_at", "n_lines", "has_header", "n_accepted", "n_rejected", total
    )


def repeated_files(lines: DataFrame) -> DataFrame:
    """File names received under two or more file ids, and whether the copies match.

    Exact comparison without assembling any file: lines of repeated names
    are grouped by ``(file_name, line_no)``; the copies are identical when
    every such group holds one line from each copy and all its values are
    equal (smallest equals largest), and every copy has the same number of
    lines.
    """
    # one row per file; only lines of files whose name came twice are compared
    files = stored(file_attributes(lines), "files")
    twice = files.groupBy("file_name").agg(F.count("*").alias("_n")).where("_n > 1")
    files = stored(files.join(twice, "file_name", "left_semi"), "repeated-files")
    distinct = distinct_lines(lines.select("file_id", "line_no", "value").join(files, "file_id", "left_semi"))
    sizes = distinct.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
    files = files.join(sizes, "file_id")
    names = (
        files.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
            (F.min("n_lines") == F.max("n_lines")).alias("same_length"),
        )
    )
    copies = files.join(names.select("file_name", "n_files"), "file_name").select("file_id", "file_name", "n_files")
    per_line = (
        distinct.join(copies, "file_id")
        .groupBy("file_name", "line_no")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.first("n_files").alias("n_files"),
            (F.min("value") == F.max("value")).alias("same_value"),
        )
    )
    mismatched = (
        per_line.where((F.col("copies") != F.col("n_files")) | ~F.col("same_value"))
        .select("file_name")
        .distinct()
        .withColumn("_mismatch", F.lit(True))
    )
    return names.join(mismatched, "file_name", "left").select(
        "file_name",
        "n_files",
        "first_arrived_at",
        "last_arrived_at",
        (F.col("same_length") & F.col("_mismatch").isNull()).alias("identical"),
    )
