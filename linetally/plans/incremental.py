"""Stored totals updated by scheduled batch runs over newly arrived files.

The store is one Parquet table: for every file merged so far, its totals per key.  A
run finds the files that the table does not hold yet, sums up their lines only and
appends the result; the totals per key are sums over this table, which is as small
as the results of all files together.

All rows of a file are appended in one piece, which Spark's committer puts in place whole
or not at all.  A run that died half-way has therefore merged some files and
not others, and the next run goes on with the rest.  A repeated run finds no new
files and adds nothing.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.records import LINE_KEY, accepted_count, aggregate_accepted, poll_data, tax_data
from linetally.sources import storage
from linetally.sources.tables import POLL_LINES, TAX_LINES, read_table


def read_merged(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """Totals per file and key of all files merged into ``store`` (none before its first run)."""
    return spark.read.schema(schema).parquet(store) if storage.exists(spark, store) else spark.createDataFrame([], schema)


def merge_new_files(lines: DataFrame, totals_per_file: Callable[[DataFrame], DataFrame], store: str, schema: str) -> bool:
    """Add the files of ``lines`` that ``store`` does not hold yet; False if there are none.

    ``totals_per_file`` sums up the lines of new files only.  The range of their numbers
    reaches the scan, so lines of earlier files are skipped where files are stored in
    order.  A file without totals is noted with null keys.
    """
    merged = read_merged(lines.sparkSession, store, schema).select("file_id").distinct()
    new_files = storage.stored(lines.select("file_id").distinct().join(merged, "file_id", "left_anti"), "new-files")
    first, last = new_files.agg(F.min("file_id"), F.max("file_id")).first()
    if first is None:
        return False
    new_lines = lines.where(F.col("file_id").between(first, last)).join(new_files, "file_id", "left_semi")
    added = new_files.join(totals_per_file(new_lines), "file_id", "left").select(*read_merged(lines.sparkSession, store, schema).columns)
    added.repartition("file_id").write.option("maxRecordsPerFile", 0).mode("append").parquet(store)
    return True


def merge_by_arrival(lines: DataFrame, totals_per_file: Callable, store: str, schema: str, n_runs: int) -> DataFrame:
    """Merge ``lines`` in ``n_runs`` runs, each taking the files that arrived by then; return the store's rows.

    The last run takes everything and is then repeated, which changes nothing.
    """
    for cutoff in [*arrival_cutoffs(lines, n_runs), None, None]:
        arrived = lines if cutoff is None else lines.where(F.col("arrived_at") <= F.lit(cutoff))
        merge_new_files(arrived, totals_per_file, store, schema)
    return read_merged(lines.sparkSession, store, schema)


def arrival_cutoffs(lines: DataFrame, n_runs: int) -> list[datetime.datetime]:
    """``n_runs - 1`` arrival times splitting the files into runs of similar size.

    Approximate quantiles of ``arrived_at``: a few numbers reach the driver,
    never rows.
    """
    probs = [i / n_runs for i in range(1, n_runs)]
    secs = lines.select(F.unix_micros("arrived_at").cast("double").alias("t")).approxQuantile("t", probs, 0.01)
    return [datetime.datetime.fromtimestamp(int(s) / 1e6, tz=datetime.timezone.utc) for s in sorted(set(secs))]


def _accepted_arrival() -> Column:
    return F.max(F.when(F.col("reason").isNull(), F.col("arrived_at"))).alias("last_arrived_at")


# --- polling totals ---------------------------------------------------------------

VOTERS_PER_FILE = "file_id bigint, district string, total_voters bigint, n_lines bigint, last_arrived_at timestamp"


def voters_per_file(lines: DataFrame) -> DataFrame:
    """Voters, accepted lines and arrival per file and district."""
    rows = poll_data(lines, (*LINE_KEY, "district", "voters", "arrived_at", "reason"))
    return aggregate_accepted(
        rows, ["file_id", "district"], F.sum("voters").alias("total_voters"), accepted_count().alias("n_lines"), _accepted_arrival()
    )


def voters_by_district(merged: DataFrame) -> DataFrame:
    """District totals over all merged files."""
    return merged.where("n_lines > 0").groupBy("district").agg(
        F.sum("total_voters").alias("total_voters"),
        F.sum("n_lines").alias("n_lines"),
        F.count("*").alias("n_files"),
        F.max("last_arrived_at").alias("last_arrived_at"),
    )


def voters_by_district_incremental(spark: SparkSession, folder: str, n_runs: int = 4) -> DataFrame:
    """District totals built by scheduled runs over newly arrived files."""
    store = storage.fresh_folder(spark, "voters_by_district_incremental")
    return voters_by_district(merge_by_arrival(read_table(spark, folder, POLL_LINES), voters_per_file, store, VOTERS_PER_FILE, n_runs))


# --- tax totals ----------------------------------------------------------------------

TAX_PER_FILE = "file_id bigint, state string, category string, n_rows bigint, total_amount bigint, last_arrived_at timestamp"


def tax_per_file(lines: DataFrame) -> DataFrame:
    """Accepted lines, whole amounts and arrival per file, state and category."""
    rows = tax_data(lines, (*LINE_KEY, "state", "category", "amount", "arrived_at", "reason"))
    return aggregate_accepted(
        rows, ["file_id", "state", "category"], accepted_count().alias("n_rows"), F.sum("amount").alias("total_amount"), _accepted_arrival()
    )


def tax_totals(merged: DataFrame) -> DataFrame:
    """Totals per state and category over all merged files."""
    return merged.where("n_rows > 0").groupBy("state", "category").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("total_amount").alias("total_amount"), F.max("last_arrived_at").alias("last_arrived_at")
    )


def tax_totals_upsert(spark: SparkSession, folder: str, n_runs: int = 4) -> DataFrame:
    """Tax totals per (state, category) merged batch by batch as files arrive."""
    store = storage.fresh_folder(spark, "tax_totals_upsert")
    return tax_totals(merge_by_arrival(read_table(spark, folder, TAX_LINES), tax_per_file, store, TAX_PER_FILE, n_runs))
