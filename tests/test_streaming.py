"""Streams and incremental runs: stopped, restarted and replayed, totals stay exact."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from linetally.plans import incremental, voting
from linetally.streaming import jobs
from tests.conftest import as_rows


def _split_table(spark, folder: str, name: str, key: str, parts: int) -> str:
    """Copy a table into ``parts`` files ordered as stored, in a new folder.

    Copies of a row are spread over different files so that they arrive in
    different micro-batches.
    """
    out = tempfile.mkdtemp(prefix="stream-src-")
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    bucketed = df.withColumn("_part", F.abs(F.xxhash64(*df.columns, F.monotonically_increasing_id())) % parts)
    staged = os.path.join(out, "staged")
    bucketed.write.partitionBy("_part").parquet(staged)
    return out


def _release(src: str, name: str, upto: int) -> None:
    """Move the first ``upto`` staged files into the watched table folder."""
    table = os.path.join(src, f"{name}.parquet")
    os.makedirs(table, exist_ok=True)
    staged = os.path.join(src, "staged")
    files = sorted(
        os.path.join(root, f) for root, _, names in os.walk(staged) for f in names if f.endswith(".parquet")
    )
    for i, path in enumerate(files[:upto]):
        target = os.path.join(table, f"part-{i:05d}.parquet")
        if not os.path.exists(target):
            shutil.copy(path, target)


def _n_staged(src: str) -> int:
    return sum(f.endswith(".parquet") for _, _, names in os.walk(os.path.join(src, "staged")) for f in names)


def test_replayed_batch_changes_nothing(spark):
    """A batch whose rows were written, in part or whole, before the stream died is written again."""
    sink = tempfile.mkdtemp(prefix="sink-") + "/totals"
    schema = jobs.VOTER_TOTAL_SCHEMA
    assert jobs.newest_totals(spark, sink, schema).count() == 0
    jobs.append_batch(spark.createDataFrame([("a", 1), ("b", 2)], schema), sink, 0)
    jobs.append_batch(spark.createDataFrame([("a", -5)], schema), sink, 1)
    jobs.append_batch(spark.createDataFrame([("a", -5), ("c", 4)], schema), sink, 1)
    got = {r.district: r.total_voters for r in jobs.newest_totals(spark, sink, schema).collect()}
    assert got == {"a": -5, "b": 2, "c": 4}


def test_incremental_runs_resume_and_ignore_repeats(spark, odd_dir):
    lines = spark.read.parquet(os.path.join(odd_dir, "poll_lines.parquet"))
    store = tempfile.mkdtemp(prefix="store-") + "/voters"
    schema = incremental.VOTERS_PER_FILE

    def merge(rows, store=store):
        return incremental.merge_new_files(rows, incremental.voters_per_file, store, schema)

    for cutoff in incremental.arrival_cutoffs(lines, 3):
        merge(lines.where(F.col("arrived_at") <= F.lit(cutoff)))
    assert merge(lines) and not merge(lines)
    got = as_rows(incremental.voters_by_district(incremental.read_merged(spark, store, schema)).collect())
    # a run that died while its pieces were put in place: each file is there whole or not at all
    broken = tempfile.mkdtemp(prefix="store-")
    for piece in sorted(glob.glob(f"{store}/*.parquet"))[::2]:
        shutil.copy(piece, broken)
    assert merge(lines, broken) and not merge(lines, broken)
    assert as_rows(incremental.voters_by_district(incremental.read_merged(spark, broken, schema)).collect()) == got
    want = as_rows(
        voting.accepted_poll_rows(lines, ("file_id", "district", "voters", "arrived_at"))
        .groupBy("district")
        .agg(
            F.sum("voters").alias("total_voters"),
            F.count(F.lit(1)).alias("n_lines"),
            F.countDistinct("file_id").alias("n_files"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .collect()
    )
    assert got == want
