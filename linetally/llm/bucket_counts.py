"""Count tables of a fixed size, added up over any number of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK = 1 << 14


def bucket_counts(
    df: DataFrame, buckets_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], size: int
) -> np.ndarray:
    """How often each bucket number below ``size`` occurs over all rows of ``df``.

    ``buckets_of`` yields arrays of bucket numbers for a batch.  Each task adds
    up its own rows, a second stage adds the tasks' tables block by block, and
    only ``size`` numbers reach the driver, whatever the input.
    """

    def count(batches):
        total, waiting, held = np.zeros(size, np.int64), [], 0
        for batch in batches:
            for found in buckets_of(batch):
                waiting.append(found)
                held += len(found)
                if held > size:
                    total += np.bincount(np.concatenate(waiting), minlength=size)
                    waiting, held = [], 0
        if waiting:
            total += np.bincount(np.concatenate(waiting), minlength=size)
        if total.any():
            yield _blocks({i: total[i * BLOCK : (i + 1) * BLOCK].astype(np.uint32) for i in range(-(-size // BLOCK))})

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch["block"].to_pylist(), batch["counts"], strict=True):
                new = np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
                sums[i] = sums[i] + new if i in sums else new
        if sums:
            yield _blocks(sums)

    schema = "block int, counts binary"
    total = np.zeros(size, np.int64)
    for row in df.mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect():
        total[row["block"] * BLOCK :][:BLOCK] += np.frombuffer(row["counts"], np.int64)
    return total


def _blocks(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(list(counts), pa.int32()), pa.array([c.tobytes() for c in counts.values()], pa.binary())],
        names=["block", "counts"],
    )
