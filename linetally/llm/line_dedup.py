"""Removing lines that many documents repeat, by sorted line hashes.

Each long enough line becomes a narrow row: a 128-bit hash of its key, doc_id and
line number.  These rows are dealt out by ranges of (hash, doc_id) and sorted, with
the largest doc_id first, so every task meets the occurrence that stays before all
others and needs no more than a few rows at a time.  A very common line simply
fills several ranges: what a task can't know about the lines at the ends of its
range is settled afterwards, from one small row for each end.

The outcome is a compressed bitmap of kept lines for each document that loses any;
texts are neither shuffled nor written for it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.sources.storage import stored

LEAST_CHARS = 40
LEAST_DOCUMENTS = 5
SPACE = " \t\n\v\f\r"
#: Stands for a missing doc_id, which counts as the smallest.
NO_ID = -(1 << 63)
LINE = ["high", "low", "doc", "text_id", "line"]
LINES = "high long, low long, doc long, text_id long, line int"
OPEN = 0


def _identified(docs: DataFrame) -> DataFrame:
    """Rows with ``doc`` and ``text_id``, which name them in the tables here."""
    return docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), F.xxhash64("text").alias("text_id"))


def _long_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """Hash of the key, document and line number of every long line."""

    def find(batches):
        for batch in batches:
            digests, lines, counts = [], [], []
            for text in batch["text"]:
                before = len(lines)
                for k, line in enumerate((text.as_py() or "").split("\n")):
                    key = line.strip(SPACE)
                    if len(key) >= least_chars:
                        digests.append(xxhash.xxh3_128_digest(key.encode().lower()))
                        lines.append(k)
                counts.append(len(lines) - before)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            ids = [np.repeat(batch[c].to_numpy(), counts) for c in ("doc", "text_id")]
            yield pa.record_batch([pa.array(c) for c in (halves[:, 0], halves[:, 1], *ids, np.array(lines, np.int32))], names=LINE)

    return docs.select("doc", "text_id", "text").mapInArrow(find, LINES)


def _found(rows: pa.RecordBatch, documents: int | None) -> pa.RecordBatch:
    return pa.record_batch([*rows.columns, pa.array([documents] * len(rows), pa.int64())], names=[*LINE, "documents"])


class _Key:
    """One key on its way through a task: how many documents have it so far, and its lines that may still stay."""

    def __init__(self, rows: pa.RecordBatch, opens_task: bool):
        self.rows, self.opens_task = rows.slice(0, 1), opens_task
        self.largest, self.last, self.documents, self.held = rows["doc"][0].as_py(), None, 0, []

    def has(self, rows: pa.RecordBatch) -> bool:
        return all(rows[c][0] == self.rows[c][0] for c in ("high", "low"))

    def add(self, rows: pa.RecordBatch, least: int):
        doc = rows["doc"].to_numpy()
        self.documents += int(np.count_nonzero(doc[1:] != doc[:-1])) + (doc[0] != self.last)
        self.last = doc[-1]
        if self.opens_task:  # the task before may have this key too
            yield _found(rows, OPEN)
            return
        self.held.append(rows.filter(pa.array(doc != self.largest)))
        if self.documents >= least:
            yield from (_found(r, None) for r in self.held)
            self.held = []

    def summary(self) -> pa.RecordBatch:
        high, low = self.rows["high"], self.rows["low"]
        values = [high, low, pa.array([self.largest]), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int32()), pa.array([int(self.documents)])]
        return pa.record_batch(values, names=[*LINE, "documents"])


def _repeated(batches, least: int):
    """Lines to drop, from sorted rows as they come: those with ``documents`` null.

    The first and the last key of a task may go on in another one.  Lines that this leaves
    undecided have ``documents`` OPEN; and a row without a line says how many
    documents have the key here, and which is the largest.
    """
    key = None
    for batch in batches:
        if not len(batch):
            continue
        high, low, doc = (batch[c].to_numpy() for c in ("high", "low", "doc"))
        starts = np.concatenate([[0], np.flatnonzero((high[1:] != high[:-1]) | (low[1:] != low[:-1])) + 1])
        sizes = np.diff(starts, append=len(batch))
        for k in range(len(starts)) if len(starts) < 3 else (0, len(starts) - 1):
            rows = batch.slice(starts[k], sizes[k])
            if key is None or not key.has(rows):
                if key is not None and key.opens_task:
                    yield key.summary()
                key = _Key(rows, opens_task=key is None)
            yield from key.add(rows, least)
        # keys between these two begin and end in this batch
        changes = np.concatenate([[True], doc[1:] != doc[:-1]])
        changes[starts] = True
        many = np.add.reduceat(changes.astype(np.int64), starts) >= least
        many[[0, -1]] = False
        drop = np.repeat(many, sizes) & (doc != np.repeat(doc[starts], sizes))
        if drop.any():
            yield _found(batch.filter(pa.array(drop)), None)
    if key is not None:
        yield key.summary()
        yield from (_found(r, OPEN) for r in key.held)


def keep_bitmaps(docs: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Which lines stay in each row of ``docs`` (doc_id, text) that loses some: doc, text_id, keep.

    A line's key is the line without ASCII white space at its ends, A-Z folded.
    Keys of ``least_chars`` characters or more that ``least_documents`` or more
    documents hold stay in the one with the largest doc_id only.  ``doc`` is the doc_id, and
    ``text_id`` a hash of the text; ``keep`` holds a bit for each line; those beyond its end stay.
    Rows with an equal doc_id are one document; so are all rows without one, and it counts as the smallest.
    """
    lines = _long_lines(_identified(docs), least_chars)
    key = ["high", "low", F.col("doc").desc()]
    ordered = lines.repartitionByRange(*key).sortWithinPartitions(*key, "text_id", "line")
    found = stored(ordered.mapInArrow(lambda batches: _repeated(batches, least_documents), f"{LINES}, documents long"), "repeated-lines")
    # at most two rows for each task
    ends = found.where("line is null").groupBy("high", "low").agg(F.sum("documents").alias("n"), F.max("doc").alias("largest"))
    open_ = found.where((F.col("documents") == OPEN) & F.col("line").isNotNull()).join(F.broadcast(ends.where(F.col("n") >= least_documents)), ["high", "low"]).where("doc != largest")
    places = ["doc", "text_id", "line"]
    dropped = found.where("documents is null").select(places).union(open_.select(places))

    @F.udf("binary")
    def packed(lines):
        keep = np.ones(max(lines) // 8 * 8 + 8, bool)
        keep[lines] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return dropped.groupBy("doc", "text_id").agg(F.collect_set("line").alias("lines")).select("doc", "text_id", packed("lines").alias("keep"))


def without_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without the lines that ``keep_bitmaps`` drops: doc_id, n_lines, n_dropped, text.

    ``n_lines`` counts the lines before.  A null or empty text is one empty line.  Other columns are ignored.
    """

    def cut(batches):
        for batch in batches:
            texts, before, gone = [], [], []
            for text, keep in zip(batch["text"].to_pylist(), batch["keep"].to_pylist(), strict=True):
                text = text or ""
                before.append(text.count("\n") + 1)
                gone.append(0)
                if keep is not None:
                    lines = text.split("\n")
                    stays = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[: len(lines)].astype(bool)
                    stays = np.concatenate([stays, np.ones(len(lines) - len(stays), bool)])
                    text = "\n".join(line for line, stay in zip(lines, stays.tolist(), strict=True) if stay)
                    gone[-1] = len(lines) - int(stays.sum())
                texts.append(text)
            yield pa.record_batch(
                [batch["doc_id"], pa.array(before, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.string())], names=["doc_id", "n_lines", "n_dropped", "text"]
            )

    whole = _identified(docs).join(keep_bitmaps(docs, **options), ["doc", "text_id"], "left").select("doc_id", "text", "keep")
    return whole.mapInArrow(cut, f"doc_id {dict(docs.dtypes)['doc_id']}, n_lines long, n_dropped long, text string")
