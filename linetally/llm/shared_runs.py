"""Runs of words that stand in several places, wherever lines break.

Every run of ``RUN_WORDS`` words that two places share is found.  Of each text,
the 25-word run with the smallest hash among any 26 in a row is a *seed*; a
shared run of 50 words has the same 26 in both places, so it shares a seed.
Only the 50-word runs around repeated seeds are then compared, by 64-bit
hashes, and neighbouring repeated ones join to the whole repeated span.

Equal texts are searched once.  Case is ignored (A-Z), and so is the kind of
white space.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.llm.words import Piece, Words, ngrams, pieces, span_hashes, words
from linetally.sources.storage import clearing, stored

RUN_WORDS = 50
SEED_WORDS = 25
#: So many seeds begin in a run of ``RUN_WORDS``.
SEEDS = RUN_WORDS - SEED_WORDS + 1


def text_ids(piece: Piece) -> np.ndarray:
    """A 64-bit identity of each text of a piece."""
    return span_hashes(piece.data, piece.offsets[:-1], piece.offsets[1:]).view(np.int64)


def _characters(piece: Piece) -> np.ndarray:
    """How many characters of the piece begin before each byte."""
    return np.concatenate([[0], np.cumsum((piece.data & 0xC0) != 0x80)])


def _seeds(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """The word where each seed begins, in order, and its hash."""
    at, hashes = ngrams(found, SEED_WORDS)
    if len(at) < SEEDS:
        return at[:0], hashes[:0]
    lowest = np.lib.stride_tricks.sliding_window_view(hashes, SEEDS).argmin(1) + np.arange(len(at) - SEEDS + 1)
    within = found.text[at[: len(lowest)]] == found.text[at[SEEDS - 1 :]]
    chosen = np.unique(lowest[within])
    return at[chosen], hashes[chosen]


def _seeded(docs: DataFrame) -> DataFrame:
    """Each text of enough words: its identity, first and last character, words and seeds."""

    def find(batches):
        for batch in batches:
            for piece in pieces(batch["text"]):
                found = words(piece, fold_case=True)
                texts = len(piece.offsets) - 1
                counts = np.bincount(found.text, minlength=texts)
                long = np.flatnonzero(counts >= RUN_WORDS)
                if not len(long):
                    continue
                after = np.cumsum(counts)
                at, seeds = _seeds(found)
                # every text of enough words has a seed, and no other has
                bounds = np.concatenate([np.searchsorted(found.text[at], long), [len(at)]])
                place = _characters(piece)
                start = place[piece.offsets[long]]
                columns = (
                    text_ids(piece)[long],
                    place[found.start[after[long] - counts[long]]] - start,
                    place[found.end[after[long] - 1]] - start,
                    counts[long],
                )
                yield pa.record_batch(
                    [
                        batch["doc_id"].take(pa.array(piece.first + long)),
                        *(pa.array(c, pa.int64()) for c in columns),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(seeds.view(np.int64))),
                    ],
                    names=["doc_id", "text_id", "start", "end", "n_words", "seeds"],
                )

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, text_id long, start long, end long, n_words long, seeds array<long>")


def _identified(docs: DataFrame) -> DataFrame:
    """The identity and text of every row."""

    def name(batches):
        for batch in batches:
            ids = [text_ids(piece) for piece in pieces(batch["text"])]
            yield pa.record_batch([pa.array(np.concatenate(ids) if ids else [], pa.int64()), batch["text"]], names=["text_id", "text"])

    return docs.select("text").where("text is not null").mapInArrow(name, "text_id long, text string")


def _runs(texts: DataFrame) -> DataFrame:
    """Each run of ``RUN_WORDS`` words around a seed of ``texts`` (owner, text_id, text, seeds): first word, characters and hash."""

    def find(batches):
        for batch in batches:
            repeated = np.unique(batch["seeds"].flatten().to_numpy()).view(np.uint64)
            ids = batch["text_id"].to_numpy()
            for piece in pieces(batch["text"]):
                found = words(piece, fold_case=True)
                at, hashes = ngrams(found, SEED_WORDS)
                begins = np.zeros(len(found.text) + 1, np.int64)
                begins[at[np.isin(hashes, repeated)] + 1] = 1
                before = np.cumsum(begins)
                at, hashes = ngrams(found, RUN_WORDS)
                near = before[at + SEEDS] > before[at]
                at, hashes = at[near], hashes[near]
                text, place = found.text[at], _characters(piece)
                first = np.searchsorted(found.text, text)
                start = place[piece.offsets[text]]
                places = (at - first, place[found.start[at]] - start, place[found.end[at + RUN_WORDS - 1]] - start)
                yield pa.record_batch(
                    [batch["owner"].take(pa.array(piece.first + text)), pa.array(ids[piece.first + text]), *(pa.array(c, pa.int32()) for c in places), pa.array(hashes.view(np.int64))],
                    names=["owner", "text_id", "at", "start", "end", "run"],
                )

    kind = dict(texts.dtypes)["owner"]
    return texts.select("owner", "text_id", "text", "seeds").mapInArrow(find, f"owner {kind}, text_id long, at int, start int, end int, run long")


@clearing
def repeated_runs(docs: DataFrame) -> DataFrame:
    """Each longest span of ``docs`` (doc_id, text) all of whose 50-word runs stand in an earlier place too.

    Returns doc_id, text_id, start and end (characters of the text, from 0),
    n_words, and kept_doc_id and kept_start of the first place that holds the
    span's first 50 words.  Earlier means a smaller doc_id, then start.  A text equal
    to that of a smaller doc_id is one span; equal rows keep one another.
    """
    rows = stored(_seeded(docs), "seeds")
    owners = stored(rows.groupBy("text_id").agg(F.min(F.struct("doc_id")).alias("owner")).select("text_id", F.col("owner.doc_id").alias("owner")), "owners")
    posted = rows.dropDuplicates(["text_id"]).select("text_id", F.explode("seeds").alias("seed"))
    shared = posted.groupBy("seed").count().where("count > 1").select("seed")
    wanted = posted.join(shared, "seed").groupBy("text_id").agg(F.collect_set("seed").alias("seeds"))
    texts = _identified(docs).join(wanted.join(owners, "text_id"), "text_id").dropDuplicates(["text_id"])
    runs = stored(_runs(texts), "runs")

    place = F.struct(F.col("owner").alias("doc_id"), "text_id", "start")
    first = runs.groupBy("run").agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = runs.join(first, "run").where("text_id != kept.text_id or start != kept.start")
    # neighbours have the same difference to their rank
    ranked = again.drop("owner", "run").withColumn("span", F.col("at") - F.row_number().over(Window.partitionBy("text_id").orderBy("at")))
    spans = ranked.groupBy("text_id", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.count("*") + RUN_WORDS - 1).alias("n_words"), F.min_by("kept", "at").alias("kept")
    )
    columns = ["text_id", "start", "end", "n_words"]
    inside = spans.join(owners, "text_id").select(
        F.col("owner").alias("doc_id"), *columns, F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.start").alias("kept_start")
    )
    copies = rows.join(owners, "text_id").where(~F.col("doc_id").eqNullSafe(F.col("owner")))
    return inside.union(copies.select("doc_id", *columns, F.col("owner").alias("kept_doc_id"), F.col("start").alias("kept_start")))
