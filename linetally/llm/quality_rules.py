"""Keeping documents that read more like trusted text than like the corpus.

Every n-gram of one and two words falls into one of 2**20 buckets by its hash.
Two multinomials over the buckets are compared: one from trusted documents,
one from all documents.  A document's score is the mean log-likelihood ratio
of its n-grams, so length doesn't matter, and a fixed threshold decides for
each document alone.  Counts are smoothed by the same number of n-grams on
both sides, so rare ones say little and scores mean the same in corpora of
any size.

Plain rules come first: too few words, or mostly repeated three-word runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.bucket_counts import bucket_counts
from linetally.llm.words import IS_SPACE, Piece, Words, ngrams, pieces, span_hashes, words

BUCKETS = 1 << 20
SMOOTHING = 5
#: Trusted clean documents scored above -0.14, junk mostly below -0.2, from a thousand documents to 25,000.
THRESHOLD = -0.15
#: The trusted multinomial is counted on at most so many documents, those with the smallest hashed ids.
MOST_TRUSTED = 200_000
LEAST_WORDS = 50

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LETTER_START = ((np.arange(256) & 0xC0) != 0x80) & ~IS_SPACE

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _grams(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text and bucket of every one- and two-word n-gram."""
    first, pairs = ngrams(found, 2)
    hashes = np.concatenate([found.hash, pairs]) & np.uint64(BUCKETS - 1)
    return np.concatenate([found.text, found.text[first]]), hashes.astype(np.int64)


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _within(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes told apart by text."""
    return hashes ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def measures(piece: Piece, found: Words) -> list[np.ndarray]:
    """``MEASURES`` of each text of a piece."""
    data, offsets = piece.data, piece.offsets
    texts = len(offsets) - 1
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    edge[1:] |= data == 0x0A
    edges = np.flatnonzero(edge)
    start, end = edges[:-1], edges[1:] - (data[edges[1:] - 1] == 0x0A if len(data) else 0)
    before = np.concatenate([[0], np.cumsum(~IS_SPACE[data])])
    filled = before[end] > before[start]
    start, end = start[filled], end[filled]
    line_of = np.searchsorted(offsets, start, "right") - 1
    _, first = np.unique(_within(line_of, span_hashes(data, start, end)), return_index=True)

    at, runs = ngrams(found, 3)
    _, which, count = np.unique(_within(found.text[at], runs), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(found.text) + 2, bool)
    at = at[count[which] > 1]
    for k in range(3):
        repeated[at + k] = True
    return [
        np.bincount(found.text, minlength=texts),
        _per_text(_LETTER_START[data], offsets),
        _per_text(_SYMBOL[data], offsets),
        np.bincount(line_of, minlength=texts) - np.bincount(line_of[first], minlength=texts),
        np.bincount(found.text[repeated[: len(found.text)]], minlength=texts),
    ]


def trusted_weights(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each bucket; ``trusted`` holds the doc_ids of trusted documents."""
    sample = trusted.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_TRUSTED)
    ids = docs.sparkSession.sparkContext.broadcast(np.array([r[0] for r in sample.collect()], np.int64))

    def buckets(batch):
        good = np.isin(batch["doc_id"].fill_null(0).to_numpy(), ids.value) & batch["doc_id"].is_valid().to_numpy(False)
        for piece in pieces(batch["text"]):
            text, found = _grams(words(piece))
            yield found
            yield found[good[piece.first + text]] + BUCKETS

    counts = bucket_counts(docs.select("doc_id", "text"), buckets, 2 * BUCKETS)
    corpus, target = counts[:BUCKETS], counts[BUCKETS:]
    expected = corpus * (target.sum() / max(1, corpus.sum()))
    return np.log((target + SMOOTHING) / (expected + SMOOTHING)).astype(np.float32)


def _judge(texts: pa.Array, weights: np.ndarray) -> list[np.ndarray]:
    """``MEASURES``, whether the plain rules fail, the score and the verdict of each text."""
    columns = [[np.empty(0, np.int64)] for _ in MEASURES] + [[np.empty(0)]]
    for piece in pieces(texts):
        found = words(piece)
        text, bucket = _grams(found)
        count = len(piece.offsets) - 1
        ratio = np.bincount(text, weights[bucket], count) / np.maximum(np.bincount(text, minlength=count), 1)
        for column, values in zip(columns, [*measures(piece, found), ratio], strict=True):
            column.append(values)
    *found, score = (np.concatenate(c) for c in columns)
    failed = (found[0] < LEAST_WORDS) | (100 * found[-1] > 50 * found[0])
    return [*found, failed, score, ~failed & (score >= THRESHOLD)]


def judged(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """(doc_id, the measures, base_failed, score, kept) for every row of ``docs`` (doc_id, text).

    A null or empty text has no words, scores 0 and fails the plain rules.
    Without trusted documents every score is 0, and the plain rules decide.
    Other columns are ignored.
    """
    weights = docs.sparkSession.sparkContext.broadcast(trusted_weights(docs, trusted))

    def judge(batches):
        for batch in batches:
            yield pa.record_batch([batch["doc_id"], *map(pa.array, _judge(batch["text"], weights.value))], names=["doc_id", *MEASURES, "base_failed", "score", "kept"])

    measured = ", ".join(f"{m} long" for m in MEASURES)
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {dict(docs.dtypes)['doc_id']}, {measured}, base_failed boolean, score double, kept boolean")


def good_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judged`` keeps, with all columns; each is decided where it is read."""
    weights = docs.sparkSession.sparkContext.broadcast(trusted_weights(docs, trusted))

    text = docs.columns.index("text")

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(_judge(batch.column(text), weights.value)[-1]))

    numbered = docs.toDF(*(f"column{k}" for k in range(len(docs.columns))))  # names with dots don't pass
    return numbered.mapInArrow(keep, numbered.schema).toDF(*docs.columns)
