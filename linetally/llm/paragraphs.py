"""Removing passages that documents repeat, by MinHash over paragraphs.

Paragraphs are the lines of a text with enough words.  Equal ones are one
class.  Classes whose MinHash signatures agree in a band meet in a bucket, are
compared on their whole shingle sets, and form components; all but the first
occurrence of a component can be removed.  With 16 bands of 4, two paragraphs
of similarity 0.8 share a bucket in 9,998 of 10,000 cases.

In a bucket each class is first compared with one leader, the one that meets
most others, and then once more the classes left outside the leader's component
with a leader of their own.  That connects most of a large group at a cost in
proportion to the text.  Then all classes that share a bucket but not yet a
component are compared with each other, so no pair is left out.

Equal runs of words inside longer lines, or over several lines, are found by
``shared_runs`` and added.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.components import components
from linetally.llm.jaccard_join import close, parity_sketch, shingle_sets, verified
from linetally.llm.shared_runs import repeated_runs, text_ids
from linetally.llm.words import _PLACE, Words, mix, pieces, shingles, span_hashes, words
from linetally.sources.storage import clearing, stored

LEAST_WORDS = 50
SHINGLE_WORDS = 5
PERCENT = 80
BANDS, ROWS = 16, 4
ROUNDS = 2
_FACTOR = np.random.default_rng(11).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def _passages(piece):
    """Text, first and last byte, words and 64-bit identity of each paragraph, and the words of all."""
    data, offsets = piece.data, piece.offsets
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    edge[1:] |= data == 0x0A
    edges = np.flatnonzero(edge)
    found = words(piece, fold_case=True)
    line = np.searchsorted(edges, found.start, "right") - 1
    counts = np.bincount(line, minlength=max(1, len(edges) - 1))
    long = np.flatnonzero(counts >= LEAST_WORDS)
    first = np.concatenate([[0], np.cumsum(counts)])
    inside = np.repeat(np.arange(len(long)), counts[long])
    at = np.arange(len(inside)) + np.repeat(first[long] - (np.cumsum(counts[long]) - counts[long]), counts[long])
    own = Words(inside, found.start[at], found.end[at], found.hash[at])
    begin, end = found.start[first[long]], found.end[first[long + 1] - 1]
    text = np.searchsorted(offsets, begin, "right") - 1
    return text, begin, end, counts[long], span_hashes(data, begin, end).view(np.int64), own


def _bands(own: Words, paragraphs: int) -> np.ndarray:
    """The bucket of each paragraph in each band."""
    tokens, bounds = shingles(own, SHINGLE_WORDS, paragraphs)
    out = np.zeros((paragraphs, BANDS), np.uint64)
    for k, factor in enumerate(_FACTOR):
        scrambled = tokens * factor
        scrambled ^= scrambled >> np.uint64(31)
        out[:, k // ROWS] += np.minimum.reduceat(scrambled, bounds[:-1]) * _PLACE[k % ROWS]
    return mix(out + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _occurrences(docs: DataFrame) -> DataFrame:
    """Every paragraph: doc_id, identity of the text, start and end in characters, n_words, its class, and its buckets."""

    def find(batches):
        for batch in batches:
            for piece in pieces(batch["text"]):
                text, begin, end, counts, ids, own = _passages(piece)
                if not len(text):
                    continue
                place = np.concatenate([[0], np.cumsum((piece.data & 0xC0) != 0x80)])
                bands = _bands(own, len(text))
                start = place[piece.offsets[text]]
                yield pa.record_batch(
                    [
                        batch["doc_id"].take(pa.array(piece.first + text)),
                        *(pa.array(c, pa.int64()) for c in (text_ids(piece)[text], place[begin] - start, place[end] - start, counts, ids)),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(text) + 1) * BANDS, pa.int32()), pa.array(bands.ravel())),
                    ],
                    names=["doc_id", "text_id", "start", "end", "n_words", "class", "buckets"],
                )

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, text_id long, start long, end long, n_words long, class long, buckets array<long>")


def _texts(docs: DataFrame) -> DataFrame:
    """The class and text of every paragraph, under the names of a document's columns."""

    def cut(batches):
        for batch in batches:
            for piece in pieces(batch["text"]):
                _, begin, end, _, ids, _ = _passages(piece)
                raw = piece.data.tobytes()
                texts = [raw[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
                yield pa.record_batch([pa.array(ids), pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "text"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, text string")


def _sketches(texts: DataFrame) -> DataFrame:
    """Size and parity sketch of the shingle set of each class."""

    def find(batches):
        for batch in batches:
            found = [(row, len(tokens), parity_sketch(mix(tokens))) for row, tokens in shingle_sets(batch, SHINGLE_WORDS)]
            rows, sizes, parity = zip(*found, strict=True) if found else ([], [], [])
            yield pa.record_batch(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int64()), pa.array(parity, pa.list_(pa.int64()))],
                names=["class", "size", "parity"],
            )

    return texts.mapInArrow(find, "class long, size long, parity array<long>")


def _placed(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the component of their class; a class without links is its own."""
    return rows.join(groups, "class", "left").withColumn("component", F.coalesce("component", "class"))


def _unlinked_pairs(met: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes that share a bucket of ``met`` (bucket, class, component), but no component, and may link.

    The largest component of a bucket is met by the classes outside it only, never paired with itself.
    """
    largest = met.groupBy("bucket", "component").count().groupBy("bucket").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("n")
    )
    open_ = met.join(largest.where("n > 1").drop("n"), "bucket")
    open_ = stored(open_.join(_sketches(texts.join(open_.select(F.col("class").alias("doc_id")).distinct(), "doc_id", "left_semi")), "class"), "buckets")
    one, two = (open_.select("bucket", *(F.col(c).alias(f"{c}_{s}") for c in ("class", "component", "size", "parity", "largest"))) for s in "ab")
    once = (F.col("component_b") == F.col("largest_b")) | (F.col("class_a") < F.col("class_b"))
    pairs = one.where("component_a != largest_a").join(two, "bucket").where((F.col("component_a") != F.col("component_b")) & once & close(PERCENT))
    return pairs.select(F.least("class_a", "class_b").alias("a"), F.greatest("class_a", "class_b").alias("b")).distinct()


@clearing
def repeated_paragraphs(docs: DataFrame) -> DataFrame:
    """Each paragraph of ``docs`` that repeats an earlier one, nearly or exactly; columns as below, and text_id."""
    found = stored(_occurrences(docs), "paragraphs")
    posted = stored(found.select("class", "buckets").dropDuplicates(["class"]), "classes").select("class", F.explode("buckets").alias("bucket"))
    shared = posted.groupBy("bucket").count().where("count > 1")
    met = posted.join(shared, "bucket")
    met = stored(met.join(met.groupBy("class").agg(F.sum("count").alias("meets")), "class").drop("count"), "buckets")
    texts = stored(_texts(docs).join(met.select(F.col("class").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "passages")
    waiting, links = met.withColumn("component", F.col("class")), None
    for _ in range(ROUNDS):
        leader = waiting.groupBy("bucket").agg(F.max_by(F.struct("class", "component"), F.struct("meets", F.xxhash64("bucket", "class"))).alias("leader"))
        rest = stored(waiting.join(leader, "bucket").where("component != leader.component"), "buckets")
        if links is not None and rest.isEmpty():
            break
        pairs = rest.select(F.least("class", "leader.class").alias("a"), F.greatest("class", "leader.class").alias("b")).distinct()
        new = verified(pairs, texts, SHINGLE_WORDS, PERCENT)
        links = stored(new if links is None else links.union(new), "links")
        groups = stored(components(links).select(F.col("node").alias("class"), "component"), "components")
        waiting = _placed(rest.select("bucket", "class", "meets"), groups)
    more = stored(_unlinked_pairs(_placed(met.drop("meets"), groups), texts), "pairs")
    if not more.isEmpty():
        links = links.union(verified(more, texts, SHINGLE_WORDS, PERCENT))
        groups = components(links).select(F.col("node").alias("class"), "component")
    placed = _placed(found.drop("buckets"), groups)
    first = placed.groupBy("component").agg(F.min(F.struct("doc_id", "start")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    again = ~(F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("start") == F.col("kept.start")))
    return placed.join(first, "component").where(again).select(
        "doc_id", "text_id", "start", "end", "n_words", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.start").alias("kept_start")
    )


@clearing
def repeated_passages(docs: DataFrame) -> DataFrame:
    """Each passage of ``docs`` (doc_id, text) that repeats an earlier one: nearly or exactly as a paragraph, or exactly as any run of 50 words.

    Returns doc_id, start and end (characters of the text, from 0), n_words, and
    kept_doc_id and kept_start of the occurrence that stays: the one with the
    smallest doc_id, then start.  Rows equal in both keep one another.
    Null texts and shorter passages never count.  A run inside a returned
    paragraph is left out; other passages may overlap.  Other columns are ignored.
    """
    lines = repeated_paragraphs(docs)
    runs, line = repeated_runs(docs).alias("run"), lines.alias("line")
    inside = (
        F.col("run.doc_id").eqNullSafe(F.col("line.doc_id"))
        & (F.col("run.text_id") == F.col("line.text_id"))
        & (F.col("run.start") >= F.col("line.start"))
        & (F.col("run.end") <= F.col("line.end"))
    )
    return lines.union(runs.join(line, inside, "left_anti").select(lines.columns)).drop("text_id")
