"""Exact similarity join of documents on word shingles, by adaptive prefixes.

Two documents link when their sets of distinct shingles have a Jaccard
similarity of at least ``percent`` / 100.  Shingles are ordered from rare to
frequent.  Documents with enough in common then share a shingle among the
first few of each, the *prefix*.  Where a document's prefix holds frequent
shingles, it is lengthened by one to three more, and its partners must share
that many more shingles before they are verified.

The plan, all of it linear in the text but for pairs that nearly link:

1. count shingles in a table of fixed size, which gives the order;
2. per document, write its prefix and two parity sketches of its set: a short one
   that goes along with every prefix shingle, unless the set is too large for it to
   tell, and a wide one for the pairs that are left;
3. collapse equal sets into classes, so copies are joined once;
4. link each class to the most central class that shares a prefix shingle,
   which already connects most of a large group of near copies;
5. join the remaining classes of different components on prefix shingles,
   keep pairs with enough matches, and verify those on the whole sets.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.components import components
from linetally.llm.bucket_counts import bucket_counts
from linetally.llm.words import mix, pieces, shingles, words
from linetally.sources.storage import clearing, stored

SKETCH_BITS = 20
PARITY_WORDS = 4
#: Words of the sketch that goes along with prefix shingles.
POSTED_WORDS = 8
LONGEST = 4
#: Rows of the prefix join that verifying one pair is worth.
VERIFY_COST = 20


def shingle_sets(batch: pa.RecordBatch, n: int):
    """(row, sorted distinct shingle hashes) for each text of a batch; A-Z are folded."""
    for piece in pieces(batch["text"]):
        found, bounds = shingles(words(piece, fold_case=True), n, len(piece.offsets) - 1)
        for k in range(len(bounds) - 1):
            yield piece.first + k, np.unique(found[bounds[k] : bounds[k + 1]])


def parity_sketch(spread: np.ndarray, words: int = PARITY_WORDS) -> np.ndarray:
    """Whether an odd number of the mixed hashes falls on each bit; two sets differ in at least as many members as bits.

    A sketch of half as many ``words``, a power of two, is one half XOR the other.
    """
    flips = np.bincount((spread & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def wide_sketch(spread: np.ndarray) -> np.ndarray:
    """A parity sketch with a bit or two for each member, so large sets are told apart as well as small ones."""
    return parity_sketch(spread, max(POSTED_WORDS, 1 << (len(spread) // 64).bit_length()))


def posted_sketch(wide: np.ndarray, size: int, percent: int) -> np.ndarray | None:
    """The short sketch of a set; None for one so large that even unrelated sets would pass it."""
    if 2 * size * (100 - percent) >= 32 * POSTED_WORDS * (100 + percent):
        return None
    return np.bitwise_xor.reduce(wide.reshape(-1, POSTED_WORDS))


def _features(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: size and identity of its set, short and wide parity sketch, prefix in order, and matches asked for."""
    mask = np.uint64((1 << SKETCH_BITS) - 1)

    def buckets(batch):
        for piece in pieces(batch["text"]):
            yield (shingles(words(piece, fold_case=True), n, len(piece.offsets) - 1)[0] & mask).astype(np.int64)

    seen = bucket_counts(docs.select("text"), buckets, 1 << SKETCH_BITS)
    usual = seen.mean()
    table = docs.sparkSession.sparkContext.broadcast(np.minimum(seen, (1 << 32) - 1).astype(np.uint32))

    def features(batches):
        frequency = table.value
        for batch in batches:
            out = []
            for row, tokens in shingle_sets(batch, n):
                size = len(tokens)
                if not size:
                    out.append((row, 0, 0, 0, None, [], [], 1))
                    continue
                counts = frequency[tokens & mask]
                least = -(-percent * size // 100)
                most = min(size, size - least + LONGEST)
                head = np.argpartition(counts, most - 1)[:most] if most < size else np.arange(size)
                limit = counts[head].max()
                head = np.flatnonzero(counts <= limit)
                head = head[np.lexsort((tokens[head], counts[head]))][:most]
                partners = np.cumsum(np.maximum(counts[head] - usual, 0))
                matches = np.arange(1, min(LONGEST, least) + 1)
                cost = partners[size - least + matches - 1] * (1 + VERIFY_COST / matches)
                asked = int(matches[np.argmin(cost)])
                spread = mix(tokens)
                ids = np.array([tokens.sum(), spread.sum()], np.uint64).view(np.int64)
                wide = wide_sketch(spread)
                parity = posted_sketch(wide, size, percent)
                out.append((row, size, ids[0], ids[1], parity, wide, tokens[head[: size - least + asked]].view(np.int64), asked))
            rows, sizes, one, two, parity, wide, prefix, asked = zip(*out, strict=True) if out else [[]] * 8
            yield pa.record_batch(
                [
                    batch["doc_id"].take(pa.array(rows, pa.int64())),
                    pa.array(sizes, pa.int64()),
                    pa.array(one, pa.int64()),
                    pa.array(two, pa.int64()),
                    *(pa.array(c, pa.list_(pa.int64())) for c in (parity, wide, prefix)),
                    pa.array(asked, pa.int32()),
                ],
                names=["doc_id", "n_shingles", "set1", "set2", "parity", "wide", "prefix", "asked"],
            )

    schema = "doc_id long, n_shingles long, set1 long, set2 long, parity array<long>, wide array<long>, prefix array<long>, asked int"
    return docs.select("doc_id", "text").mapInArrow(features, schema)


def similar(size_a: Column, size_b: Column, percent: int) -> Column:
    """Whether the sizes of two sets allow the similarity at all."""
    return 100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b)


def most_different(size_a: Column, size_b: Column, percent: int) -> Column:
    """Members that two sets of these sizes may have alone and still link."""
    return F.floor((100 - percent) * (size_a + size_b) / (100 + percent))


def close(percent: int, *more: Column, words: int = PARITY_WORDS) -> Column:
    """Sizes and parity sketches of two sides, a and b, don't rule a link out; a missing sketch rules nothing out."""
    sizes = F.col("size_a"), F.col("size_b")
    apart = sum(F.bit_count(F.col("parity_a")[k].bitwiseXOR(F.col("parity_b")[k])) for k in range(words))
    return similar(*sizes, percent) & reduce(Column.__and__, more, F.lit(True)) & (F.coalesce(apart, F.lit(0)) <= most_different(*sizes, percent))


def _plausible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that the wide sketches in ``sketches`` (id, size, wide) don't rule out."""
    one, two = (sketches.select(F.col("id").alias(s), *(F.col(c).alias(f"{c}_{s}") for c in ("size", "wide"))) for s in "ab")
    # similar sets have equally many words, or one has twice as many
    words = F.least(F.size("wide_a"), F.size("wide_b"))

    def folded(wide, k):
        return wide[k].bitwiseXOR(F.when(F.size(wide) > words, wide[k + words]).otherwise(0))

    differ = F.transform(F.sequence(F.lit(0), words - 1), lambda k: F.bit_count(folded(F.col("wide_a"), k).bitwiseXOR(folded(F.col("wide_b"), k))))
    apart = F.aggregate(differ, F.lit(0), lambda total, n: total + n)
    return pairs.join(one, "a").join(two, "b").where(apart <= most_different(F.col("size_a"), F.col("size_b"), percent)).select("a", "b")


@clearing
def verified(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) of doc_ids whose whole shingle sets are similar enough.

    A doc_id with several texts links when any of them does.
    """

    def sets(batches):
        for batch in batches:
            found = [(row, tokens.tobytes()) for row, tokens in shingle_sets(batch, n)]
            rows, tokens = zip(*found, strict=True) if found else ([], [])
            yield pa.record_batch([batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(tokens, pa.binary())], names=["id", "tokens"])

    def compare(batches):
        for batch in batches:
            keep = []
            for one, two in zip(batch["left"], batch["right"], strict=True):
                one, two = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, two))
                both = np.concatenate([one, two])
                both.sort()
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(shared > 0 and 100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    members = stored(docs.select("doc_id", "text").join(named, "doc_id", "left_semi").mapInArrow(sets, "id long, tokens binary"), "sets")
    left = members.select(F.col("id").alias("a"), F.col("tokens").alias("left"))
    right = members.select(F.col("id").alias("b"), F.col("tokens").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long").distinct()


@clearing
def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links reach, the document
    itself included.  Texts without words, or null, have no shingles and link
    with nothing.  A text of fewer words than a shingle is one shingle.  Rows
    with an equal doc_id are one document with all their links; a row without
    doc_id links with nothing and has no component.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    rows = stored(_features(docs, shingle_words, percent), "sets")
    same = ["n_shingles", "set1", "set2"]
    some = rows.where("n_shingles > 0 and doc_id is not null")
    first = some.groupBy(*same).agg(F.min("doc_id").alias("class"))
    copies = some.select("doc_id", *same).join(first, same).where("doc_id != class").select(F.col("doc_id").alias("a"), F.col("class").alias("b"))
    classes = some.join(first.select(F.col("class").alias("doc_id"), *same), ["doc_id", *same], "left_semi").dropDuplicates(["doc_id", *same])

    posted = classes.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "asked", F.posexplode("prefix").alias("at", "token"))
    shared = posted.groupBy("token").agg(F.count("*").alias("n"), F.min(F.struct("at", "id")).alias("centre")).where("n > 1")
    sketches = classes.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "wide")
    posted = stored(posted.join(shared.select("token", F.col("centre.id").alias("centre")), "token"), "postings")

    traits = stored(classes.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "parity").join(posted.select("id").distinct(), "id", "left_semi"), "traits")

    central = posted.where("id != centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
    one, two = (traits.select(*(F.col(c).alias(f"{c}_{s}") for c in traits.columns)) for s in "ab")
    central = central.join(one, F.col("a") == F.col("id_a")).join(two, F.col("b") == F.col("id_b")).where(close(percent, words=POSTED_WORDS)).select("a", "b")
    links = verified(stored(_plausible(central, sketches, percent), "pairs"), docs, shingle_words, percent)
    groups = components(links).withColumnRenamed("node", "id")

    traits = traits.drop("size").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    posted = stored(posted.drop("centre").join(traits, "id"), "postings")
    one, two = (posted.select("token", *(F.col(c).alias(f"{c}_{s}") for c in posted.columns if c != "token")) for s in "ab")
    asked = F.least("asked_a", "asked_b")
    early = F.col("at_a") + F.col("at_b") <= most_different(F.col("size_a"), F.col("size_b"), percent) + 2 * (asked - 1)
    pairs = (
        one.join(two, "token")
        .where((F.col("id_a") < F.col("id_b")) & (F.col("component_a") != F.col("component_b")) & close(percent, early, words=POSTED_WORDS))
        .groupBy(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
        .agg(F.count("*").alias("matches"), F.max(asked).alias("asked"))
        .where("matches >= asked")
        .select("a", "b")
    )
    more = verified(stored(_plausible(pairs, sketches, percent), "pairs"), docs, shingle_words, percent)
    found = components(links.union(more).union(copies))
    return rows.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
