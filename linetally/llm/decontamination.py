"""Finding benchmark items in documents, word substitutions allowed.

A spaced seed looks at some words of a span and ignores the others, so a run
of words is still found where an ignored word was replaced.  Several masks are
hashed at every word of every document and joined with the same hashes of the
benchmark.  Each alignment with a hit is then extended over the whole item, word by
word, and counts where enough words in a row agree.  Repeated words would hit
at every pair of places; only the ends of such repeats are used.

A benchmark of limited size goes to all tasks, and documents are not shuffled.
A larger one stays distributed: its seed hashes are joined with those of the
documents, and each pair of texts that share one is compared.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from linetally.llm.words import Piece, Words, mix, pieces, words
from linetally.sources.storage import stored

#: Words of a span that each seed compares (1) and ignores (0).
MASKS = ("11101101", "1101100111", "11001010111")
#: A run counts with at least so many words, of which so many in a hundred agree.
LEAST_WORDS = 13
LEAST_PERCENT = 80
#: A benchmark of at most so many characters is sent to the tasks whole.
SENT_CHARS = 32_000_000
FILTER_BITS = 20
PLACE = ["start", "n_words", "n_equal"]
_WEIGHT = np.random.default_rng(7).integers(1, 1 << 63, 32, dtype=np.uint64) | np.uint64(1)


def seeds(found: Words, mask: str) -> np.ndarray:
    """The seed hash at each word; runs that cross into another text are 0."""
    out = np.zeros(len(found.hash), np.uint64)
    last = len(out) - len(mask) + 1
    if last <= 0:
        return out
    total = np.full(last, len(mask), np.uint64)
    for k, looks in enumerate(mask):
        if looks == "1":
            total += found.hash[k : k + last] * _WEIGHT[k]
    out[:last] = np.where(found.text[:last] == found.text[len(mask) - 1 :], mix(total), 0)
    return out


def ends_of_repeats(owner: np.ndarray, place: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which places are not inside a stretch that repeats an earlier one; ``place`` ascends within each owner.

    An alignment that meets a stretch also meets its first or last place, or the earlier stretch.
    """
    order = np.lexsort((place, hashes, owner))
    before = np.full(len(place), -2)
    same = (hashes[order[1:]] == hashes[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    before[order[1:][same]] = place[order[:-1][same]]
    goes_on = np.zeros(len(place) + 1, bool)
    goes_on[1:-1] = (before[1:] >= 0) & (before[1:] == before[:-1] + 1) & (place[1:] == place[:-1] + 1)
    return ~(goes_on[:-1] & goes_on[1:])


def best_run(agree: np.ndarray, percent: int = LEAST_PERCENT) -> tuple[int, int]:
    """The run whose agreeing words most outweigh the others, at ``percent`` in a hundred."""
    gain = np.concatenate([[0], np.cumsum(np.where(agree, 100 - percent, -percent))])
    lowest = np.minimum.accumulate(gain)
    end = int(np.argmax(gain - lowest))
    return int(np.flatnonzero(gain[: end + 1] == lowest[end])[0]), end


def without_covered(runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Runs (start, words, agreeing words) but for those inside one with more agreeing words, in order."""
    kept: list[tuple[int, int, int]] = []
    for run in sorted(runs, key=lambda r: (-r[2], r[1], r[0])):
        if not any(k[0] <= run[0] and run[0] + run[1] <= k[0] + k[1] for k in kept):
            kept.append(run)
    return sorted(kept)


class Benchmark:
    """Word hashes and sorted seed hashes of some benchmark items."""

    def __init__(self, texts: list[str]):
        found = [(p.first, words(p, fold_case=True)) for p in pieces(pa.array(texts, pa.string()))]
        text = np.concatenate([first + w.text for first, w in found] or [np.empty(0, np.int64)])
        self.hash = np.concatenate([w.hash for _, w in found] or [np.empty(0, np.uint64)])
        self.bounds = np.searchsorted(text, np.arange(len(texts) + 1))
        self.tables = []
        for mask in MASKS:
            hashes = seeds(Words(text, text, text, self.hash), mask)
            place = np.flatnonzero(hashes)
            place = place[ends_of_repeats(text[place], place, hashes[place])]
            place = place[np.argsort(hashes[place], kind="stable")]
            present = np.zeros(1 << min(FILTER_BITS, 3 + len(place).bit_length()), bool)
            present[hashes[place] & np.uint64(len(present) - 1)] = True
            self.tables.append((mask, hashes[place], place, present))

    def _alignments(self, found: Words) -> np.ndarray:
        """Each (text, item, shift) with a hit, once and in order."""
        hits = []
        for mask, table, place, present in self.tables:
            hashes = seeds(found, mask)
            at = np.flatnonzero(present[hashes & np.uint64(len(present) - 1)] & (hashes != 0))
            at = at[ends_of_repeats(found.text[at], at, hashes[at])]
            low, high = (np.searchsorted(table, hashes[at], side) for side in ("left", "right"))
            count = high - low
            entry = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
            at, place = np.repeat(at, count), place[entry]
            hits.append(np.stack([found.text[at], np.searchsorted(self.bounds, place, "right") - 1, at - place]))
        hits = np.concatenate(hits, 1)
        hits = hits[:, np.lexsort(hits[::-1])]
        new = np.ones(hits.shape[1], bool)
        new[1:] = (hits[:, 1:] != hits[:, :-1]).any(0)
        return hits[:, new].T

    def matches(self, piece: Piece):
        """(text, item, first word, words, agreeing words) for each run that counts."""
        found = words(piece, fold_case=True)
        bounds = np.searchsorted(found.text, np.arange(len(piece.offsets)))
        for (text, item), aligned in groupby(self._alignments(found).tolist(), key=lambda x: (x[0], x[1])):
            runs = []
            for _, _, shift in aligned:
                low, high = max(self.bounds[item], bounds[text] - shift), min(self.bounds[item + 1], bounds[text + 1] - shift)
                if high - low < LEAST_WORDS:
                    continue
                agree = self.hash[low:high] == found.hash[low + shift : high + shift]
                first, last = best_run(agree)
                if last - first >= LEAST_WORDS:
                    runs.append((int(low + shift + first - bounds[text]), last - first, int(agree[first:last].sum())))
            yield from ((text, item, *run) for run in without_covered(runs))


def _seeded(texts: DataFrame) -> DataFrame:
    """(key, seed) for every distinct seed of each of ``texts`` (key, text)."""

    def find(batches):
        for batch in batches:
            for piece in pieces(batch["text"]):
                found = words(piece, fold_case=True)
                for k, mask in enumerate(MASKS):
                    hashes = seeds(found, mask)
                    at = np.flatnonzero(hashes)
                    both = np.unique(np.stack([found.text[at].astype(np.uint64), hashes[at] + np.uint64(k)]), axis=1)
                    yield pa.record_batch([batch["key"].take(pa.array(piece.first + both[0].astype(np.int64))), pa.array(both[1].view(np.int64))], names=["key", "seed"])

    return texts.mapInArrow(find, "key long, seed long")


def _joined(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The places, with the benchmark left where it is."""
    docs, items = (stored(df.select(F.xxhash64("text").alias("key"), "*"), "texts") for df in (docs.where("text is not null"), items))
    kinds = dict(docs.dtypes)["doc_id"], dict(items.dtypes)["item_id"]
    left, right = _seeded(docs.select("key", "text")).distinct(), _seeded(items.select("key", "text")).distinct()
    pairs = left.join(right.withColumnRenamed("key", "item"), "seed").select("key", "item").distinct()
    met = pairs.join(docs, "key").join(items.select(F.col("key").alias("item"), "item_id", F.col("text").alias("item_text")), "item")

    def compare(batches):
        for batch in batches:
            for row, (text, item) in enumerate(zip(batch["text"], batch["item_text"], strict=True)):
                found = list(Benchmark([item.as_py()]).matches(next(pieces(pa.array([text.as_py()])))))
                if found:
                    ids = [batch[c].take(pa.array([row] * len(found))) for c in ("doc_id", "item_id")]
                    yield pa.record_batch([*ids, *(pa.array(c, pa.int64()) for c in list(zip(*found, strict=True))[2:])], names=["doc_id", "item_id", *PLACE])

    return met.select("doc_id", "item_id", "text", "item_text").mapInArrow(compare, f"doc_id {kinds[0]}, item_id {kinds[1]}, start long, n_words long, n_equal long")


def _sent(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The places, with the benchmark sent to every task."""
    context = docs.sparkSession.sparkContext
    item_type, kinds = to_arrow_type(items.schema["item_id"].dataType), (dict(docs.dtypes)["doc_id"], dict(items.dtypes)["item_id"])
    rows = items.collect()  # at most SENT_CHARS characters
    shared, ids = context.broadcast(Benchmark([r["text"] for r in rows])), context.broadcast([r["item_id"] for r in rows])

    def find(batches):
        for batch in batches:
            hits = [(piece.first + t, *rest) for piece in pieces(batch["text"]) for t, *rest in shared.value.matches(piece)]
            if hits:
                rows, items, *places = zip(*hits, strict=True)
                found = [batch["doc_id"].take(pa.array(rows)), pa.array([ids.value[i] for i in items], item_type), *(pa.array(p, pa.int64()) for p in places)]
                yield pa.record_batch(found, names=["doc_id", "item_id", *PLACE])

    return docs.mapInArrow(find, f"doc_id {kinds[0]}, item_id {kinds[1]}, start long, n_words long, n_equal long")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each place where a row of ``docs`` (doc_id, text) holds a run of a ``benchmark`` item (item_id, text).

    Returns doc_id, item_id, start (word of the document, from 0), n_words and
    n_equal.  A run inside a better one of the same item is left out.  Case is ignored.  Null texts
    and items shorter than the least run never match; rows with equal ids are all searched.
    Other columns are ignored.
    """
    docs, items = docs.select("doc_id", "text"), benchmark.where("text != ''").select("item_id", "text")
    # empty items have no characters but a row, so they are left out first
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    return _sent(docs, items) if size <= SENT_CHARS else _joined(docs, items)
