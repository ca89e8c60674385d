"""A small convolutional network over bytes that scores whole texts for quality.

Each filter looks at a few neighbouring bytes, and at whether the bytes around
them stood there shortly before.  Filters slide over the whole text in
overlapping chunks; the strongest response of each filter, wherever it was,
enters one logistic unit.  Training runs in NumPy on a bounded sample.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.words import pieces

WIDTH = 6
FILTERS = 12
CHUNK = 1 << 15
#: Kinds of repetition: none, within 8, 24 or 96 bytes.
GAPS = (8, 24, 96)
SYMBOLS = 256 * (len(GAPS) + 1) + 1
#: Labelled texts used for training, those with the smallest hashed ids.
MOST_LABELLED = 2000
EPOCHS = 8


class Network(NamedTuple):
    """Filters by place and symbol, their biases, and the logistic unit's weights and bias."""

    table: np.ndarray
    bias: np.ndarray
    weight: np.ndarray
    offset: np.ndarray


def symbols(data: np.ndarray) -> np.ndarray:
    """Each byte with how far back the same four bytes last began."""
    out = data.astype(np.int32)
    if len(data) > 4:
        four = np.zeros(len(data) - 3, np.uint32)
        for k in range(4):
            four |= data[k : k + len(four)].astype(np.uint32) << np.uint32(8 * k)
        # the latest place of equal hashes is found by sorting places within hashes
        keys = np.sort((four.astype(np.uint64) << np.uint64(32)) | np.arange(len(four), dtype=np.uint64))
        place = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        gap = np.where(keys[1:] >> np.uint64(32) == keys[:-1] >> np.uint64(32), place[1:] - place[:-1], 1 << 30)
        out[place[1:]] += 256 * np.where(gap > GAPS[-1], 0, 1 + np.searchsorted(GAPS, gap)).astype(np.int32)
    return out


def _responses(network: Network, found: np.ndarray) -> np.ndarray:
    """Every filter at every place of padded symbols."""
    last = len(found) - WIDTH + 1
    total = np.take(network.table[0], found[:last], 0)
    for k in range(1, WIDTH):
        total += np.take(network.table[k], found[k : k + last], 0)
    return total


def strongest(network: Network, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The largest response of each filter over a whole text, and the symbols it looked at there."""
    best, seen = np.full(FILTERS, -np.inf, np.float32), np.zeros((FILTERS, WIDTH), np.int64)
    for start in range(0, max(1, len(data)), CHUNK):
        before = min(start, GAPS[-1])
        end = start + CHUNK + WIDTH - 1
        own = symbols(data[start - before : end + 3])[before : before + end - start]
        if end >= len(data):
            own = np.concatenate([own, np.full(WIDTH, SYMBOLS - 1, np.int32)])
        found = _responses(network, own)
        at = found.argmax(0)
        top = found[at, np.arange(FILTERS)]
        better = top > best
        best[better] = top[better]
        seen[better] = own[at[better][:, None] + np.arange(WIDTH)]
    return best, seen


def score(network: Network, data: np.ndarray) -> float:
    """Probability that a text is good."""
    hidden = np.maximum(strongest(network, data)[0] + network.bias, 0)
    return float(1 / (1 + np.exp(-(hidden @ network.weight + network.offset[0]))))


def train(texts: list[bytes], labels: list[int], seed: int = 0) -> Network:
    """Fit by AdaGrad, text by text; only each filter's strongest place is adjusted."""
    random = np.random.default_rng(seed)
    network = Network(
        random.normal(0, 0.1, (WIDTH, SYMBOLS, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        np.where(np.arange(FILTERS) % 4, -0.5, 0.5).astype(np.float32),
        np.zeros(1, np.float32),
    )
    past = Network(*(np.full_like(a, 1e-2) for a in network))
    arrays = [np.frombuffer(t, np.uint8) for t in texts]
    places, filters = np.arange(WIDTH)[None, :], np.arange(FILTERS)[:, None]

    def step(k: int, where, slope) -> None:
        past[k][where] += slope * slope
        network[k][where] -= 0.05 * slope / np.sqrt(past[k][where])

    for _ in range(EPOCHS):
        for i in random.permutation(len(arrays)):
            best, seen = strongest(network, arrays[i])
            hidden = np.maximum(best + network.bias, 0)
            error = 1 / (1 + np.exp(-(hidden @ network.weight + network.offset[0]))) - labels[i]
            slope = error * network.weight * (best + network.bias > 0)
            step(2, slice(None), error * hidden)
            step(3, slice(None), np.array([error]))
            step(1, slice(None), slope)
            step(0, (places, seen, filters), np.repeat(slope[:, None], WIDTH, 1))
    return network


def fitted(docs: DataFrame, labels: DataFrame) -> Network:
    """A network trained on at most ``MOST_LABELLED`` rows of ``labels`` (doc_id, label 0 or 1).

    Without any labelled text it stays as it begins, and its scores say nothing.
    """
    sample = labels.where("doc_id is not null and label in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(MOST_LABELLED)
    # at most MOST_LABELLED ids and labels
    rows = docs.join(F.broadcast(sample), "doc_id").select("doc_id", "text", "label").orderBy("doc_id").collect()
    return train([(r["text"] or "").encode() for r in rows], [r["label"] for r in rows])


def scored(docs: DataFrame, network: Network) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text); null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(network))

    def judge(batches):
        model = Network(*shared.value)
        for batch in batches:
            found = [score(model, p.data[a:b]) for p in pieces(batch["text"]) for a, b in zip(p.offsets[:-1], p.offsets[1:], strict=True)]
            yield pa.record_batch([batch["doc_id"], pa.array(found, pa.float64())], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
