"""Words, hashes and shingles of whole Arrow text columns, as NumPy arrays.

A word is a run of bytes other than ASCII white space (0x20, 0x09-0x0D).
Texts are handled in pieces of about 256 KB, cut between texts, so memory
follows the longest single text and not the size of a batch.  Null texts count
as empty.  Equal words have equal 64-bit hashes in every process and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_random = np.random.default_rng(20240229)
_PLACE = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Spans up to here are hashed eight bytes at a time, all at once; longer ones each by itself.
SHORT_BYTES = 64


class Piece(NamedTuple):
    """Some consecutive texts: their rows, bytes, and the offsets where each starts (and the last ends)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Every word of a piece: its text (counted within the piece), first byte, end, and hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def pieces(texts: pa.Array, most: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a string column into pieces of about ``most`` bytes; a longer text is a piece of its own."""
    if texts.null_count:
        texts = texts.fill_null("")
    _, ends, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return
    offsets = np.frombuffer(ends, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield Piece(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value; one to one."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xC2B2AE3D27D4EB4F)
    h ^= h >> np.uint64(32)
    return h


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as a number, with zeros after the end."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:-8] = data
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def _first(eights: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Only the first ``size`` bytes of each, 1 to 8."""
    return eights & (~np.uint64(0) >> (np.uint64(64) - np.uint64(8) * size.astype(np.uint64)))


def contents(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A row of numbers for each span, none empty: its size and up to 24 of its bytes, so these tell shorter spans apart."""
    eights, size = _eights(data), end - start
    out = np.zeros((len(start), 4), np.uint64)
    out[:, 0], out[:, 1] = size, _first(eights[start], np.minimum(size, 8))
    long = np.flatnonzero(size > 8)
    out[long, 2] = _first(eights[start[long] + 8], np.minimum(size[long] - 8, 8))
    out[long, 3] = eights[end[long] - 8]
    return out


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hashes of the bytes from each ``start`` to its ``end``, wherever they lie.

    Spans of more than ``SHORT_BYTES``, with room to make two collide on purpose, get a cryptographic hash.
    """
    data = _LOWER[data] if fold_case else data
    eights, size = _eights(data), end - start
    out = size.astype(np.uint64) * _STEP
    at, done = np.flatnonzero((size > 0) & (size <= SHORT_BYTES)), 0
    while len(at):
        own = _first(eights[start[at] + done], np.minimum(size[at] - done, 8))
        out[at] = mix(out[at] + own) * _STEP ^ own
        done += 8
        at = at[size[at] > done]
    for k in np.flatnonzero(size > SHORT_BYTES).tolist():
        out[k] = int.from_bytes(blake2b(data[start[k] : end[k]], digest_size=8).digest(), "little")
    return mix(out)


def words(piece: Piece, fold_case: bool = False) -> Words:
    """All words of a piece in order; ``fold_case`` hashes A-Z as a-z."""
    data, offsets = piece.data, piece.offsets
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(none, none, none, np.empty(0, np.uint64))
    space = IS_SPACE[data]
    edge = np.empty(len(data) + 1, bool)
    edge[1:-1] = space[1:] != space[:-1]
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    inside = ~space[edges[:-1]]
    start, end = edges[:-1][inside], edges[1:][inside]
    return Words(np.searchsorted(offsets, start, "right") - 1, start, end, span_hashes(data, start, end, fold_case))


def ngrams(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each complete run of ``n`` words within a text begins, as a word number, and its hash."""
    last = len(found.text) - n + 1
    if last <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    at = np.flatnonzero(found.text[:last] == found.text[n - 1 :])
    total = np.zeros(len(at), np.uint64)
    for k in range(n):
        total += found.hash[at + k] * _PLACE[k]
    return at, mix(total)


def shingles(found: Words, n: int, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, in order, and where each text's begin.

    A text with fewer words has its whole sequence as one; without words, none.
    """
    counts = np.bincount(found.text, minlength=texts)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    first = np.concatenate([[0], np.cumsum(counts)])[:-1]
    at = np.arange(bounds[-1]) + np.repeat(first - bounds[:-1], runs)
    length = np.repeat(np.minimum(counts, n), runs)
    padded = np.concatenate([found.hash, np.zeros(n, np.uint64)])
    total = length.astype(np.uint64) * np.uint64(0xA24BAED4963EE407)
    for k in range(n):
        total += np.where(length > k, padded[at + k], np.uint64(0)) * _PLACE[k]
    return mix(total), bounds
