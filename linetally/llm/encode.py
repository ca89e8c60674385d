"""Encoding whole texts with a byte-level BPE tokenizer, each distinct part once.

A byte-level tokenizer first splits a text by a fixed pattern, and merges
never cross those splits.  Texts are cut at a safe subset of the splits, found
on whole arrays of bytes, and the tokenizers library encodes every distinct
part once for each worker process.  The ids equal those of encoding the whole text.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from linetally.llm.words import contents, pieces, span_hashes

#: Distinct parts remembered; past that, a process starts its memory anew.
REMEMBERED = 1_000_000
ENCODE_BYTES = 1 << 20

_byte = np.arange(256)
#: Bytes that begin a character which no tokenizer counts as white space.
_SOLID = ((_byte > 0x20) & (_byte < 0x7F)) | ((_byte > 0xC2) & (_byte < 0xE0)) | ((_byte > 0xE3) & (_byte < 0xF5))
_LETTER = ((_byte > 64) & (_byte < 91)) | ((_byte > 96) & (_byte < 123))
_MARK = (_byte > 0x20) & (_byte < 0x7F) & ~_LETTER
_BREAK = (_byte == 0x20) | (_byte == 0x0A)
#: Second bytes of accented Latin letters, after 0xC3.
_ACCENTED = (_byte > 0x7F) & (_byte < 0xC0) & (_byte != 0x97) & (_byte != 0xB7)


def cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the parts of all texts begin; the last entry is the end.

    Splits are certain before the last white space ahead of a word, after such
    a line break, and between a letter and a following ASCII sign or digit.
    """
    cut = np.zeros(len(data) + 1, bool)
    solid = _SOLID[data]
    solid[offsets[offsets < len(data)]] = False  # what follows a text is not part of it
    cut[:-2] |= _BREAK[data[:-1]] & solid[1:]
    cut[1:-1] |= (data[:-1] == 0x0A) & solid[1:]
    mark = _MARK[data]
    cut[1:-1] |= _LETTER[data[:-1]] & mark[1:]
    cut[2:-1] |= (data[:-2] == 0xC3) & _ACCENTED[data[1:-1]] & mark[2:]
    cut[offsets] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes string columns; holds the parts seen before and their ids."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._forget()

    def _forget(self) -> None:
        self.long: dict[int, bytes] = {}
        self.known = np.empty(0, np.uint64)
        self.seen = np.empty((0, 4), np.uint64)
        self.place = np.empty((0, 2), np.int64)
        self.ids = np.empty(1 << 20, self.kind)
        self.used = 0

    def _ids(self, texts: list[bytes]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, seen: np.ndarray, parts: list[bytes]) -> None:
        found = self._ids(parts)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), self.kind, int(sizes.sum()))
        if self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.empty(len(self.ids) + len(flat), self.kind)])
        self.ids[self.used : self.used + len(flat)] = flat
        place = np.stack([self.used + np.cumsum(sizes) - sizes, sizes], 1)
        at = np.searchsorted(self.known, hashes)
        self.known, self.seen, self.place = np.insert(self.known, at, hashes), np.insert(self.seen, at, seen, 0), np.insert(self.place, at, place, 0)
        self.used += len(flat)

    def encode(self, texts: pa.Array):
        """(row, ids) for each text, in order; null and empty texts have no ids."""
        for piece in pieces(texts, ENCODE_BYTES):
            if not len(piece.data):
                yield from ((piece.first + k, self.ids[:0]) for k in range(len(piece.offsets) - 1))
                continue
            edges, raw = cuts(piece.data, piece.offsets), piece.data.tobytes()
            start, size = edges[:-1], np.diff(edges)
            hashes = span_hashes(piece.data, start, edges[1:])
            distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self.known) > REMEMBERED:
                self._forget()
            at = np.searchsorted(self.known, distinct)
            new = np.ones(len(distinct), bool)
            inside = at < len(self.known)
            new[inside] = self.known[at[inside]] != distinct[inside]
            seen = contents(piece.data, start, edges[1:])
            # parts of up to 24 bytes are equal if these are
            equal = (seen[first[which]] == seen).all() and (self.seen[at[~new]] == seen[first[~new]]).all()
            long = np.flatnonzero(size > 24)
            texts = [raw[a:b] for a, b in zip(start[long].tolist(), edges[long + 1].tolist(), strict=True)]
            if not equal or any(self.long.setdefault(h, text) != text for h, text in zip(hashes[long].tolist(), texts, strict=True)):
                # two parts share a hash, so texts are encoded whole
                bounds = piece.offsets.tolist()
                whole = self._ids([raw[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
                yield from ((piece.first + k, np.array(ids, self.kind)) for k, ids in enumerate(whole))
                self._forget()
                continue
            if new.any():
                begin = first[new]
                self._learn(distinct[new], seen[begin], [raw[a:b] for a, b in zip(start[begin].tolist(), edges[begin + 1].tolist(), strict=True)])
            begin, size = self.place[np.searchsorted(self.known, distinct)[which]].T
            ends = np.concatenate([[0], np.cumsum(size)])
            ids = self.ids[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)]
            bounds = ends[np.searchsorted(edges, piece.offsets)]
            for k in range(len(piece.offsets) - 1):
                yield piece.first + k, ids[bounds[k] : bounds[k + 1]]


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> Encoder:
    """One encoder for all tasks of a worker process, which run one after another."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
    return Encoder(tokenizer_json)
