"""Rewriting documents so that a model learns to fill in their middle.

A text is cut between lines into prefix, middle and suffix, and the middle moves
to the end, behind markers.  A hash of doc_id decides the two cuts and the order,
so a rerun gives the same rows.

Cuts are found on eight bytes at a time: the UTF-8 bytes of many texts are read
as 64-bit words, the bytes that end a unit are marked arithmetically in all of
them, marks are counted for each word, a search over the running counts finds
the word that holds the wanted mark, and a select within it the byte.
"""

from __future__ import annotations

import hashlib
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.words import pieces

PREFIX, SUFFIX, MIDDLE = MARKERS = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"


def _each(byte: int) -> np.uint64:
    """A word with the same value in all of its bytes."""
    return np.uint64(byte * 0x0101010101010101)


HIGH, LOW = _each(0x80), _each(0x7F)


def as_words(data: np.ndarray) -> np.ndarray:
    """Bytes as little-endian 64-bit words, with at least one zero byte at the end."""
    padded = np.zeros(len(data) // 8 * 8 + 8, np.uint8)
    padded[: len(data)] = data
    return padded.view("<u8")


def equal_to(words: np.ndarray, byte: int) -> np.ndarray:
    """The high bit of every byte that equals ``byte``."""
    other = words ^ _each(byte)
    return ~(((other & LOW) + LOW) | other | LOW)


def character_starts(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that begins a UTF-8 character (or pads the last word)."""
    return HIGH & ~(words & ~(words << np.uint64(1)))


class Marks:
    """Marked bytes, counted for each word."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many marked bytes lie before each position."""
        word, byte = at >> 3, (at & 7).astype(np.uint64)
        below = (np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.marks[word] & below)

    def select(self, n: np.ndarray) -> np.ndarray:
        """The position of the ``n``-th marked byte, counted from 1."""
        word = np.searchsorted(self.before, n) - 1
        # each byte of ``upto`` counts the marks up to itself
        upto = (self.marks[word] >> np.uint64(7)) * _each(1)
        wanted = (n - self.before[word]).astype(np.uint64) * _each(1)
        return 8 * word + 8 - np.bitwise_count(((upto | HIGH) - wanted) & HIGH)


def _draws(doc_id: int | None, seed: int) -> tuple[int, int, int, int]:
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    return struct.unpack(">4I", hashlib.sha256(name.encode()).digest()[:16])


def filled_in_middle(docs: DataFrame, percent: int = 100, spm_percent: int = 50, seed: int = 7) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with its middle moved to the end.

    Returns doc_id, n_lines, form, prefix_chars, middle_chars and output.  Of
    all documents, ``percent`` in a hundred are rewritten, and of these
    ``spm_percent`` with the suffix first (``spm``), the others with the prefix
    first (``psm``).  The rest, empty and null texts, and texts that hold a
    marker stay as they are (``plain``, without character counts).  A line keeps
    its line end.  Rows with an equal doc_id are cut at the same random draws;
    rows without one share theirs.  Other columns are ignored.
    """
    inside = [m.encode() for m in MARKERS]
    prefix, suffix, middle = inside

    def rewrite(batches):
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            for piece in pieces(batch["text"]):
                rows = ids[piece.first : piece.first + len(piece.offsets) - 1]
                draws = np.array([_draws(i, seed) for i in rows], np.int64)
                words = as_words(piece.data)
                ends, chars = Marks(equal_to(words, 0x0A)), Marks(character_starts(words))
                start, stop = piece.offsets[:-1], piece.offsets[1:]
                before = ends.rank(start)
                full = ends.rank(stop) - before
                open_ = (stop > start) & (piece.data[np.maximum(stop, 1) - 1] != 0x0A) if len(piece.data) else stop > start
                n = full + open_

                def cut(units):
                    """The byte after so many lines of each text."""
                    at = np.where(units == 0, start, stop)
                    inner = (units > 0) & (units < n)
                    at[inner] = ends.select((before + units)[inner]) + 1
                    return at

                one, two = draws[:, 0] % (n + 1), draws[:, 1] % (n + 1)
                first, last = cut(np.minimum(one, two)), cut(np.maximum(one, two))
                raw, forms, texts = piece.data.tobytes(), [], []
                for a, b, c, d, turn, order in zip(*(x.tolist() for x in (start, first, last, stop, draws[:, 2], draws[:, 3])), strict=True):
                    text = raw[a:d]
                    if not text or turn % 100 >= percent or any(m in text for m in inside):
                        forms.append(PLAIN)
                        texts.append(text)
                    elif order % 100 < spm_percent:
                        forms.append(SPM)
                        texts.append(b"".join((suffix, raw[c:d], prefix, raw[a:b], middle, raw[b:c])))
                    else:
                        forms.append(PSM)
                        texts.append(b"".join((prefix, raw[a:b], suffix, raw[c:d], middle, raw[b:c])))
                plain = np.array([f == PLAIN for f in forms], bool)
                at = [chars.rank(x) for x in (start, first, last)]
                yield pa.record_batch(
                    [
                        batch["doc_id"].slice(piece.first, len(rows)),
                        pa.array(n, pa.int64()),
                        pa.array(forms, pa.string()),
                        pa.array(at[1] - at[0], pa.int64(), mask=plain),
                        pa.array(at[2] - at[1], pa.int64(), mask=plain),
                        pa.array(texts, pa.binary()).cast(pa.string()),
                    ],
                    names=["doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "output"],
                )

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, n_lines long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select("doc_id", "text").mapInArrow(rewrite, schema)


def restored(output: Column, form: Column) -> Column:
    """The text that ``filled_in_middle`` rewrote; the first marker of each kind is the one it put in."""
    second = F.when(form == PSM, F.lit(SUFFIX)).otherwise(F.lit(PREFIX))
    moved = F.instr(output, F.lit(MIDDLE))
    split = F.instr(output, second)
    front = F.substring(output, F.lit(4), split - 4)
    back = F.substring(output, split + 3, moved - split - 3)
    middle = F.substring(output, moved + 3, F.length(output))
    return F.when(form == PLAIN, output).when(form == PSM, F.concat(front, middle, back)).otherwise(F.concat(back, middle, front))
