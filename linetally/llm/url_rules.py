"""Allowing and blocking URLs by host and path, from a sorted array of digests.

A rule such as ``example.com/en/`` fits that host and its subdomains where the
URL's path starts with ``/en/``; the longest fitting rule wins, and a URL that
no rule fits is allowed.

The rules are one file: their 64-bit xxhash keys in order, and the full
strings.  Every executor fetches it once and maps it into memory, so its tasks
share one copy and lists of many gigabytes need no heap.  A URL's possible rules
are hashed and looked up together by binary search, and a found key counts
only if its string agrees.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from linetally.llm.files import create
from linetally.sources.storage import fresh_folder

VERDICTS = ("allow", "block")
_PARTS = re.compile(r"(?s).*?://([^/?#]*)([^?#]*)")
_LOWER = {c: c + 32 for c in range(65, 91)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    found = _PARTS.match(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


def write_rules(rules: Iterable[tuple[str, str]], path: str) -> None:
    """Write (rule, verdict) pairs as a digest file; of equal rules the last counts."""
    known = dict(rules)
    texts = [r.encode() for r in known]
    keys = np.array([xxhash.xxh64_intdigest(t) for t in texts], np.uint64)
    order = np.argsort(keys, kind="stable")
    texts = [texts[i] for i in order]
    ends = np.cumsum([0, *map(len, texts)])
    verdicts = np.array([VERDICTS.index(v) for v in known.values()], np.int64)[order]
    # a rule's path starts at its first slash; only these lengths need a look-up
    lengths = np.unique([len(r) - r.index("/") for r in known]) if known else np.empty(0)
    with create(path) as file:
        for part in (np.array([len(texts), len(lengths)]), keys[order], verdicts, ends, lengths):
            file.write(part.astype(np.uint64).tobytes())
        file.write(b"".join(texts))


class Rules:
    """A digest file, mapped into memory."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        size, lengths = data[:16].view(np.int64)
        self.keys, self.verdicts, self.ends, self.lengths, self.texts = np.split(data[16:], 8 * np.cumsum([size, size, size + 1, lengths]))
        self.keys, self.verdicts, self.ends, self.lengths = (a.view(k) for a, k in ((self.keys, np.uint64), (self.verdicts, np.int64), (self.ends, np.int64), (self.lengths, np.int64)))

    def find(self, candidates: list[str]) -> np.ndarray:
        """The place of each candidate among the rules, or -1."""
        texts = [c.encode() for c in candidates]
        wanted = np.array([xxhash.xxh64_intdigest(t) for t in texts], np.uint64)
        found = np.full(len(texts), -1)
        low, high = (np.searchsorted(self.keys, wanted, side) for side in ("left", "right"))
        for i in np.flatnonzero(high > low):
            for at in range(low[i], high[i]):
                if self.texts[self.ends[at] : self.ends[at + 1]].tobytes() == texts[i]:
                    found[i] = at
        return found


def _candidates(host: str, path: str, lengths: list[int], longest: int) -> list[str]:
    """Every rule of up to ``longest`` characters that would fit, longest first; of equally long ones, that with the longer host."""
    starts = [k + 1 for k in range(max(0, len(host) - longest) - 1, len(host)) if k < 0 or host[k] == "."] if host else []
    hosts = [host[k:] for k in starts if len(host) - k <= longest]
    return sorted((h + path[:n] for h in hosts for n in lengths if n <= len(path) and len(h) + n <= longest), key=len, reverse=True)


def judged_urls(pages: DataFrame, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    ``rule`` is null where none fits.  Null URLs have an empty host and path,
    and are allowed.  Other columns are ignored.
    """
    spark: SparkSession = pages.sparkSession
    name = f"rules-{uuid.uuid4().hex}"
    path = f"{fresh_folder(spark, 'urls')}/{name}"
    write_rules(rules, path)
    spark.sparkContext.addFile(path)

    def judge(batches):
        known = Rules(SparkFiles.get(name))
        lengths = known.lengths.tolist()
        longest = int(np.diff(known.ends).max(initial=0))  # bytes, at least as many as characters
        for batch in batches:
            parts = [split_url(url) for url in batch["url"].to_pylist()]
            tried = [_candidates(*p, lengths, longest) for p in parts]
            found = known.find([c for row in tried for c in row])
            rule, verdict, at = [], [], 0
            for row in tried:
                hits = np.flatnonzero(found[at : at + len(row)] >= 0)
                rule.append(row[hits[0]] if len(hits) else None)
                verdict.append(VERDICTS[known.verdicts[found[at + hits[0]]]] if len(hits) else "allow")
                at += len(row)
            hosts, paths = zip(*parts, strict=True) if parts else ((), ())
            yield pa.record_batch([batch["page_id"], *(pa.array(c, pa.string()) for c in (hosts, paths, rule, verdict))], names=["page_id", "host", "path", "rule", "verdict"])

    return pages.select("page_id", "url").mapInArrow(judge, f"page_id {dict(pages.dtypes)['page_id']}, host string, path string, rule string, verdict string")
