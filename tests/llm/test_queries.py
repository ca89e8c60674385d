"""Queries over whole tables, column by column, against plain Python versions."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from linetally.llm import queries


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def _rows(spark, folder, table, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{table}.parquet").select(*columns).collect()]


def test_placed_documents(spark, folder):
    got = queries.placed_documents(spark, folder).collect()
    want = Counter((d, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for d, t in _rows(spark, folder, "documents", "doc_id", "text"))
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == want
    slots, shards = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        shards[r.doc_id].add((r.shard, r.grown_shard))
        assert 0 <= r.shard < 24 and r.grown_shard in (r.shard, 24) and r.law == "key"
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())


def _judged(url):
    host, _, rest = (url or "").partition("://")[2], None, None
    at = re.search("[/?#]|$", host).start()
    host, rest = host[:at], host[at:]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    path = re.split("[?#]", rest)[0]
    fits = []
    for rule, verdict in queries.URL_RULES:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_judged_urls(spark, folder):
    got = queries.judged_urls(spark, folder).select("page_id", "host", "path", "rule", "verdict").collect()
    assert Counter(map(tuple, got)) == Counter((page, *_judged(url)) for page, url in _rows(spark, folder, "pages", "page_id", "url"))


def test_archived_pages(spark, small_dir):
    pages = [(page, (html or "").encode()) for page, html in _rows(spark, small_dir, "pages", "page_id", "html")]
    first = {}
    for page, payload in sorted(pages):
        first.setdefault(payload, page)
    want = {
        (page, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), *(("response", None) if first[payload] == page else ("revisit", first[payload])))
        for page, payload in pages
    }
    got = queries.archived_pages(spark, small_dir).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert len(got) == len(pages) and set(map(tuple, got)) == want


def _measures(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = defaultdict(list)
    for i in range(len(words) - 2):
        windows[tuple(words[i : i + 3])].append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
    lines = Counter(line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(n - 1 for n in lines.values()), len(repeated), failed


def test_judged_documents(spark, folder):
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    got = queries.judged_documents(spark, folder).collect()
    assert Counter(tuple(r[c] for c in columns) for r in got) == Counter((d, *_measures(t)) for d, t in _rows(spark, folder, "documents", "doc_id", "text"))
    assert not any(r.kept and r.base_failed for r in got) and any(r.kept for r in got)


def test_scored_documents(spark, folder):
    got = queries.scored_documents(spark, folder).collect()
    assert Counter(r.doc_id for r in got) == Counter(d for d, in _rows(spark, folder, "documents", "doc_id"))
    for r in got:
        assert r.held_out == (zlib.crc32(("" if r.doc_id is None else str(r.doc_id)).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)
