"""Lossy upload decoding against Python, and approximate queries against their bounds."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linetally.plans import corpus, uploads, voting
from linetally.sources.uploads import decode_utf8_lossy, upload_lines


def _python_lines(body: bytes) -> list[str]:
    text = body.decode("utf-8", errors="ignore")
    if text == "":
        return []
    return re.split(r"\r\n|\r|\n", re.sub(r"(\r\n|\r|\n)\Z", "", text))


def test_decode_example(spark):
    # Made-up bytes: a stray FF, a genuine U+FFFD, an accent, a cut sequence.
    body = b"ca\xfft \xef\xbf\xbd caf\xc3\xa9 x\xe2\x82y"
    df = spark.createDataFrame([(bytearray(body),)], "b binary")
    assert df.select(decode_utf8_lossy("b").alias("t")).first().t == "cat � café xy"


@pytest.mark.parametrize(
    "body",
    [b"", b"a\r\nb\rc\nd", b"a\n", b"\n", b"\xef\xbb\xbfh,x\r\n", b"x\xe2\x82", b"\xc3", b"\xef\xbf\xbd\xef\xbf\xbd\n\xff\xfe"],
)
def test_upload_lines_edge_cases(spark, body):
    df = spark.createDataFrame([(1, bytearray(body))], "upload_id long, body binary")
    got = [r.line for r in upload_lines(df).orderBy("line_no").collect()]
    assert got == _python_lines(body)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_read_uploads_lossy_matches_python(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = spark.read.parquet(os.path.join(folder, "raw_uploads.parquet")).collect()
    want = sorted((r.upload_id, i + 1, line) for r in raw for i, line in enumerate(_python_lines(bytes(r.body))))
    got = sorted(tuple(r) for r in uploads.read_uploads_lossy(spark, folder).collect())
    assert got == want


def test_voters_from_uploads_match_python(spark, odd_dir):
    raw = spark.read.parquet(os.path.join(odd_dir, "raw_uploads.parquet")).collect()
    totals = Counter()
    for r in raw:
        if not r.file_name.startswith("inbox/poll/"):
            continue
        for line in _python_lines(bytes(r.body))[1:]:
            f = line.split(",")
            if len(f) >= 4 and re.fullmatch(r"[+-]?[0-9]+", f[3]):
                totals[f[0]] += int(f[3])
    got = {r.district: r.total_voters for r in uploads.voters_by_district_uploads(spark, odd_dir).collect()}
    assert got == dict(totals)


def _rank_ok(values: list[int], q: float, answer: int) -> bool:
    """``answer`` occurs and its rank is within 1% of n of ceil(q * n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == answer]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_voter_quantiles_within_bound(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = voting.accepted_poll_rows(voting.poll_lines(spark, folder)).collect()
    by = {}
    for r in rows:
        by.setdefault(r.district, []).append(r.voters)
    for r in voting.voters_quantiles_approx(spark, folder).collect():
        assert r.n_lines == len(by[r.district])
        assert _rank_ok(by[r.district], 0.5, r.p50) and _rank_ok(by[r.district], 0.9, r.p90)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_top_words_meet_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = {r.word: r.freq for r in corpus.word_count_cleaned(spark, folder).collect()}
    n = sum(exact.values())
    top = corpus.word_count_top_approx(spark, folder).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    f100 = sorted(exact.values(), reverse=True)[min(99, len(exact) - 1)]
    for r in top:
        assert abs(r.est_freq - exact[r.word]) <= 0.001 * n
    present = {r.word for r in top}
    assert all(w in present for w, f in exact.items() if f > f100 + 0.002 * n)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_distinct_words_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    words = corpus.word_rows(corpus.text_lines(spark, folder), corpus.cleaned_words).collect()
    per_doc = {}
    for r in words:
        per_doc.setdefault(r.doc_id, set()).add(r.word)
    everything = set().union(*per_doc.values())
    for r in corpus.distinct_words_approx(spark, folder).collect():
        exact = len(everything) if r.doc_id is None else len(per_doc[r.doc_id])
        assert abs(r.est_distinct - exact) <= 0.05 * exact


def test_scalar_mean_text(spark, small_dir):
    mean = voting.voter_mean_per_district(spark, small_dir).first().mean_voters
    line = voting.voter_mean_scalar_text(spark, small_dir).first().line
    assert float(line) == mean and "." in line


def test_carry_across_files_links_documents(spark, small_dir):
    """Across files, pairs equal the per-document carry plus one bridge per document boundary."""
    per_doc = sum(r.freq for r in corpus.pair_count_carry(spark, small_dir).collect())
    across = sum(r.freq for r in corpus.pair_count_carry_across_files(spark, small_dir).collect())
    docs = corpus.text_lines(spark, small_dir).select("doc_id").distinct().count()
    assert per_doc <= across <= per_doc + docs - 1


def test_hot_document_is_split_by_blocks(spark, small_dir):
    lines = corpus.text_lines(spark, small_dir)
    pairs = corpus.cleaned_pairs(lines, block_size=16)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "_blk" in plan
    assert pairs.where(F.col("word1").isNull()).count() == 0


def test_carry_across_files_matches_brute_force(spark, odd_dir):
    """One carry over all documents in doc_id order, empty carried words start nothing."""
    from linetally.functions.text import single_pass_words

    lines = corpus.distinct_text_lines(corpus.text_lines(spark, odd_dir))
    rows = lines.select("doc_id", "line_no", single_pass_words(F.col("line")).alias("w")).collect()
    pairs = Counter()
    carry = None
    for r in sorted(rows, key=lambda r: (r.doc_id, r.line_no)):
        if not r.w:
            continue
        if carry:
            pairs[(carry, r.w[0])] += 1
        for a, b in zip(r.w, r.w[1:]):
            pairs[(a, b)] += 1
        carry = r.w[-1]
    got = {(r.word1, r.word2): r.freq for r in corpus.pair_count_carry_across_files(spark, odd_dir, block_size=5).collect()}
    assert got == dict(pairs)


def test_lossy_decoding_keeps_every_noncharacter(spark):
    """Bytes made up for the test: all of U+FDD0..U+FDEF, genuine U+FFFD, escapes in the text, broken sequences."""
    every = "".join(map(chr, range(0xFDD0, 0xFDF0)))
    bodies = [every.encode() + b"\xff\xef\xbf\xbd0\xc3", "\ufdd01\ufdd00\ufffd1".encode() + b"\xe2\x82", b"\xf0\x9f\x98 ok"]
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(bodies)], "i int, body binary")
    got = [r.t for r in df.orderBy("i").select(decode_utf8_lossy("body").alias("t")).collect()]
    assert got == [b.decode("utf-8", "ignore") for b in bodies]
