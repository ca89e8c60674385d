"""Line operators against brute-force Python, with tiny blocks so blocks really split."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linetally.operators import lines
from linetally.operators.lines import lag_in_order, pairs_across_lines, with_sequence
from linetally.plans.corpus import pair_count_per_document, sequence_sorted


def _random_lines(seed: int, n_docs: int = 4, n_lines: int = 60):
    rnd = random.Random(seed)
    rows = []
    for doc in range(n_docs):
        line_no = 0
        for _ in range(rnd.randint(0, n_lines)):
            line_no += rnd.choice([1, 1, 2, 7])
            words = [rnd.choice(["a", "b", "c", ""]) for _ in range(rnd.choice([0, 0, 1, 2, 3]))]
            rows.append((doc, line_no, words))
            if rnd.random() < 0.2:
                rows.append((doc, line_no, words))  # a stored copy of the same line
    rnd.shuffle(rows)
    return rows


def _brute_pairs(rows, carry_empty: bool):
    lines = {}
    for doc, line_no, words in rows:
        lines[(doc, line_no)] = words
    pairs = Counter()
    for doc in sorted({d for d, _ in lines}):
        carry = None
        for (_, ln) in sorted(k for k in lines if k[0] == doc):
            words = lines[(doc, ln)]
            if not words:
                continue
            if carry is not None and (carry_empty or carry != ""):
                pairs[(doc, carry, words[0])] += 1
            for a, b in zip(words, words[1:]):
                pairs[(doc, a, b)] += 1
            carry = words[-1]
    return pairs


@pytest.mark.parametrize("seed,block,carry_empty", [(1, 3, True), (2, 5, False), (3, 1, False), (4, 1000, True)])
def test_pairs_across_lines_matches_brute_force(spark, seed, block, carry_empty):
    rows = _random_lines(seed)
    df = spark.createDataFrame(rows, "doc_id long, line_no int, w array<string>").repartition(5)
    got = Counter(
        (r.doc_id, r.word1, r.word2)
        for r in pairs_across_lines(df, ["doc_id"], "w", carry_empty=carry_empty, block_size=block).collect()
    )
    assert got == _brute_pairs(rows, carry_empty)


@pytest.mark.parametrize("block", [1, 2, 4, 1 << 16])
def test_with_sequence_ranks_without_gaps(spark, block):
    rows = [(d, ln, f"{d}:{ln}") for d, ln, _ in _random_lines(11)]
    df = spark.createDataFrame(rows, "doc_id long, line_no int, line string").repartition(3)
    got = {(r.doc_id, r.line_no): r.seq for r in with_sequence(df, ["doc_id"], "line_no", "seq", block).collect()}
    want = {}
    for doc in {d for d, _, _ in rows}:
        for i, ln in enumerate(sorted({ln for d, ln, _ in rows if d == doc}), start=1):
            want[(doc, ln)] = i
    assert got == want


def test_pairs_do_not_depend_on_partitioning(spark):
    rows = _random_lines(5)
    base = spark.createDataFrame(rows, "doc_id long, line_no int, w array<string>")
    results = []
    for parts in (1, 7):
        df = base.repartition(parts)
        results.append(sorted(tuple(r) for r in pairs_across_lines(df, ["doc_id"], "w", block_size=2).collect()))
    assert results[0] == results[1]


@pytest.fixture(params=[("true", "true"), ("false", "true"), ("false", "false")], ids=["adaptive", "static", "static-no-reuse"])
def planning(request, spark):
    """Adaptive execution on and off, and without shared shuffles."""
    keys = ("spark.sql.adaptive.enabled", "spark.sql.exchange.reuse")
    before = [spark.conf.get(k) for k in keys]
    for key, value in zip(keys, request.param, strict=True):
        spark.conf.set(key, value)
    yield
    for key, value in zip(keys, before, strict=True):
        spark.conf.set(key, value)


def test_lag_in_order_matches_sorted_lag(spark, planning):
    keys = random.Random(5).sample(range(1_000_000), 20_000)
    df = spark.createDataFrame([(k, f"v{k}", f"extra{k}") for k in keys], "k long, v string, other string").repartition(7)
    got = {r.k: (r.prev, r.other) for r in lag_in_order(df, ["k"], "v", "prev").collect()}
    ordered = sorted(keys)
    want = {k: (f"v{ordered[i - 1]}" if i else None, f"extra{k}") for i, k in enumerate(ordered)}
    assert got == want


def test_sequence_sorted_numbers_across_partitions(spark, planning):
    rnd = random.Random(3)
    rows = [(rnd.randint(1, 50), f"w{i}") for i in range(20_000)]
    df = spark.createDataFrame(rows, "freq long, word string").repartition(7)
    got = [(r.seq, r.freq, r.word) for r in sequence_sorted(df, [F.desc("freq"), F.asc("word")], "seq").collect()]
    want = sorted(rows, key=lambda t: (-t[0], t[1]))
    assert got == [(i + 1, f, w) for i, (f, w) in enumerate(want)]


def test_more_text_is_ordered_by_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(lines, "TASK_BYTES", 1000)
    counts = []
    for docs in (50, 200):
        df = spark.range(docs).selectExpr("id AS doc_id", "1 AS line_no", "repeat('ab ', 100) AS line")
        blocks = lines._blocked(df, ["doc_id"], "line_no", 10)
        counts.append(blocks.rdd.getNumPartitions())
    assert counts == [16, 64]


@pytest.mark.parametrize("longest,most", [(1 << 20, 10), (600, 10), (600, 0)], ids=["all whole", "some whole", "none whole"])
def test_pairs_per_document_are_the_same_whole_or_in_blocks(spark, monkeypatch, tmp_path, longest, most):
    """Copies count once; lines without number keep apart from the others; a missing document id is a document too."""
    rnd = random.Random(9)
    rows = [(doc, n, " ".join(rnd.choices("abc", k=rnd.randint(0, 4)))) for doc in (None, 1, 2, 3) for n in range(1, 50 if doc == 2 else 9)]
    want = _brute_pairs([(str(doc), n, line.split()) for doc, n, line in rows], True) + Counter({("3", "x", "y"): 1})
    spark.createDataFrame([*rows, *rows[::3], (3, None, "x y")], "doc_id long, line_no int, line string").repartition(3).write.parquet(f"{tmp_path}/text_lines.parquet")
    monkeypatch.setattr(lines, "WHOLE_BYTES", longest)
    monkeypatch.setattr(lines, "MOST_LONG_GROUPS", most)
    found = pair_count_per_document(spark, str(tmp_path))
    assert {(str(r.doc_id), r.word1, r.word2): r.freq for r in found.collect()} == want
