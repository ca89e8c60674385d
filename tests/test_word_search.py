"""Word index, phrase lookup and misspellings against plain Python versions."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from linetally.operators.totals import with_group_total
from linetally.plans import word_search


def test_words_and_phrases_are_found(spark, tmp_path):
    lines = [(1, 1, "a b a b a"), (1, 2, "b b b"), (2, 1, "Singing - a  b"), (2, 1, "Singing - a  b"), (2, 2, "")]
    index = f"{tmp_path}/index"
    word_search.write_word_index(spark.createDataFrame(lines, "doc_id long, line_no int, line string"), index)
    assert sorted(map(tuple, word_search.find_word(spark, index, "a").collect())) == [(1, 1, [1, 3, 5]), (2, 1, [2])]
    assert word_search.find_word(spark, index, "c").count() == 0

    def places(*words):
        return sorted(map(tuple, word_search.find_phrase(spark, index, list(words)).collect()))

    assert places("a", "b") == [(1, 1, 1), (1, 1, 3), (2, 1, 2)]
    assert places("a", "b", "a") == [(1, 1, 1), (1, 1, 3)]
    assert places("b", "b") == [(1, 2, 1), (1, 2, 2)]
    assert places("s", "a", "b") == [(2, 1, 1)]
    assert places("b", "c") == []


def test_index_of_odd_lines(spark):
    """Copies count once; different lines under one number, or without number, share its places."""
    lines = [(1, 1, "a b a"), (1, 1, "a b a"), (1, 1, "b"), (1, None, "c"), (1, None, "a c"), (None, 2, "a"), (2, 1, None), (2, 2, " ")]
    found = word_search.word_positions(spark.createDataFrame(lines, "doc_id long, line_no int, line string").repartition(3))
    want = [("a", 1, 1, [1, 3]), ("b", 1, 1, [1, 2]), ("c", 1, None, [1, 2]), ("a", 1, None, [1]), ("a", None, 2, [1])]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))


def test_index_of_more_text_is_sorted_once_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(word_search, "INDEX_TASK_BYTES", 1000)
    counts = []
    for docs in (50, 200):
        lines = spark.range(docs).selectExpr("id AS doc_id", "CAST(id AS INT) AS line_no", "repeat('ab ', 100) AS line")
        found = word_search.word_positions(lines).sortWithinPartitions("word", "doc_id", "line_no")
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Sort [") == 1 and "ObjectHashAggregate" not in plan
        counts.append(found.rdd.getNumPartitions())
    assert counts[1] > 3 * counts[0]


def _one_error(a: str, b: str) -> bool:
    if len(a) == len(b):
        at = [i for i in range(len(a)) if a[i] != b[i]]
        return len(at) == 1 or (len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_misspellings_match_brute_force(spark):
    """Made-up words over a tiny alphabet, so that many lie close together."""
    rnd = random.Random(4)
    words = {"".join(rnd.choice("abé😀") for _ in range(rnd.randint(1, 6))) for _ in range(900)}
    freq = {w: rnd.choice([1, 1, 2, 3, 99, 100, 200, 300]) for w in sorted(words)} | {"x" * 500: 100, "x" * 499: 1}
    want = {}
    for word, other in itertools.permutations([w for w in freq if len(w) >= 3], 2):
        if freq[other] >= 100 * freq[word] and _one_error(word, other):
            want[word] = min(want.get(word, (0, b"")), (-freq[other], other.encode()))
    counts = spark.createDataFrame(list(freq.items()), "word string, freq long")
    got = {r.word: (-r.suggestion_freq, r.suggestion.encode()) for r in word_search.misspellings(counts).collect()}
    assert got == want and len(got) > 100


def test_rows_of_one_common_key_are_spread(spark):
    """Half of all rows share a key; no task gets much more than its part of them."""
    rows = spark.range(20000).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key"), "id")
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    before = [spark.conf.get(n) for n in names]
    try:
        for name, value in zip(names, ("-1", "false")):
            spark.conf.set(name, value)
        found = with_group_total(rows, "key", "id", F.lit(1), "n").withColumn("task", F.spark_partition_id())
        tasks = [r["count"] for r in found.groupBy("task").count().collect()]
        assert max(tasks) < 2 * 20000 / len(tasks) and len(tasks) == 8
        assert {tuple(r) for r in found.groupBy("key").agg(F.min("n"), F.max("n")).where("key < 4").collect()} == {(0, 10000, 10000), (1, 1, 1), (3, 1, 1)}
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
