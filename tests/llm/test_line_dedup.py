"""Repeated line removal against a plain count of keys; all texts are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from linetally.llm import line_dedup

DOCS = "doc_id long, text string, line string, keep int"
SPACE = " \t\n\v\f\r"


def brute_force(rows, least_chars=40, least_documents=5):
    """(doc_id, n_lines, n_dropped, text) of each row."""

    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))

    holders = defaultdict(set)
    smallest = min((i for i, _ in rows if i is not None), default=0) - 1
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(smallest if i is None else i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        own = smallest if i is None else i
        stay = [x for x in lines if len(key(x)) < least_chars or len(holders[key(x)]) < least_documents or max(holders[key(x)]) == own]
        out.append((i, len(lines), len(lines) - len(stay), "\n".join(stay)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("batch", [3, 10_000])
def test_lines_stay_in_one_document(spark, batch):
    rnd = random.Random(batch)
    common = [f"{'shared line ' * 3} {k:05d}É" for k in range(12)]
    texts = []
    for i in range(160):
        lines = [rnd.choice([*common, common[0], common[1].upper(), f" \t{common[2]}\r", "short", "", f"{i} {'own words ' * 9}"]) for _ in range(rnd.randrange(9))]
        texts.append((i, "\n".join(lines)))
    one = "é" * 40
    texts += [(500 + i, one) for i in range(5)] + [(600 + i, "ü" * 39) for i in range(5)] + [(700 + i, "only four documents hold this line, so it stays") for i in range(4)]
    texts += [(900, None), (901, ""), (902, "\n\n"), (None, common[0]), (None, common[1]), (3, common[3]), (3, common[3]), (903, "\n".join([common[0]] * 5000))]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in texts], DOCS).repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        rows = line_dedup.without_repeated_lines(docs).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, rows), key=repr) == brute_force(texts)


def test_no_documents(spark):
    docs = spark.createDataFrame([], DOCS)
    assert line_dedup.without_repeated_lines(docs).count() == 0
    assert line_dedup.keep_bitmaps(docs).count() == 0
