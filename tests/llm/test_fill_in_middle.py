"""Fill-in-middle rewriting against string slicing, and back; all texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from linetally.llm import fill_in_middle as fim

DOCS = "doc_id long, text string, form string, output int"


def brute_force(doc_id, text, percent, spm_percent, seed):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, turn, order = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    first, last = sorted((one % (len(lines) + 1), two % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(lines[a:b]) for a, b in ((0, first), (first, last), (last, None)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or turn % 100 >= percent:
        return len(lines), "plain", None, None, text
    if order % 100 < spm_percent:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rewritten_and_restored(spark):
    rnd = random.Random(5)
    parts = ["\n", "\n", "a", "é", "中", "😀", "<", "<P", "S>", "M", "\r", "\v", "word "]
    texts = [(i, "".join(rnd.choices(parts, k=rnd.choice([1, 3, 9, 40, 300])))) for i in range(600)]
    texts += [(None, "a\nb\nc"), (None, None), (700, None), (701, ""), (702, "\n"), (703, "x" * 300_000 + "\n" + "é\n" * 200_000), (704, "a<M>b\n"), (705, "\n" * 17), (3, "again\nand\n")]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in texts], DOCS)
    for percent, spm_percent, seed in ((100, 50, 7), (60, 20, 8)):
        rows = fim.filled_in_middle(docs, percent, spm_percent, seed).withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
        got = sorted(((r.doc_id, r.back, (r.n_lines, r.form, r.prefix_chars, r.middle_chars, r.output)) for r in rows), key=repr)
        assert got == sorted(((i, t or "", brute_force(i, t, percent, spm_percent, seed)) for i, t in texts), key=repr)
        assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert fim.filled_in_middle(docs.limit(0)).count() == 0


def test_marks_are_counted_and_selected():
    rnd = np.random.default_rng(3)
    for size in (0, 1, 7, 8, 9, 1000):
        data = rnd.choice(np.array([0x0A, 0x0B, 0x8A, 0, 0xFF, 0x09], np.uint8), size)
        marks = fim.Marks(fim.equal_to(fim.as_words(data), 0x0A))
        places = np.flatnonzero(data == 0x0A)
        assert marks.select(np.arange(1, len(places) + 1)).tolist() == places.tolist()
        at = np.arange(size + 1)
        assert marks.rank(at).tolist() == np.searchsorted(places, at).tolist()
