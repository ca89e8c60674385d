"""The whole pipeline on the small tables."""

from __future__ import annotations

import random

import corpus_pipeline
from linetally.sources.storage import stored


def test_stages_keep_columns_and_shrink(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, small_dir), "stage")
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] >= sizes[2] >= sizes[3] > 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).count() == sizes[-1]


def test_rows_are_told_apart_without_doc_ids(spark, small_dir):
    rnd = random.Random(3)
    one, two, three = (" ".join(f"w{rnd.randrange(9000)}" for _ in range(100)) for _ in range(3))
    item = max((r.text for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").where("text is not null").collect()), key=lambda t: len(t.split()))

    def kept(stage, rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        return sorted(map(tuple, stage(spark, stored(docs, "rows"), small_dir).collect()), key=repr)

    good = [(None, one), (-1, two), (-2, three)]
    assert kept(corpus_pipeline.keep_good_text, [*good, (-1, "short"), (None, "short")]) == sorted(good, key=repr)
    assert kept(corpus_pipeline.keep_one_of_similar, [(None, one), (-1, two), (-1, two), (-2, three), (None, three), (-1, three)]) == sorted(
        [(None, one), (-1, two), (-2, three)], key=str
    )
    assert kept(corpus_pipeline.drop_benchmark_text, [*good, (None, item), (-1, item)]) == sorted(good, key=repr)


def test_any_other_column_and_no_rows(spark, small_dir):
    names = ["_first", "_file", "_at", "_metadata", "row", "key", "path", "at", "first", "size", "taken", "times", "document", "a.b"]
    rnd = random.Random(5)
    text = " ".join(f"w{rnd.randrange(9000)}" for _ in range(100))
    schema = "doc_id long, text string, source string, " + ", ".join(f"`{n}` int" for n in names)
    docs = stored(spark.createDataFrame([(-1, text, "s", *range(len(names)))], schema), "rows")
    for name, stage in corpus_pipeline.STAGES:
        none = stage(spark, docs.limit(0), small_dir)
        assert none.count() == 0, name
        if name != "token files":
            assert stage(spark, docs, small_dir).columns == docs.columns == none.columns, name
            # half as many words again are wanted, and documents stay whole
            assert stage(spark, docs, small_dir).count() == (2 if name == "source mix" else 1), name
