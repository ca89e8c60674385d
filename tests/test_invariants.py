"""Invariants: totals add up, pair counts follow word counts, partitioning does not matter."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linetally.plans import corpus, voting
from tests.conftest import as_rows


def test_district_totals_add_up(spark, odd_dir):
    total = sum(r.total_voters for r in voting.voters_by_district(spark, odd_dir).collect())
    assert total == voting.voter_mean_per_record(spark, odd_dir).first().total_voters
    assert total == voting.voter_mean_per_district(spark, odd_dir).first().total_voters


def test_each_document_gives_words_minus_one_pairs(spark, odd_dir):
    words = {r.doc_id: r.n for r in corpus.word_count_per_document(spark, odd_dir)
             .groupBy("doc_id").agg(F.sum("freq").alias("n")).collect()}
    pairs = {r.doc_id: r.n for r in corpus.pair_count_per_document(spark, odd_dir)
             .groupBy("doc_id").agg(F.sum("freq").alias("n")).collect()}
    assert {d: n - 1 for d, n in words.items() if n > 1} == pairs


@pytest.mark.parametrize("query", [voting.voters_by_district,
                                   corpus.pair_count_carry, corpus.corpus_lines_deduplicated])
def test_results_do_not_depend_on_partition_count(spark, odd_dir, query):
    results = []
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    for parts in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append(as_rows(query(spark, odd_dir).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]
