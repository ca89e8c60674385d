"""Small made-up tables with results worked out by hand."""

from __future__ import annotations

import datetime
import math
import tempfile

import pytest

from linetally.plans import corpus, saved, stations, uploads

AT = datetime.datetime(2026, 9, 20, 18, tzinfo=datetime.timezone.utc)


@pytest.fixture(scope="module")
def texts(spark):
    """Two documents: "the cat / sat" with a stored copy of a line, and "The cat."."""
    folder = tempfile.mkdtemp(prefix="worked-")
    rows = [(1, 1, "the cat"), (1, 1, "the cat"), (1, 2, ""), (1, 3, "sat"), (2, 1, "The cat.")]
    spark.createDataFrame(rows, "doc_id long, line_no int, line string").write.parquet(f"{folder}/text_lines.parquet")
    return folder


def rows_of(df, *columns) -> set[tuple]:
    return {tuple(r) for r in df.select(*columns).collect()}


def test_word_and_pair_figures(spark, texts):
    assert rows_of(corpus.next_word_top(spark, texts), "word1", "word2", "freq", "n_after") == {("the", "cat", 2, 2), ("cat", "sat", 1, 1)}
    assert rows_of(corpus.bigram_probability(spark, texts), "word1", "word2", "p") == {("the", "cat", 1.0), ("cat", "sat", 1.0)}
    assert rows_of(corpus.pair_count_top_approx(spark, texts), "rank", "word1", "word2", "est_freq") == {(1, "the", "cat", 2), (2, "cat", "sat", 1)}
    assert rows_of(corpus.distinct_words_approx(spark, texts), "doc_id", "n_words", "est_distinct") == {(1, 3, 3), (2, 2, 2), (None, 5, 3)}
    found = {(r.doc_id, r.word): (r.tf, r.idf) for r in corpus.word_tfidf(spark, texts).collect()}
    assert found == {
        (1, "the"): (1 / 3, 0.0),
        (1, "cat"): (1 / 3, 0.0),
        (1, "sat"): (1 / 3, pytest.approx(math.log(2))),
        (2, "the"): (0.5, 0.0),
        (2, "cat"): (0.5, 0.0),
    }


def test_term_weights_scan_the_corpus_once(spark, texts):
    plan = corpus.word_tfidf(spark, texts)._jdf.queryExecution().optimizedPlan().toString()
    filters = {line.strip(" :+-").split("#")[0] for line in plan.splitlines() if "Filter" in line and "doc_id" in line}
    assert len(filters) == 1


def _shuffled_rows(spark, query) -> int:
    """Rows that the shuffles of ``query()`` write, with the plan as Spark first makes it."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = query()
        df.collect()
        waiting, rows = [df._jdf.queryExecution().executedPlan()], 0
        while waiting:
            node = waiting.pop()
            written = node.metrics().get("shuffleRecordsWritten")
            rows += written.get().value() if written.isDefined() else 0
            waiting += [node.children().apply(i) for i in range(node.children().size())]
        return rows
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_words_are_counted_before_they_are_shuffled(spark):
    """Each line is shuffled once, then each word of a document once, however many lines hold it."""
    folder = tempfile.mkdtemp(prefix="worked-")
    lines = spark.range(300).selectExpr("id % 3 AS doc_id", "CAST(id AS INT) AS line_no", "'a b' AS line")
    lines.repartition(4).write.parquet(f"{folder}/text_lines.parquet")
    assert _shuffled_rows(spark, lambda: corpus.word_count_per_document(spark, folder)) == 300 + 6
    # the counts go by word, then by document; totals of words and documents add a few rows for each task
    assert _shuffled_rows(spark, lambda: corpus.word_tfidf(spark, folder)) < 300 + 3 * 6 + 40


def test_pairs_of_a_document_are_counted_in_place(spark):
    """The lines are shuffled, their pairs are not."""
    folder = tempfile.mkdtemp(prefix="worked-")
    lines = spark.range(300).selectExpr("id % 3 AS doc_id", "CAST(id AS INT) AS line_no", "'a b' AS line")
    lines.write.parquet(f"{folder}/text_lines.parquet")
    assert _shuffled_rows(spark, lambda: corpus.pair_count_per_document(spark, folder)) == 300


def test_word_counts_of_odd_lines(spark):
    """Copies count once; lines without number, text or document are taken as they are."""
    folder = tempfile.mkdtemp(prefix="worked-")
    lines = [(1, 1, "a b"), (1, 1, "a b"), (1, None, "a"), (1, None, "a"), (1, None, "c"), (None, 1, "a"), (2, 1, None), (3, 1, "")]
    spark.createDataFrame(lines, "doc_id long, line_no int, line string").repartition(3).write.parquet(f"{folder}/text_lines.parquet")
    assert rows_of(corpus.word_count_per_document(spark, folder), "doc_id", "word", "freq") == {(1, "a", 2), (1, "b", 1), (1, "c", 1), (None, "a", 1)}
    assert rows_of(corpus.word_tfidf(spark, folder), "doc_id", "word", "tf", "idf") == {(1, "a", 0.5, 0.0), (1, "b", 0.25, 0.0), (1, "c", 0.25, 0.0)}


def test_words_of_uploads(spark):
    folder = tempfile.mkdtemp(prefix="worked-")
    rows = [(1, "inbox/text/a", bytearray(b"The cat\xff\r\ncat"), AT), (2, "inbox/text/b", bytearray(b"a cat"), AT), (3, "inbox/poll/c", bytearray(b"dog"), AT)]
    spark.createDataFrame(rows, "upload_id long, file_name string, body binary, uploaded_at timestamp").write.parquet(f"{folder}/raw_uploads.parquet")
    assert [tuple(r) for r in uploads.word_count_uploads(spark, folder).collect()] == [(3, "cat"), (1, "a"), (1, "the")]


def test_saved_results(spark):
    folder = tempfile.mkdtemp(prefix="worked-")
    lines = [
        (1, "district_totals", "tuple", "(7,100)"),
        (1, "district_totals", "tuple", "(8,50)"),
        (1, "district_totals", "tuple", "(9,x)"),
        (2, "word_counts", "tuple", "(3,a,b)"),
        (3, "word_counts", "tab", "a,b\t4"),
        (3, "word_counts", "tab", "cat\t1"),
        (4, "tax_sums", "tab", "AL 1\t-5"),
    ]
    rows = [(run, job, layout, "part-00000", i, value, AT) for i, (run, job, layout, value) in enumerate(lines)]
    schema = "run_id long, job string, layout string, part_file string, line_no int, value string, written_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/saved_outputs.parquet")
    assert rows_of(saved.voter_mean_from_saved_totals(spark, folder), "run_id", "n_lines", "total", "mean_total") == {(1, 2, 150, 75.0)}
    assert rows_of(saved.merge_saved_word_counts(spark, folder), "word", "total", "n_runs") == {("a,b", 7, 2), ("cat", 1, 1)}
    assert rows_of(saved.read_saved_kv(spark, folder), "run_id", "key1", "key2", "value") == {(3, "a,b", None, 4), (3, "cat", None, 1), (4, "AL", "1", -5)}
    assert rows_of(saved.read_saved_tuples(spark, folder), "line_no", "field0", "field1", "n_fields", "value") == {
        (0, "7", "100", 2, 100), (1, "8", "50", 2, 50), (2, "9", "x", 2, None), (3, "3", "a", 3, None),
    }


def test_corrected_station_reports(spark):
    """Station 5 of district 1 is corrected by a later file; station 6 is sent twice unchanged."""
    folder = tempfile.mkdtemp(prefix="worked-")
    files = {
        1: (0, ["header", "1,x,5,100,90,80,50,20,10", "1,x,6,10,9,8,1,2,5", "2,y,5,0,0,0,1,1,0"]),
        2: (1, ["header", "1,x,5,100,95,90,20,60,10", "1,x,6,+10,9,8,1,2,5", "2,y,5,n/a,0,0,9,9,9"]),
    }
    rows = [(f, f"{f}.csv", i, line, AT + datetime.timedelta(hours=h)) for f, (h, lines) in files.items() for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows * 2, "file_id long, file_name string, line_no int, value string, arrived_at timestamp").write.parquet(f"{folder}/station_lines.parquet")
    assert rows_of(stations.election_result_by_district(spark, folder), "*") == {
        ("1", 2, 110, 98, 21, 62, 15, 98 / 110, "list_b"),
        ("2", 1, 0, 0, 1, 1, 0, None, None),
    }
    assert rows_of(stations.stations_reported_twice(spark, folder), "district", "station_id", "n_files", "same_voters", "excess_voters") == {
        ("1", "5", 2, True, 100), ("1", "6", 2, True, 10),
    }
