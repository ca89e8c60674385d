"""Path-to-path jobs on small made-up files, checked line by line."""

from __future__ import annotations

import datetime
import glob
import os
import tempfile

import pytest

from linetally.cli import run
from linetally.plans import corpus, uploads

# Made-up polling, tax and text files for the tests.
POLL = "district,c1,c2,voters,c4\n1,1,North,100,x\n1,2,North,250,x\n10,1,East,40,\n2,1,South,7,x\n2,2,South,3,x\n2,3,South,20,x\n"
TAX = "c0,state,c2,category,amount\n01,AL,a,1,1600.0000\n01,AL,b,1,10.9\n01,AL,a,2,0.9\n01,AL,b,2,0.9\n01,AL,a,10,-2.7\n02,AK,c,1,16777217\n02,AK,d,2,1e3\n"
TEXT = "The cat's hat.\nthe cat\n\nhat the\n   \ncat -- hat\n  the end\n"


@pytest.fixture(scope="module")
def inputs():
    root = tempfile.mkdtemp(prefix="cli-")
    for name, body in (("poll", POLL), ("tax", TAX), ("text", TEXT)):
        os.makedirs(f"{root}/{name}")
        with open(f"{root}/{name}/input.txt", "w", encoding="utf-8") as f:
            f.write(body)
    return root


def lines_of(folder: str) -> list[str]:
    out = []
    for path in sorted(glob.glob(f"{folder}/part-*")):
        with open(path, encoding="utf-8") as f:
            out.extend(f.read().splitlines())
    return out


def test_output_folder_must_not_exist(spark, inputs):
    os.makedirs(f"{inputs}/taken", exist_ok=True)
    with pytest.raises(FileExistsError):
        run(spark, "voters_by_district", f"{inputs}/poll", f"{inputs}/taken")


def test_clean_corpus_layout(spark, inputs):
    out = f"{inputs}/out/cleaned_only"
    run(spark, "word_count_cleaned", f"{inputs}/text", out)
    assert "".join(lines_of(f"{out}/cleaned")) == "the cat hat the cat hat the cat  hat the end "


def test_exports_from_tables(spark, small_dir, inputs):
    out = f"{inputs}/exports"
    for job in ("poll_data_lines", "poll_rows_rejected", "corpus_lines_deduplicated", "clean_corpus",
                "voter_totals_tab_text", "word_counts_tuple_text", "voter_mean_scalar_text"):
        run(spark, job, small_dir, f"{out}/{job}")
    # Replacing outputs may run twice; new-folder outputs may not.
    run(spark, "poll_data_lines", small_dir, f"{out}/poll_data_lines")
    run(spark, "corpus_lines_deduplicated", small_dir, f"{out}/corpus_lines_deduplicated")
    with pytest.raises(Exception):
        run(spark, "voter_totals_tab_text", small_dir, f"{out}/voter_totals_tab_text")
    data = spark.read.text(f"{out}/poll_data_lines").count()
    assert data == spark.read.parquet(f"{small_dir}/poll_lines.parquet").where("line_no <> 1").select("file_id", "line_no").distinct().count()
    dedup = spark.read.parquet(f"{out}/corpus_lines_deduplicated").count()
    assert dedup == spark.read.parquet(f"{small_dir}/text_lines.parquet").select("doc_id", "line_no").distinct().count()
    tuples = lines_of(f"{out}/word_counts_tuple_text")
    counts = [int(t[1:t.index(",")]) for t in tuples]
    assert counts == sorted(counts, reverse=True)
    assert len(glob.glob(f"{out}/word_counts_tuple_text/part-*")) == 1
    assert len(lines_of(f"{out}/voter_mean_scalar_text")) == 1


def test_cleaned_corpus_has_one_file_per_document(spark, odd_dir, inputs):
    out = f"{inputs}/exports/cleaned_files"
    run(spark, "clean_corpus", odd_dir, out)
    found = {}
    for path in glob.glob(f"{out}/doc_id=*/part-*"):
        with open(path, encoding="utf-8", newline="") as f:
            doc_id = int(os.path.basename(os.path.dirname(path)).removeprefix("doc_id="))
            assert doc_id not in found
            found[doc_id] = f.read()
    assert found == {r.doc_id: r.text for r in corpus.clean_corpus(spark, odd_dir).collect() if r.text}


def test_export_leaves_other_folders_alone(spark, small_dir, inputs):
    taken = f"{inputs}/others"
    os.makedirs(taken)
    with open(f"{taken}/notes.txt", "w", encoding="utf-8") as f:
        f.write("not a result")
    with pytest.raises(FileExistsError):
        run(spark, "poll_data_lines", small_dir, taken)
    assert os.listdir(taken) == ["notes.txt"]


def test_mean_of_a_written_totals_folder(spark, inputs):
    run(spark, "voters_by_district", f"{inputs}/poll", f"{inputs}/out/totals")
    for layout in ("tab", "tuple"):
        run(spark, "voter_mean_from_totals", f"{inputs}/out/totals/{layout}", f"{inputs}/out/mean_{layout}")
        assert lines_of(f"{inputs}/out/mean_{layout}/mean") == ["140.0"]


def test_uploads_written_as_exact_files(spark, inputs):
    """Made-up uploads with broken bytes and mixed line ends."""
    bodies = {
        1: ("inbox/text/a.txt", b"The cat's\xff hat --\r\n\n running \xef\xbf\xbd", "the cat hat  runn \ufffd "),
        2: ("inbox/poll/b.csv", b"head\r\n1,a\r2,b\n\n3,c", "1,a\n2,b\n\n3,c"),
        3: ("inbox/tax/c.csv", b"only a header", ""),
        4: ("inbox/tax/d.csv", b"\nx,\xc3\xa9\r\n", "x,\u00e9\n"),
        5: ("inbox/text/e.txt", b"", ""),
        6: ("elsewhere/f.txt", b"x", None),
    }
    tables = tempfile.mkdtemp(prefix="uploads-")
    at = datetime.datetime(2026, 9, 20)
    rows = [(k, name, bytearray(body), at) for k, (name, body, _) in bodies.items()]
    spark.createDataFrame(rows, "upload_id long, file_name string, body binary, uploaded_at timestamp").write.parquet(f"{tables}/raw_uploads.parquet")
    want = {k: content for k, (_, _, content) in bodies.items() if content is not None}
    assert {r.upload_id: r.content for r in uploads.preprocess_uploads(spark, tables).collect()} == want
    for _ in range(2):
        run(spark, "preprocess_uploads", tables, f"{inputs}/exports/uploads")
    found = {}
    for path in glob.glob(f"{inputs}/exports/uploads/*.txt"):
        with open(path, "rb") as f:
            found[int(os.path.basename(path).removesuffix(".txt"))] = f.read().decode()
    assert found == want


def test_line_numbers_survive_many_splits(spark):
    """A file cut into many input splits still gets its lines numbered in file order."""
    from linetally.sources.text_files import read_numbered_lines

    root = tempfile.mkdtemp(prefix="splits-")
    with open(f"{root}/big.txt", "w", encoding="utf-8") as f:
        for i in range(1, 50_001):
            f.write(f"line {i}\n" if i % 7 else "\n")
    with open(f"{root}/small.txt", "w", encoding="utf-8") as f:
        f.write("a\r\nb\rc\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = read_numbered_lines(spark, root, ("file_name", "value"))
        assert spark.read.text(root).rdd.getNumPartitions() > 10
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    big = sorted((r.line_no, r.value) for r in rows if r.file_name.endswith("big.txt"))
    assert big == [(i, f"line {i}" if i % 7 else "") for i in range(1, 50_001)]
    small = sorted((r.line_no, r.value) for r in rows if r.file_name.endswith("small.txt"))
    assert small == [(1, "a"), (2, "b"), (3, "c")]
    assert len({r.file_id for r in rows}) == 2


def test_files_are_scanned_once_and_lines_never_shuffled(spark, inputs):
    """The plan over stored rows has no text scan, and the text scan has no shuffle."""
    from linetally.operators.records import poll_records
    from linetally.sources import text_files

    seen = []

    def parse(lines):
        parsed = poll_records(lines)
        seen.append(parsed._jdf.queryExecution().executedPlan().toString())
        return parsed

    rows = text_files.read_numbered_lines(spark, f"{inputs}/poll", ("district", "voters"), parse)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert len(seen) == 1 and seen[0].count("FileScan text") == 1 and "Exchange" not in seen[0]
    assert "FileScan text" not in plan and "value" not in plan
    assert [(r.line_no, r.district, r.voters) for r in rows.orderBy("line_no").limit(2).collect()] == [(1, "district", None), (2, "1", 100)]
