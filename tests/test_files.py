"""Per-file checks on small made-up polling tables: repeated deliveries and summaries."""

from __future__ import annotations

import datetime
import tempfile

from linetally.plans import voting

HEADER = "district,commission,station,voters,ballots_issued,ballots_cast,list_a,list_b,list_c"
T0 = datetime.datetime(2026, 9, 20, 18, 0, tzinfo=datetime.timezone.utc)


def _table(spark, files):
    """Made-up files: (file_id, name, hours after T0, lines); every line is also stored twice."""
    rows = []
    for file_id, name, hours, lines in files:
        at = T0 + datetime.timedelta(hours=hours)
        for i, value in enumerate(lines, start=1):
            rows.append((file_id, name, i, value, at))
            rows.append((file_id, name, i, value, at))
    folder = tempfile.mkdtemp(prefix="poll-")
    spark.createDataFrame(rows, "file_id long, file_name string, line_no int, value string, arrived_at timestamp") \
        .write.parquet(f"{folder}/poll_lines.parquet")
    return folder


def test_repeated_files_identical_or_not(spark):
    same = [HEADER, "1,a,1,10", "2,b,2,20"]
    folder = _table(spark, [
        (1, "r/a.csv", 0, same),
        (2, "r/a.csv", 5, same),
        (3, "r/b.csv", 1, same),
        (4, "r/b.csv", 2, [HEADER, "1,a,1,10", "2,b,2,21"]),
        (5, "r/c.csv", 1, same),
        (6, "r/c.csv", 3, same + ["3,c,3,30"]),
        (7, "r/d.csv", 0, same),
    ])
    got = {r.file_name: (r.n_files, r.identical, r.last_arrived_at - r.first_arrived_at)
           for r in voting.repeated_poll_files(spark, folder).collect()}
    assert got == {
        "r/a.csv": (2, True, datetime.timedelta(hours=5)),
        "r/b.csv": (2, False, datetime.timedelta(hours=1)),
        "r/c.csv": (2, False, datetime.timedelta(hours=2)),
    }


def test_file_summary_counts(spark):
    folder = _table(spark, [
        (1, "s/x.csv", 0, [HEADER, "1,a,1,10", "", "2,b", "3,c,3, 7", HEADER, "4,d,4,+5"]),
        (2, "s/y.csv", 1, ["9,z,9,3", "9,z,9,4"]),
    ])
    got = {r.file_id: (r.file_name, r.n_lines, r.has_header, r.n_accepted, r.n_rejected, r.voters_total)
           for r in voting.poll_files_summary(spark, folder).collect()}
    assert got == {1: ("s/x.csv", 7, True, 2, 4, 15), 2: ("s/y.csv", 2, False, 1, 0, 4)}


def test_duplicate_documents_checked_line_by_line(spark):
    """Made-up corpus: copies, a reordered copy, and one line differing in case."""
    from linetally.plans import corpus

    docs = {
        10: ["a b", "", "c"],
        11: ["a b", "", "c"],
        12: ["a b", "", "c"],
        13: ["c", "", "a b"],
        14: ["a b", "", "C"],
        15: ["x"],
    }
    rows = []
    for doc_id, lines in docs.items():
        for i, line in enumerate(lines):
            rows.append((doc_id, (i + 1) * (3 if doc_id == 12 else 1), line))
    rows.append((11, 1, "a b"))  # a stored copy of a line
    folder = tempfile.mkdtemp(prefix="docs-")
    spark.createDataFrame(rows, "doc_id long, line_no int, line string").write.parquet(f"{folder}/text_lines.parquet")
    got = {r.doc_id: (r.canonical_doc_id, r.n_copies, r.n_lines) for r in corpus.duplicate_documents(spark, folder).collect()}
    assert got == {10: (10, 3, 3), 11: (10, 3, 3), 12: (10, 3, 3)}


def test_arrival_hours_do_not_depend_on_session_zone(spark, small_dir):
    previous = spark.conf.get("spark.sql.session.timeZone")
    results = []
    for zone in ("UTC", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            df = voting.voters_by_arrival_hour(spark, small_dir)
            results.append(sorted((r.micros, r.district, r.total_voters) for r in
                                  df.selectExpr("unix_micros(hour_start) AS micros", "district", "total_voters").collect()))
        finally:
            spark.conf.set("spark.sql.session.timeZone", previous)
    assert results[0] == results[1]
    assert all(m % 3_600_000_000 == 0 for m, _, _ in results[0])
