"""Polling-station result files: voter totals, means, shares and checks.

Every job starts from ``poll_lines`` (one row per stored line of a CSV
file) and the same acceptance rule: line 1 of each file is the header slot
and is dropped whatever it holds; a row stored twice counts once; a line
is accepted when it has at least 4 comma-separated fields and field 3 is a
strict integer.  District is field 0 exactly as written.

Plan shape: Parquet scan (``line_no != 1`` pushed into it) -> narrow parse
-> one hash aggregate that removes copies and carries only typed columns
-> partial aggregate -> small shuffle on the grouping key.  A hot district is harmless: partial aggregation collapses
it inside each map task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.patterns import POLL_HEADER
from linetally.functions.render import java_double_text, tab_line
from linetally.operators.deliveries import delivery_summary, repeated_files
from linetally.operators.lines import distinct_lines, drop_first_line
from linetally.operators.records import accepted, accepted_count, aggregate_accepted, poll_data, poll_records, rejected
from linetally.sources.saved import read_totals
from linetally.sources.sinks import write_kv_text, write_tuple_text
from linetally.sources.storage import fresh_folder, stored
from linetally.sources.tables import POLL_LINES, read_table

# DuckDB test SQL for the accepted lines every polling job starts from.
ACCEPTED_POLL_LINES_SQL = """
WITH lines AS (
    SELECT DISTINCT file_id, line_no, value, arrived_at FROM poll_lines WHERE line_no <> 1
), fields AS (
    SELECT *, string_split(value, ',') AS f FROM lines
), accepted AS (
    SELECT file_id, line_no, arrived_at, f[1] AS district, CAST(f[4] AS BIGINT) AS voters
    FROM fields WHERE len(f) >= 4 AND regexp_full_match(f[4], '[+-]?[0-9]+')
)
"""


def poll_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, POLL_LINES)


def accepted_poll_rows(lines: DataFrame, columns=("district", "voters")) -> DataFrame:
    """Accepted polling lines, copies removed, with the requested columns."""
    keep = ("file_id", "line_no", *[c for c in columns if c not in ("file_id", "line_no")], "reason")
    return accepted(poll_data(lines, keep)).select(*columns)


def poll_rows(lines: DataFrame, columns=("district", "voters")) -> DataFrame:
    """Parsed polling lines, copies removed, rejected lines kept with null voters."""
    keep = ("file_id", "line_no", *[c for c in columns if c not in ("file_id", "line_no")], "reason")
    return poll_data(lines, keep)


def district_totals(rows: DataFrame) -> DataFrame:
    """``(district, total_voters)`` over accepted lines of parsed rows."""
    return aggregate_accepted(rows, ["district"], F.sum("voters").alias("total_voters"))


# --- queries ---------------------------------------------------------------

VOTERS_BY_DISTRICT_SQL = ACCEPTED_POLL_LINES_SQL + """
SELECT district, CAST(SUM(voters) AS BIGINT) AS total_voters FROM accepted GROUP BY district
"""


def voters_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Total voters per district, ascending by district code as text."""
    return district_totals(poll_rows(poll_lines(spark, folder))).orderBy("district")


PARSE_POLL_ROWS_SQL = ACCEPTED_POLL_LINES_SQL + """
SELECT file_id, line_no, district, voters, arrived_at FROM accepted
"""


def parse_poll_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows ``(file_id, line_no, district, voters, arrived_at)``."""
    return accepted_poll_rows(
        poll_lines(spark, folder), ("file_id", "line_no", "district", "voters", "arrived_at")
    )


POLL_ROWS_REJECTED_SQL = """
WITH lines AS (
    SELECT DISTINCT file_id, line_no, value FROM poll_lines WHERE line_no <> 1
), fields AS (
    SELECT *, string_split(value, ',') AS f FROM lines
)
SELECT file_id, line_no, value,
       CASE WHEN value = '' THEN 'blank' WHEN len(f) < 4 THEN 'short' ELSE 'bad_voters' END AS reason,
       CASE WHEN len(f) >= 4 THEN f[4] END AS voters_text
FROM fields
WHERE NOT (len(f) >= 4 AND regexp_full_match(f[4], '[+-]?[0-9]+'))
"""


def rejected_poll_rows(lines: DataFrame) -> DataFrame:
    """Quarantine rows ``(file_id, line_no, value, reason, voters_text)``."""
    parsed = poll_records(drop_first_line(lines)).select("file_id", "line_no", "value", "reason", "voters_text")
    return distinct_lines(rejected(parsed))


def poll_rows_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that fail parsing, with the reason, so bad input is kept."""
    return rejected_poll_rows(poll_lines(spark, folder))


POLL_DATA_LINES_SQL = """
SELECT DISTINCT file_id, line_no, value FROM poll_lines WHERE line_no <> 1
"""


def poll_data_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Header-free lines: every file's lines except line 1."""
    lines = drop_first_line(poll_lines(spark, folder)).select("file_id", "line_no", "value")
    return distinct_lines(lines)


VOTER_MEAN_PER_RECORD_SQL = ACCEPTED_POLL_LINES_SQL + """
SELECT CAST(SUM(voters) AS BIGINT) AS total_voters, COUNT(*) AS n_records,
       SUM(voters) / NULLIF(COUNT(*), 0) AS mean_voters
FROM accepted
"""


def mean_per_record(rows: DataFrame) -> DataFrame:
    """``(total_voters, n_records, mean_voters)`` of parsed rows: every accepted line counts once.

    The sum is exact (64-bit) and divided once, as a double.
    """
    return rows.agg(
        F.sum("voters").alias("total_voters"),
        accepted_count().alias("n_records"),
    ).withColumn("mean_voters", F.try_divide(F.col("total_voters").cast("double"), F.col("n_records")))


def voter_mean_per_record(spark: SparkSession, folder: str) -> DataFrame:
    """Mean voters per accepted line, with the total and the line count."""
    return mean_per_record(poll_rows(poll_lines(spark, folder)))


VOTER_MEAN_PER_DISTRICT_SQL = ACCEPTED_POLL_LINES_SQL + """
, totals AS (SELECT district, SUM(voters) AS t FROM accepted GROUP BY district)
SELECT CAST(SUM(t) AS BIGINT) AS total_voters, COUNT(*) AS n_districts,
       SUM(t) / NULLIF(COUNT(*), 0) AS mean_voters
FROM totals
"""


def mean_of_district_totals(rows: DataFrame) -> DataFrame:
    """``(total_voters, n_districts, mean_voters)`` of parsed rows: each district counts once."""
    return mean_of_totals(district_totals(rows), "total_voters")


def mean_of_totals(totals: DataFrame, total: str) -> DataFrame:
    """``(total_voters, n_districts, mean_voters)`` over one row per district."""
    sums = totals.agg(F.sum(total).alias("total_voters"), F.count(total).alias("n_districts"))
    return sums.withColumn("mean_voters", F.try_divide(F.col("total_voters").cast("double"), F.col("n_districts")))


def voter_mean_from_totals_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The mean of district totals read back from written result folders, one row per text layout."""
    totals = stored(district_totals(poll_rows(poll_lines(spark, folder))), "totals").orderBy("district")
    out = fresh_folder(spark, "voter_totals")
    write_kv_text(totals, ["district"], "total_voters", f"{out}/tab")
    write_tuple_text(totals, F.col("district"), F.col("total_voters"), f"{out}/tuple")
    tab, tuples = (
        mean_of_totals(read_totals(spark, f"{out}/{layout}"), "total").select(F.lit(layout).alias("layout"), "*")
        for layout in ("tab", "tuple")
    )
    return tab.union(tuples)


def voter_mean_per_district(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean of district totals."""
    return mean_of_district_totals(poll_rows(poll_lines(spark, folder)))


def voter_mean_scalar_text(spark: SparkSession, folder: str) -> DataFrame:
    """The mean of district totals as one bare number, Java's double text."""
    return mean_of_district_totals(poll_rows(poll_lines(spark, folder))).select(
        java_double_text("mean_voters").alias("line")
    )


DISTRICT_VOTER_STATS_SQL = ACCEPTED_POLL_LINES_SQL + """
SELECT district, COUNT(*) AS n_lines, CAST(SUM(voters) AS BIGINT) AS total_voters,
       MIN(voters) AS min_voters, MAX(voters) AS max_voters, SUM(voters) / COUNT(*) AS mean_voters
FROM accepted GROUP BY district
"""


def district_voter_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per district: accepted lines, total, smallest, largest and mean voters."""
    rows = poll_rows(poll_lines(spark, folder))
    return aggregate_accepted(
        rows,
        ["district"],
        accepted_count().alias("n_lines"),
        F.sum("voters").alias("total_voters"),
        F.min("voters").alias("min_voters"),
        F.max("voters").alias("max_voters"),
    ).withColumn("mean_voters", F.col("total_voters").cast("double") / F.col("n_lines"))


DISTRICT_VOTER_SHARE_SQL = ACCEPTED_POLL_LINES_SQL + """
, totals AS (SELECT district, SUM(voters) AS t FROM accepted GROUP BY district)
SELECT district, CAST(t AS BIGINT) AS total_voters, t / NULLIF(SUM(t) OVER (), 0) AS share FROM totals
"""


def district_voter_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each district's share of all voters.

    The grand total is a one-row aggregate joined to every district; a
    one-row side is broadcast by size, so no window puts all districts in
    one task.
    """
    totals = district_totals(poll_rows(poll_lines(spark, folder)))
    grand = totals.agg(F.sum("total_voters").alias("_grand"))
    return totals.crossJoin(F.broadcast(grand)).select(
        "district",
        "total_voters",
        F.when(F.col("_grand") != 0, F.col("total_voters").cast("double") / F.col("_grand")).alias("share"),
    )


TOP_DISTRICTS_BY_VOTERS_SQL = ACCEPTED_POLL_LINES_SQL + """
, totals AS (SELECT district, CAST(SUM(voters) AS BIGINT) AS total_voters FROM accepted GROUP BY district)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_voters DESC, district) AS INTEGER) AS rank, district, total_voters
FROM totals ORDER BY total_voters DESC, district LIMIT 10
"""


def top_districts_by_voters(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` districts with the most voters, ranked from 1."""
    totals = district_totals(poll_rows(poll_lines(spark, folder)))
    order = [F.desc("total_voters"), F.asc("district")]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "district",
        "total_voters",
    )


def voters_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of station voters per district.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges partial summaries across tasks, so a hot district costs no more
    memory than a small one.  Rank error is at most ``n / accuracy``.
    """
    rows = poll_rows(poll_lines(spark, folder))
    q = F.percentile_approx("voters", [0.5, 0.9], accuracy)
    return aggregate_accepted(rows, ["district"], accepted_count().alias("n_lines"), q.alias("_q")).select(
        "district", "n_lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def hour_start(ts) -> F.Column:
    """The timestamp cut to its whole UTC hour, whatever the session zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(micros / hour) * hour)


VOTERS_BY_ARRIVAL_HOUR_SQL = ACCEPTED_POLL_LINES_SQL + """
SELECT date_trunc('hour', arrived_at) AS hour_start, district,
       CAST(SUM(voters) AS BIGINT) AS total_voters, COUNT(*) AS n_lines
FROM accepted GROUP BY 1, 2
"""


def voters_by_arrival_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Voters per district per UTC hour of file arrival."""
    rows = poll_rows(poll_lines(spark, folder), ("district", "voters", "arrived_at"))
    return aggregate_accepted(
        rows,
        [hour_start("arrived_at").alias("hour_start"), "district"],
        F.sum("voters").alias("total_voters"),
        accepted_count().alias("n_lines"),
    )


POLL_FILES_SUMMARY_SQL = """
WITH lines AS (
    SELECT DISTINCT file_id, file_name, line_no, value, arrived_at FROM poll_lines
), fields AS (
    SELECT *, string_split(value, ',') AS f FROM lines
), flagged AS (
    SELECT *, line_no <> 1 AND len(f) >= 4 AND regexp_full_match(f[4], '[+-]?[0-9]+') AS ok FROM fields
)
SELECT file_id, any_value(file_name) AS file_name, any_value(arrived_at) AS arrived_at,
       COUNT(*) AS n_lines,
       coalesce(bool_or(line_no = 1 AND value = '""" + POLL_HEADER + """'), false) AS has_header,
       COUNT(*) FILTER (WHERE ok) AS n_accepted,
       COUNT(*) FILTER (WHERE line_no <> 1 AND NOT ok) AS n_rejected,
       CAST(coalesce(SUM(CASE WHEN ok THEN CAST(f[4] AS BIGINT) END), 0) AS BIGINT) AS voters_total
FROM flagged GROUP BY file_id
"""


def poll_files_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per received file: lines, header present, accepted and rejected lines, voters."""
    raw = poll_lines(spark, folder)
    return delivery_summary(raw, poll_records(raw), POLL_HEADER, "voters", "voters_total")


REPEATED_POLL_FILES_SQL = """
WITH lines AS (
    SELECT DISTINCT file_id, file_name, line_no, value, arrived_at FROM poll_lines
), files AS (
    SELECT file_id, any_value(file_name) AS file_name, any_value(arrived_at) AS arrived_at,
           string_agg(value, chr(10) ORDER BY line_no) AS content, COUNT(*) AS n
    FROM lines GROUP BY file_id
)
SELECT file_name, COUNT(*) AS n_files, MIN(arrived_at) AS first_arrived_at, MAX(arrived_at) AS last_arrived_at,
       COUNT(DISTINCT content || '|' || n) = 1 AS identical
FROM files GROUP BY file_name HAVING COUNT(*) >= 2
"""


def repeated_poll_files(spark: SparkSession, folder: str) -> DataFrame:
    """Polling files received more than once under one name, and whether the copies match."""
    return repeated_files(poll_lines(spark, folder))


VOTER_TOTALS_TAB_TEXT_SQL = ACCEPTED_POLL_LINES_SQL + """
SELECT district || chr(9) || CAST(CAST(SUM(voters) AS BIGINT) AS VARCHAR) AS line FROM accepted GROUP BY district
"""


def voter_totals_tab_text(spark: SparkSession, folder: str) -> DataFrame:
    """District totals as ``district<TAB>total`` lines, ascending by district."""
    totals = district_totals(poll_rows(poll_lines(spark, folder)))
    return totals.orderBy("district").select(tab_line(["district"], "total_voters").alias("line"))


VOTERS_BY_DISTRICT_INCREMENTAL_SQL = ACCEPTED_POLL_LINES_SQL + """
SELECT district, CAST(SUM(voters) AS BIGINT) AS total_voters, COUNT(*) AS n_lines,
       COUNT(DISTINCT file_id) AS n_files, MAX(arrived_at) AS last_arrived_at
FROM accepted GROUP BY district
"""
