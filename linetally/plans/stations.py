"""Reports of single polling stations: turnout, repeated reports, election results.

A station may be reported more than once: a corrected report arrives in a later
file.  Where every station must count once, its latest accepted report stands:
the greatest arrival, then file id, then line number.  That choice is a maximum,
so each task first reduces its own lines to one report per station, copies of a
line change nothing, and reports can be merged in any order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.parse import csv_fields, field, strict_long
from linetally.operators.lines import distinct_lines, drop_first_line
from linetally.operators.records import keep_where
from linetally.sources.tables import POLL_LINES, STATION_LINES, read_table

ORIGIN = ("arrived_at", "file_id", "line_no")
STATION = {"district": 0, "station_id": 2}
RESULTS = {"voters": 3, "ballots_cast": 5, "list_a": 6, "list_b": 7, "list_c": 8}
LISTS = ("list_a", "list_b", "list_c")


def reports(lines: DataFrame, labels: Mapping[str, int], numbers: Mapping[str, int]) -> DataFrame:
    """Accepted lines with their origin, ``labels`` as written and ``numbers`` as integers.

    Both map a column to its comma-separated field.  A line is accepted when
    every number is a strict 64-bit integer.  No shuffle; stored copies stay.
    """
    fields = F.col("_fields")
    parsed = drop_first_line(lines).withColumn("_fields", csv_fields("value")).select(
        *ORIGIN,
        *(field(fields, i).alias(name) for name, i in labels.items()),
        *(strict_long(field(fields, i)).alias(name) for name, i in numbers.items()),
    )
    complete = F.lit(True)
    for name in numbers:
        complete = complete & F.col(name).isNotNull()
    return keep_where(parsed, complete)


def latest_reports(rows: DataFrame) -> DataFrame:
    """The latest report of each station, with the columns of ``rows``."""
    rest = [c for c in rows.columns if c not in STATION and c not in ORIGIN]
    latest = rows.groupBy(*STATION).agg(F.max(F.struct(*ORIGIN, *rest)).alias("_latest"))
    return latest.select(*STATION, "_latest.*").select(*rows.columns)


def ratio(part: str, whole: str) -> Column:
    """``part / whole`` as a double, null when ``whole`` is 0."""
    return F.when(F.col(whole) != 0, F.col(part).cast("double") / F.col(whole).cast("double"))


def district_results(latest: DataFrame) -> DataFrame:
    """Per district: stations, summed results, turnout, and the list with the most votes."""
    sums = latest.groupBy("district").agg(
        F.count("*").alias("n_stations"), *(F.sum(c).alias(c) for c in RESULTS)
    )
    winner = F.lit(None).cast("string")
    for name in LISTS:
        ahead = F.lit(True)
        for other in LISTS:
            if other != name:
                ahead = ahead & (F.col(name) > F.col(other))
        winner = F.when(ahead, F.lit(name)).otherwise(winner)
    return sums.select("*", ratio("ballots_cast", "voters").alias("turnout"), winner.alias("winner"))


STATION_TURNOUT_SQL = """
WITH lines AS (
    SELECT DISTINCT file_id, line_no, string_split(value, ',') AS f FROM poll_lines WHERE line_no <> 1
), rows AS (
    SELECT f[1] AS district, f[2] AS commission, f[3] AS station,
           TRY_CAST(f[4] AS BIGINT) AS voters, TRY_CAST(f[6] AS BIGINT) AS ballots_cast
    FROM lines
    WHERE len(f) >= 6 AND regexp_full_match(f[4], '[+-]?[0-9]+') AND regexp_full_match(f[6], '[+-]?[0-9]+')
)
SELECT district, commission, station, CAST(SUM(voters) AS BIGINT) AS voters,
       CAST(SUM(ballots_cast) AS BIGINT) AS ballots_cast,
       CASE WHEN SUM(voters) <> 0 THEN CAST(SUM(ballots_cast) AS DOUBLE) / CAST(SUM(voters) AS DOUBLE) END AS turnout
FROM rows WHERE voters IS NOT NULL AND ballots_cast IS NOT NULL
GROUP BY ALL
"""


def station_turnout(spark: SparkSession, folder: str) -> DataFrame:
    """Voters, ballots cast and turnout per polling station, all its lines added up."""
    labels = {"district": 0, "commission": 1, "station": 2}
    rows = distinct_lines(reports(read_table(spark, folder, POLL_LINES), labels, {"voters": 3, "ballots_cast": 5}))
    sums = rows.groupBy(*labels).agg(F.sum("voters").alias("voters"), F.sum("ballots_cast").alias("ballots_cast"))
    return sums.select("*", ratio("ballots_cast", "voters").alias("turnout"))


STATIONS_REPORTED_TWICE_SQL = """
WITH lines AS (
    SELECT DISTINCT file_id, line_no, arrived_at, string_split(value, ',') AS f FROM station_lines WHERE line_no <> 1
), rows AS (
    SELECT file_id, line_no, arrived_at, f[1] AS district, f[3] AS station_id, TRY_CAST(f[4] AS BIGINT) AS voters
    FROM lines WHERE len(f) >= 4 AND regexp_full_match(f[4], '[+-]?[0-9]+')
)
SELECT district, station_id, COUNT(DISTINCT file_id) AS n_files,
       MIN(arrived_at) AS first_arrived_at, MAX(arrived_at) AS last_arrived_at,
       MIN(voters) = MAX(voters) AS same_voters,
       CAST(SUM(voters) - arg_max(voters, (arrived_at, file_id, line_no)) AS BIGINT) AS excess_voters
FROM rows WHERE voters IS NOT NULL
GROUP BY district, station_id HAVING COUNT(DISTINCT file_id) > 1
"""


def stations_reported_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Stations found in several files, whether the voters agree, and what adding them all up overcounts."""
    rows = distinct_lines(reports(read_table(spark, folder, STATION_LINES), STATION, {"voters": 3}))
    # one row per station and file, so that files are counted without a distinct count
    found = rows.groupBy(*STATION, "file_id").agg(
        F.min("arrived_at").alias("first"),
        F.max("arrived_at").alias("last"),
        F.min("voters").alias("least"),
        F.max("voters").alias("most"),
        F.sum("voters").alias("total"),
        F.max(F.struct(*ORIGIN, "voters")).alias("latest"),
    )
    return (
        found.groupBy(*STATION)
        .agg(
            F.count("*").alias("n_files"),
            F.min("first").alias("first_arrived_at"),
            F.max("last").alias("last_arrived_at"),
            (F.min("least") == F.max("most")).alias("same_voters"),
            (F.sum("total") - F.max("latest")["voters"]).alias("excess_voters"),
        )
        .where("n_files > 1")
    )


ELECTION_RESULT_BY_DISTRICT_SQL = """
WITH lines AS (
    SELECT DISTINCT file_id, line_no, arrived_at, string_split(value, ',') AS f FROM station_lines WHERE line_no <> 1
), rows AS (
    SELECT file_id, line_no, arrived_at, f[1] AS district, f[3] AS station_id,
           TRY_CAST(f[4] AS BIGINT) AS voters, TRY_CAST(f[6] AS BIGINT) AS ballots_cast,
           TRY_CAST(f[7] AS BIGINT) AS list_a, TRY_CAST(f[8] AS BIGINT) AS list_b, TRY_CAST(f[9] AS BIGINT) AS list_c
    FROM lines
    WHERE len(f) >= 9 AND len(list_filter([f[4], f[6], f[7], f[8], f[9]], lambda x: regexp_full_match(x, '[+-]?[0-9]+'))) = 5
), latest AS (
    SELECT * FROM rows
    WHERE voters IS NOT NULL AND ballots_cast IS NOT NULL AND list_a IS NOT NULL AND list_b IS NOT NULL AND list_c IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY district, station_id ORDER BY arrived_at DESC, file_id DESC, line_no DESC) = 1
), sums AS (
    SELECT district, COUNT(*) AS n_stations, CAST(SUM(voters) AS BIGINT) AS voters,
           CAST(SUM(ballots_cast) AS BIGINT) AS ballots_cast, CAST(SUM(list_a) AS BIGINT) AS a,
           CAST(SUM(list_b) AS BIGINT) AS b, CAST(SUM(list_c) AS BIGINT) AS c
    FROM latest GROUP BY district
)
SELECT district, n_stations, voters, ballots_cast, a AS list_a, b AS list_b, c AS list_c,
       CASE WHEN voters <> 0 THEN CAST(ballots_cast AS DOUBLE) / CAST(voters AS DOUBLE) END AS turnout,
       CASE WHEN a > b AND a > c THEN 'list_a' WHEN b > a AND b > c THEN 'list_b' WHEN c > a AND c > b THEN 'list_c' END AS winner
FROM sums
"""


def election_result_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Turnout, votes per list and winner of every district, each station counted once by its latest report."""
    return district_results(latest_reports(reports(read_table(spark, folder, STATION_LINES), STATION, RESULTS)))


# accepted reports with all figures, each stored line once
REPORTS_SQL = """
WITH lines AS (
    SELECT DISTINCT file_id, line_no, arrived_at, string_split(value, ',') AS f FROM station_lines WHERE line_no <> 1
), reports AS (
    SELECT file_id, line_no, arrived_at, f[1] AS district, f[3] AS station_id,
           TRY_CAST(f[4] AS BIGINT) AS voters, TRY_CAST(f[6] AS BIGINT) AS ballots_cast,
           TRY_CAST(f[7] AS BIGINT) AS list_a, TRY_CAST(f[8] AS BIGINT) AS list_b, TRY_CAST(f[9] AS BIGINT) AS list_c
    FROM lines
    WHERE len(f) >= 9 AND len(list_filter([f[4], f[6], f[7], f[8], f[9]], lambda x: regexp_full_match(x, '[+-]?[0-9]+'))) = 5
), accepted AS (SELECT * FROM reports WHERE voters + ballots_cast + list_a + list_b + list_c IS NOT NULL)
"""
VOTES_BY_TURNOUT_SQL = REPORTS_SQL + """
, latest AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY district, station_id ORDER BY arrived_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT CASE WHEN voters > 0 AND ballots_cast >= 0 THEN CAST(least(101, (100 * ballots_cast::HUGEINT) // voters) AS INT) END AS turnout_pct,
       COUNT(*) AS n_stations, SUM(voters)::BIGINT AS voters, SUM(ballots_cast)::BIGINT AS ballots_cast,
       SUM(list_a)::BIGINT AS list_a, SUM(list_b)::BIGINT AS list_b, SUM(list_c)::BIGINT AS list_c
FROM latest GROUP BY 1
"""


def votes_by_turnout(spark: SparkSession, folder: str) -> DataFrame:
    """Stations and votes per list at each whole percent of turnout, to see whom unusual turnout favours.

    101 stands for more than 100 %; null for stations without a meaningful turnout.
    """
    latest = latest_reports(reports(read_table(spark, folder, STATION_LINES), STATION, RESULTS))
    voters, cast = (F.col(c).cast("decimal(20,0)") for c in ("voters", "ballots_cast"))
    over = 100 * cast >= 101 * voters
    # the quotient is exact and at most 100
    percent = F.when(over, F.lit(101)).otherwise(F.floor(F.try_divide(100 * F.when(~over, cast), voters)).cast("int"))
    known = (F.col("voters") > 0) & (F.col("ballots_cast") >= 0)
    placed = latest.withColumn("turnout_pct", F.when(known, percent))
    return placed.groupBy("turnout_pct").agg(F.count("*").alias("n_stations"), *(F.sum(c).alias(c) for c in RESULTS))


STATION_REPORT_HISTORY_SQL = REPORTS_SQL + """
, changes AS (
    SELECT *, (voters, ballots_cast, list_a, list_b, list_c) IS DISTINCT FROM
              lag((voters, ballots_cast, list_a, list_b, list_c)) OVER w AS opens
    FROM accepted WINDOW w AS (PARTITION BY district, station_id ORDER BY arrived_at, file_id, line_no)
), versions AS (
    SELECT *, CAST(SUM(CAST(opens AS INT)) OVER (PARTITION BY district, station_id ORDER BY arrived_at, file_id, line_no) AS INT) AS version
    FROM changes
), spans AS (
    SELECT district, station_id, version, MIN(arrived_at) AS valid_from, COUNT(*) AS n_reports,
           voters, ballots_cast, list_a, list_b, list_c
    FROM versions GROUP BY ALL
)
SELECT district, station_id, version, valid_from,
       lead(valid_from) OVER (PARTITION BY district, station_id ORDER BY version) AS valid_to,
       n_reports, voters, ballots_cast, list_a, list_b, list_c
FROM spans
"""


def station_report_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every set of figures that a station reported and how long it stood, to recompute the result of any past moment.

    Reports that repeat the figures before them prolong a version.  All windows and the
    aggregate share one shuffle, on the station.
    """
    rows = distinct_lines(reports(read_table(spark, folder, STATION_LINES), STATION, RESULTS))
    in_order = Window.partitionBy(*STATION).orderBy(*ORIGIN)
    figures = F.struct(*RESULTS)
    opens = ~figures.eqNullSafe(F.lag(figures).over(in_order))
    versions = rows.withColumn("_opens", opens.cast("int")).withColumn("version", F.sum("_opens").over(in_order).cast("int"))
    spans = versions.groupBy(*STATION, "version", *RESULTS).agg(F.min("arrived_at").alias("valid_from"), F.count("*").alias("n_reports"))
    following = F.lead("valid_from").over(Window.partitionBy(*STATION).orderBy("version"))
    return spans.withColumn("valid_to", following).select(*STATION, "version", "valid_from", "valid_to", "n_reports", *RESULTS)
