"""Jobs over archived result lines (``saved_outputs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.sources.saved import parse_kv_lines, parse_tuple_lines, saved_entries
from linetally.sources.tables import SAVED_OUTPUTS, read_table

READ_SAVED_TUPLES_SQL = """
WITH f AS (
    SELECT run_id, job, part_file, line_no, string_split(replace(replace(value, '(', ''), ')', ''), ',') AS f
    FROM saved_outputs WHERE layout = 'tuple'
)
SELECT run_id, job, part_file, line_no, f[1] AS field0, CASE WHEN len(f) >= 2 THEN f[2] END AS field1,
       CAST(len(f) AS INTEGER) AS n_fields,
       CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN CAST(f[2] AS BIGINT) END AS value
FROM f
"""


def saved_outputs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SAVED_OUTPUTS)


def read_saved_tuples(spark: SparkSession, folder: str) -> DataFrame:
    """``(key,value)`` result lines back into columns."""
    saved = saved_outputs(spark, folder).where(F.col("layout") == "tuple")
    return parse_tuple_lines(saved.select("run_id", "job", "part_file", "line_no", "value"))


READ_SAVED_KV_SQL = r"""
WITH t AS (
    SELECT run_id, job, part_file, line_no,
           regexp_extract_all(value, '[^\x{20}\x{9}\x{A}\x{D}\x{C}]+') AS t
    FROM saved_outputs WHERE layout = 'tab'
)
SELECT run_id, job, part_file, line_no, t[1] AS key1,
       CASE WHEN job IN ('pair_counts', 'tax_sums') THEN t[2] END AS key2,
       CAST(t[len(t)] AS BIGINT) AS value
FROM t
WHERE len(t) = CASE WHEN job IN ('pair_counts', 'tax_sums') THEN 3
                    WHEN job IN ('district_totals', 'word_counts', 'voter_mean') THEN 2 END
  AND regexp_full_match(t[len(t)], '[+-]?[0-9]+')
"""


def read_saved_kv(spark: SparkSession, folder: str) -> DataFrame:
    """``key<TAB>value`` result lines back into columns, one- or two-part keys."""
    saved = saved_outputs(spark, folder).where(F.col("layout") == "tab")
    return parse_kv_lines(saved.select("run_id", "job", "part_file", "line_no", "value"))


MERGE_SAVED_WORD_COUNTS_SQL = r"""
WITH w AS (SELECT * FROM saved_outputs WHERE job = 'word_counts'),
entries AS (
    SELECT run_id,
           CASE WHEN layout = 'tuple' AND value LIKE '(%)' AND length(value) >= 2
                     AND instr(value[2:length(value) - 1], ',') > 0
                THEN value[2:length(value) - 1][instr(value[2:length(value) - 1], ',') + 1:]
                WHEN layout = 'tab' AND instr(value, chr(9)) > 0
                THEN value[1:length(value) - length(string_split(value, chr(9))[-1]) - 1] END AS word,
           CASE WHEN layout = 'tuple' AND value LIKE '(%)' AND length(value) >= 2
                     AND instr(value[2:length(value) - 1], ',') > 0
                THEN split_part(value[2:length(value) - 1], ',', 1)
                WHEN layout = 'tab' AND instr(value, chr(9)) > 0
                THEN string_split(value, chr(9))[-1] END AS count_text
    FROM w
)
SELECT word, CAST(SUM(CAST(count_text AS BIGINT)) AS BIGINT) AS total, COUNT(DISTINCT run_id) AS n_runs
FROM entries WHERE word IS NOT NULL AND regexp_full_match(count_text, '[+-]?[0-9]+')
GROUP BY word
"""


def merge_saved_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One frequency list from all archived word-count runs, either layout."""
    saved = saved_outputs(spark, folder).where(F.col("job") == "word_counts")
    merged = saved_entries(saved).groupBy(F.col("key").alias("word")).agg(
        F.sum("value").alias("total"), F.countDistinct("run_id").alias("n_runs")
    )
    return merged.orderBy(F.desc("total"), F.asc("word"))


VOTER_MEAN_FROM_SAVED_TOTALS_SQL = """
WITH f AS (
    SELECT run_id, string_split(replace(replace(value, '(', ''), ')', ''), ',') AS f
    FROM saved_outputs WHERE job = 'district_totals' AND layout = 'tuple'
), v AS (
    SELECT run_id, CAST(f[2] AS BIGINT) AS v FROM f
    WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+')
)
SELECT run_id, COUNT(*) AS n_lines, CAST(SUM(v) AS BIGINT) AS total, SUM(v) / COUNT(*) AS mean_total
FROM v GROUP BY run_id
"""


def voter_mean_from_saved_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of saved ``(district,total)`` values, one mean per earlier run."""
    saved = saved_outputs(spark, folder).where(
        (F.col("job") == "district_totals") & (F.col("layout") == "tuple")
    )
    values = parse_tuple_lines(saved.select("run_id", "value")).where(F.col("value").isNotNull())
    return values.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("value").alias("total")
    ).withColumn("mean_total", F.col("total").cast("double") / F.col("n_lines"))


#: Jobs whose saved results are compared from run to run.
COMPARED_JOBS = ("district_totals", "tax_sums", "word_counts", "pair_counts")

SAVED_RUN_CHANGES_SQL = """
WITH s AS (
    SELECT *, layout = 'tuple' AND job IN ('word_counts', 'pair_counts') AS value_first,
           CASE WHEN layout = 'tuple' THEN ',' ELSE chr(9) END AS mark,
           CASE WHEN layout = 'tab' THEN value
                WHEN value LIKE '(%)' THEN value[2:length(value) - 1] END AS body
    FROM saved_outputs WHERE job IN ('district_totals', 'tax_sums', 'word_counts', 'pair_counts')
), e AS (
    SELECT *, string_split(body, mark) AS f, CASE WHEN value_first THEN f[1] ELSE f[-1] END AS number
    FROM s WHERE contains(body, mark)
), t AS (
    SELECT job, run_id, CASE WHEN value_first THEN body[length(number) + 2:] ELSE body[1:length(body) - length(number) - 1] END AS key,
           CAST(SUM(TRY_CAST(number AS BIGINT)) AS BIGINT) AS value
    FROM e WHERE regexp_full_match(number, '[+-]?[0-9]+') AND TRY_CAST(number AS BIGINT) IS NOT NULL GROUP BY ALL
), runs AS (
    SELECT job, run_id, lag(run_id) OVER (PARTITION BY job ORDER BY MAX(written_at), run_id) AS previous_run_id
    FROM s GROUP BY job, run_id
), keys AS (
    SELECT r.job, r.run_id, r.previous_run_id, t.key
    FROM runs r JOIN t ON t.job = r.job AND t.run_id IN (r.run_id, r.previous_run_id)
    WHERE r.previous_run_id IS NOT NULL GROUP BY ALL
)
SELECT k.job, k.run_id, k.key, k.previous_run_id, p.value AS previous_value, n.value
FROM keys k
LEFT JOIN t n ON n.job = k.job AND n.run_id = k.run_id AND n.key = k.key
LEFT JOIN t p ON p.job = k.job AND p.run_id = k.previous_run_id AND p.key = k.key
WHERE n.value IS DISTINCT FROM p.value
"""


def saved_run_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that are new, gone or have another value in a job's saved run than in the run before.

    Runs of a job follow one another by the time of their last line, then by number.  Every
    value is handed to its own run and to the next one, where one aggregate puts both side by
    side; no run is joined with another.
    """
    saved = saved_outputs(spark, folder).where(F.col("job").isin(*COMPARED_JOBS))
    order = Window.partitionBy("job").orderBy("written_at", "run_id")
    runs = saved.groupBy("job", "run_id").agg(F.max("written_at").alias("written_at")).select(
        "job", "run_id", F.lag("run_id").over(order).alias("before"), F.lead("run_id").over(order).alias("after")
    )
    values = saved_entries(saved).groupBy("job", "run_id", "key").agg(F.sum("value").alias("value"))
    none = F.lit(None).cast("long")
    sides = F.array(
        F.struct(F.col("run_id").alias("run"), F.col("before").alias("previous_run_id"), none.alias("previous_value"), F.col("value").alias("new_value")),
        F.struct(F.col("after").alias("run"), F.col("run_id").alias("previous_run_id"), F.col("value").alias("previous_value"), none.alias("new_value")),
    )
    compared = values.join(runs, ["job", "run_id"]).select("job", "key", F.inline(sides)).where("run is not null and previous_run_id is not null")
    return (
        compared.groupBy("job", F.col("run").alias("run_id"), "key", "previous_run_id")
        .agg(F.max("previous_value").alias("previous_value"), F.max("new_value").alias("value"))
        .where("not (value <=> previous_value)")
    )
