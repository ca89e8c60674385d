"""Reading result folders written by earlier runs back into columns.

Two layouts exist: ``tuple`` lines ``(key,value)`` (count first for word
and pair counts) and ``tab`` lines ``key<TAB>value`` with space-joined
two-part keys.  All parsing is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.parse import field, strict_long
from linetally.functions.text import tokenizer_words

ONE_PART_KEY_JOBS = ("district_totals", "word_counts", "voter_mean")
TWO_PART_KEY_JOBS = ("pair_counts", "tax_sums")
COUNT_FIRST_JOBS = ("word_counts", "pair_counts")


def tuple_fields(value) -> Column:
    """Fields of a tuple line: parentheses deleted, split at every comma."""
    c = F.col(value) if isinstance(value, str) else value
    return F.split(F.translate(c, "()", ""), ",", -1)


def parse_tuple_lines(saved: DataFrame, value: str = "value") -> DataFrame:
    """Add ``field0``, ``field1``, ``n_fields`` and ``value`` (field 1 as an integer)."""
    fields = tuple_fields(value)
    return saved.select(
        *[c for c in saved.columns if c != value],
        field(fields, 0).alias("field0"),
        field(fields, 1).alias("field1"),
        F.size(fields).alias("n_fields"),
        strict_long(field(fields, 1)).alias("value"),
    )


def parse_kv_lines(saved: DataFrame, value: str = "value", job: str = "job") -> DataFrame:
    """Rows of tab-layout lines that hold a valid key and integer value.

    Tokens are runs of characters other than space, tab, LF, CR and FF.
    One-part-key jobs need exactly 2 tokens, two-part-key jobs exactly 3;
    the last token must be a strict integer.
    """
    tokens = tokenizer_words(F.col(value))
    n = F.size(tokens)
    two_part = F.col(job).isin(*TWO_PART_KEY_JOBS)
    need = F.when(two_part, F.lit(3)).when(F.col(job).isin(*ONE_PART_KEY_JOBS), F.lit(2))
    last = F.element_at(tokens, F.greatest(n, F.lit(1)))
    number = strict_long(last)
    parsed = saved.select(
        *[c for c in saved.columns if c != value],
        F.when(n > 0, tokens[0]).alias("key1"),
        F.when(two_part & (n > 1), tokens[1]).alias("key2"),
        number.alias("value"),
        ((n == need) & number.isNotNull()).alias("_ok"),
    )
    return parsed.where("_ok").drop("_ok")


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """``(key, total)`` from a result folder of ``(key,total)`` or ``key<TAB>total`` lines.

    The total follows the last separator; lines without a strict integer there are skipped.
    """
    v = F.col("value")
    is_tuple = v.startswith("(") & v.endswith(")")
    body = F.when(is_tuple, F.expr("substring(value, 2, length(value) - 2)")).otherwise(v)
    text = F.when(is_tuple, F.substring_index(body, ",", -1)).otherwise(F.substring_index(body, "\t", -1))
    rows = spark.read.option("lineSep", "\n").text(path).select(body.alias("body"), text.alias("text"))
    key = F.expr("left(body, length(body) - length(text) - 1)")
    return rows.select(key.alias("key"), strict_long("text").alias("total")).where("total is not null")


def saved_entries(saved: DataFrame) -> DataFrame:
    """``(job, run_id, key, value)`` from result lines of either layout, the key as one text.

    Tuple lines of word and pair counts are ``(value,key)``, cut at the first comma; those of
    other jobs are ``(key,value)``, cut at the last.  Tab lines are cut at the last tab.  Lines
    whose value is not a strict integer are skipped.
    """
    v = F.col("value")
    is_tuple = (F.col("layout") == "tuple") & v.startswith("(") & v.endswith(")")
    value_first = (F.col("layout") == "tuple") & F.col("job").isin(*COUNT_FIRST_JOBS)
    mark = F.when(F.col("layout") == "tuple", F.lit(",")).otherwise(F.lit("\t"))
    body = F.when(is_tuple, F.substr(v, F.lit(2), F.length(v) - 2)).when(F.col("layout") == "tab", v)
    cut = saved.select("job", "run_id", body.alias("body"), mark.alias("mark"), value_first.alias("value_first"))
    number = F.expr("if(value_first, substring_index(body, mark, 1), substring_index(body, mark, -1))")
    rest = F.expr("if(value_first, substr(body, length(number) + 2), left(body, length(body) - length(number) - 1))")
    rows = cut.where(F.contains("body", "mark")).withColumn("number", number)
    return rows.select("job", "run_id", rest.alias("key"), strict_long("number").alias("value")).where("value is not null")
