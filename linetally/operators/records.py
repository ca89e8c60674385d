"""Typed records parsed from raw CSV lines, with a reason for every reject.

Polling lines keep field 0 (district) and field 3 (voters); tax lines keep
field 1 (state), field 3 (income category) and field 4 (amount).  Fields
are split at every comma with quotes not honoured, so a quoted comma
shifts later fields, and the line is judged on the shifted field.

Every function here is narrow (no shuffle).  Callers remove stored copies
and header slots with :mod:`linetally.operators.lines`; doing that after
parsing keeps the shuffle to the few typed columns instead of whole lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.parse import (
    csv_fields,
    exact_cut,
    field,
    is_strict_int,
    java_trim,
    single_precision_value,
    whole_from_exact,
    whole_from_single,
)
from linetally.functions.patterns import NUMBER_LITERAL, anchored
from linetally.operators.lines import distinct_lines, drop_first_line

POLL_MIN_FIELDS = 4
TAX_MIN_FIELDS = 5
LINE_KEY = ("file_id", "line_no")


def poll_records(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``district``, ``voters_text``, ``voters`` and ``reason`` to lines.

    ``reason`` is null for an accepted line, else ``blank`` (empty value),
    ``short`` (fewer than 4 fields) or ``bad_voters`` (field 3 is not a
    strict integer: headers, ``' 7'``, ``'7.0'``, ``''``, ``'n/a'``).
    Intermediate values are separate columns so each is computed once.
    """
    staged = lines.withColumn("_fields", csv_fields(value))
    fields = F.col("_fields")
    staged = staged.withColumns({"district": field(fields, 0), "voters_text": field(fields, 3)})
    staged = staged.withColumn(
        "reason",
        F.when(F.col(value) == "", F.lit("blank"))
        .when(F.size(fields) < POLL_MIN_FIELDS, F.lit("short"))
        .when(~is_strict_int(F.col("voters_text")), F.lit("bad_voters")),
    )
    staged = staged.withColumn("voters", F.when(F.col("reason").isNull(), F.col("voters_text").try_cast("long")))
    return staged.select(*lines.columns, "district", "voters_text", "voters", "reason")


def tax_records(lines: DataFrame, value: str = "value", with_exact: bool = False) -> DataFrame:
    """Add ``state``, ``category``, ``amount_text``, ``amount`` and ``reason``.

    ``amount`` is the whole amount (single precision, cut toward zero, NaN
    as 0, clamped to 32 bits).  ``reason`` is null for an accepted line,
    else ``blank``, ``short`` (fewer than 5 fields) or ``bad_amount``.
    With ``with_exact``, ``exact_amount`` is the same cut without single
    precision.  Intermediate values are separate columns so each is
    computed once.
    """
    staged = lines.withColumn("_fields", csv_fields(value))
    fields = F.col("_fields")
    staged = staged.withColumns(
        {"state": field(fields, 1), "category": field(fields, 3), "amount_text": field(fields, 4)}
    )
    staged = staged.withColumn("_trimmed", java_trim("amount_text"))
    staged = staged.withColumn(
        "reason",
        F.when(F.col(value) == "", F.lit("blank"))
        .when(F.size(fields) < TAX_MIN_FIELDS, F.lit("short"))
        .when(~F.col("_trimmed").rlike(anchored(NUMBER_LITERAL)), F.lit("bad_amount")),
    )
    ok = F.col("reason").isNull()
    staged = staged.withColumn("_single", F.when(ok, single_precision_value("_trimmed")))
    staged = staged.withColumn("amount", F.when(ok, whole_from_single("_trimmed", "_single")))
    extra = []
    if with_exact:
        staged = staged.withColumn("_cut", F.when(ok, exact_cut("_trimmed")))
        staged = staged.withColumn("exact_amount", F.when(ok, whole_from_exact("_trimmed", "_cut")))
        extra = ["exact_amount"]
    return staged.select(*lines.columns, "state", "category", "amount_text", "amount", *extra, "reason")


def poll_data(lines: DataFrame, columns=("file_id", "line_no", "district", "voters", "arrived_at", "reason")) -> DataFrame:
    """Parsed polling lines without header slots, one row per stored line key.

    The copy removal runs on the narrow typed columns, so its shuffle moves
    a few numbers and a short district code per line, never whole lines.
    """
    parsed = poll_records(drop_first_line(lines))
    return distinct_lines(parsed.select(*columns))


def tax_data(lines: DataFrame, columns=("file_id", "line_no", "state", "category", "amount", "arrived_at", "reason")) -> DataFrame:
    """Parsed tax lines without header slots, one row per stored line key."""
    parsed = tax_records(drop_first_line(lines), with_exact="exact_amount" in columns)
    return distinct_lines(parsed.select(*columns))


def accepted(records: DataFrame) -> DataFrame:
    """Rows whose line parsed (kept without a filter the parse would be copied into)."""
    return keep_where(records, F.col("reason").isNull())


def rejected(records: DataFrame) -> DataFrame:
    """Rows whose line did not parse (kept without a filter the parse would be copied into)."""
    return keep_where(records, F.col("reason").isNotNull())


def accepted_count() -> F.Column:
    """Number of accepted lines in a group (``reason`` is null)."""
    return F.count(F.when(F.col("reason").isNull(), 1))


def aggregate_accepted(records: DataFrame, keys, *aggregates, rollup: bool = False) -> DataFrame:
    """Aggregate accepted lines per key, keeping keys with an accepted line.

    ``records`` keep their rejected lines, whose measures are null, so sums,
    extremes and quantiles see accepted lines only.  Selecting accepted
    lines with a row filter instead would be pushed below the copy removal
    and make every line be parsed a second time inside the filter; a
    condition on an aggregate result stays where it is.
    """
    grouped = records.rollup(*keys) if rollup else records.groupBy(*keys)
    return grouped.agg(accepted_count().alias("_accepted"), *aggregates).where(F.col("_accepted") > 0).drop(
        "_accepted"
    )


def keep_where(df: DataFrame, condition: F.Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, without a ``Filter`` node.

    Use when the condition reads expensive computed columns: Catalyst pushes
    a filter below projections and aggregates by copying those computations
    into it, so they would run again (and per input row instead of per
    group).  Exploding a zero-or-one-element array keeps rows at the point
    where it is written.
    """
    packed = F.when(condition, F.array(F.struct(*[F.col(c) for c in df.columns])))
    return df.select(F.explode(packed).alias("_kept")).select("_kept.*")
