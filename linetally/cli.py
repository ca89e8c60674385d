"""Path-to-path jobs: ``python -m linetally <job> <input path> <output path>``.

The input is a text file or a folder of them (polling or tax CSV files, or
corpus text files).  The output folder must not exist; each job writes its
result folders inside it, in the layouts earlier runs used:

=====================  ==========================================================
voters_by_district     ``tab/`` district<TAB>total; ``tuple/`` (district,total), one part file
voter_mean_per_record  ``components/`` PEOPLE<TAB>total, count<TAB>n; ``mean/`` bare number
voter_mean_per_district ``mean/`` bare number (also printed)
voter_mean_from_totals ``mean/`` the same, from a result folder of voters_by_district
tax_by_state_category  ``tuple/`` (state category,total), one part file; ``tab/`` state category<TAB>total
tax_rows_sorted        ``sum/`` and ``sort/`` state category<TAB>amount, sorted
word_count_raw         ``count/`` word<TAB>count; ``sort/`` count<TAB>word, most frequent first
word_count_cleaned     ``cleaned/`` the cleaned corpus; ``sort/`` count<TAB>word
word_count_inline      ``tuple/`` (count,word), one part file
pair_count_raw         ``count/`` word1 word2<TAB>count; ``sort/`` count<TAB>word1 word2
pair_count_cleaned     ``cleaned/`` the cleaned corpus; ``sort/`` count<TAB>word1 word2
pair_count_carry       ``tuple/`` (count,word1 word2), one part file
=====================  ==========================================================

Jobs listed in :data:`linetally.plans.exports.EXPORTS` (header-free lines,
quarantine tables, the deduplicated corpus, the cleaned corpus, rendered
result lines) instead read a folder of stored tables as input and write
their result straight to the output path.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.render import java_double_text
from linetally.functions.text import ascii_words, single_pass_words, tokenizer_words, unicode_words
from linetally.operators.lines import drop_first_line, pairs_across_lines, pairs_within
from linetally.operators.records import poll_records, tax_records
from linetally.plans import corpus, exports, tax, voting
from linetally.sources import sinks, storage
from linetally.sources.saved import read_totals
from linetally.sources.text_files import read_lines, read_numbered_lines


def _sorted_counts(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("freq")).orderBy(F.desc("freq"), *keys)


def _pair_label() -> F.Column:
    return F.concat_ws(" ", "word1", "word2")


def _write_mean(stats: DataFrame, out: str) -> None:
    mean = storage.stored(stats.select(java_double_text("mean_voters").alias("m")), "mean")
    sinks.write_scalar(mean, "m", f"{out}/mean")
    print(mean.first()["m"])


def run(spark: SparkSession, job: str, source: str, out: str) -> None:
    if job in exports.EXPORTS:
        exports.export(spark, job, source, out)
        return
    if storage.exists(spark, out):
        raise FileExistsError(f"output folder {out} already exists")
    if job == "voter_mean_from_totals":
        _write_mean(voting.mean_of_totals(read_totals(spark, source), "total"), out)
        return
    if job in ("voters_by_district", "voter_mean_per_record", "voter_mean_per_district"):
        rows = drop_first_line(read_numbered_lines(spark, source, ("district", "voters", "reason"), poll_records))
        if job == "voters_by_district":
            totals = storage.stored(voting.district_totals(rows), "totals").orderBy("district")
            sinks.write_kv_text(totals, ["district"], "total_voters", f"{out}/tab")
            sinks.write_tuple_text(totals, F.col("district"), F.col("total_voters"), f"{out}/tuple")
            return
        if job == "voter_mean_per_record":
            stats = storage.stored(voting.mean_per_record(rows), "mean")
            parts = stats.select(F.explode(F.array(
                F.concat(F.lit("PEOPLE\t"), F.col("total_voters").cast("string")),
                F.concat(F.lit("count\t"), F.col("n_records").cast("string")),
            )).alias("value"))
            sinks.write_text(parts.coalesce(1), f"{out}/components")
        else:
            stats = voting.mean_of_district_totals(rows)
        _write_mean(stats, out)
        return
    if job in ("tax_by_state_category", "tax_rows_sorted"):
        rows = drop_first_line(read_numbered_lines(spark, source, ("state", "category", "amount", "reason"), tax_records))
        if job == "tax_by_state_category":
            totals = storage.stored(tax.totals_by(rows, ["state", "category"]), "totals").orderBy("state", "category")
            sinks.write_tuple_text(totals, F.concat_ws(" ", "state", "category"), F.col("total_amount"), f"{out}/tuple")
            sinks.write_kv_text(totals, ["state", "category"], "total_amount", f"{out}/tab")
            return
        ordered = rows.where("reason is null").select("state", "category", "amount").orderBy("state", "category", "amount")
        sinks.write_kv_text(ordered, ["state", "category"], "amount", f"{out}/sum")
        sinks.write_kv_text(ordered, ["state", "category"], "amount", f"{out}/sort")
        return
    lines = read_lines(spark, source)
    if job == "word_count_raw":
        counts = _sorted_counts(lines.select(F.explode(tokenizer_words("value")).alias("word")), ["word"])
        sinks.write_kv_text(counts.orderBy("word"), ["word"], "freq", f"{out}/count")
        sinks.write_text(counts.select(F.concat_ws("\t", F.col("freq").cast("string"), "word")), f"{out}/sort")
    elif job in ("word_count_cleaned", "pair_count_cleaned"):
        # cleaned once, then counted from what was cleaned
        fragments = read_numbered_lines(spark, source, ("fragment",), lambda df: df.withColumn("fragment", corpus.cleaned_text("value")))
        sinks.write_lines(fragments.orderBy("file_id", "line_no"), "fragment", f"{out}/cleaned")
        if job == "word_count_cleaned":
            counts = _sorted_counts(fragments.select(F.explode(unicode_words("fragment")).alias("word")), ["word"])
            sinks.write_text(counts.select(F.concat_ws("\t", F.col("freq").cast("string"), "word")), f"{out}/sort")
        else:
            pairs = pairs_across_lines(fragments, ["file_id"], unicode_words("fragment"))
            counts = _sorted_counts(pairs, ["word1", "word2"])
            sinks.write_text(counts.select(F.concat_ws("\t", F.col("freq").cast("string"), _pair_label())), f"{out}/sort")
    elif job == "word_count_inline":
        counts = _sorted_counts(lines.select(F.explode(single_pass_words("value")).alias("word")), ["word"])
        sinks.write_tuple_text(counts, F.col("freq"), F.col("word"), f"{out}/tuple")
    elif job == "pair_count_raw":
        pairs = pairs_within(lines.select(ascii_words("value").alias("_w")), "_w")
        counts = _sorted_counts(pairs, ["word1", "word2"])
        sinks.write_kv_text(counts.orderBy("word1", "word2"), [_pair_label()], "freq", f"{out}/count")
        sinks.write_text(counts.select(F.concat_ws("\t", F.col("freq").cast("string"), _pair_label())), f"{out}/sort")
    elif job == "pair_count_carry":
        numbered = read_numbered_lines(spark, source, ("value",))
        pairs = pairs_across_lines(numbered, ["file_id"], single_pass_words("value"), carry_empty=False)
        counts = _sorted_counts(pairs, ["word1", "word2"])
        sinks.write_tuple_text(counts, F.col("freq"), _pair_label(), f"{out}/tuple")
    else:
        raise ValueError(f"unknown job {job!r}")


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 3:
        print("usage: python -m linetally <job> <input path> <output path>", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"linetally {args[0]}").getOrCreate()
    run(spark, *args)
    return 0
