"""Jobs over whole uploaded files: decode lossily, then run the usual parsers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.text import cleaned_words
from linetally.operators.records import poll_records
from linetally.plans.corpus import cleaned_text, frequency_list
from linetally.plans.voting import district_totals
from linetally.sources.tables import RAW_UPLOADS, read_table
from linetally.sources.uploads import decode_utf8_lossy, upload_lines, uploads_of_kind


def raw_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RAW_UPLOADS)


def read_uploads_lossy(spark: SparkSession, folder: str) -> DataFrame:
    """``(upload_id, line_no, line)`` for every line of every upload."""
    return upload_lines(raw_uploads(spark, folder))


def voters_by_district_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """District voter totals straight from uploaded polling CSV files.

    Each upload is one file, so no line is stored twice; line 1 of each
    upload is the header slot.
    """
    lines = upload_lines(uploads_of_kind(raw_uploads(spark, folder), "poll"))
    rows = poll_records(lines.where(F.col("line_no") != 1), value="line")
    return district_totals(rows).orderBy("district")


def word_count_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned word frequencies of uploaded text files, most frequent first.

    Words are split within lines; no cleaned word holds a line terminator,
    so this equals splitting the whole decoded file.
    """
    lines = upload_lines(uploads_of_kind(raw_uploads(spark, folder), "text"))
    words = lines.select(F.explode(cleaned_words(F.col("line"))).alias("word"))
    return frequency_list(words)


def preprocess_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """``(upload_id, file_name, content)``: uploads made ready for the counting jobs.

    Texts become one line of cleaned words, each followed by a space.  Polling
    and tax files lose their first line, and their lines end at LF.
    """
    uploads = raw_uploads(spark, folder)
    text, poll, tax = (uploads_of_kind(uploads, kind) for kind in ("text", "poll", "tax"))
    headed = poll.unionByName(tax).withColumn("_text", decode_utf8_lossy("body"))
    without_header = F.regexp_replace("_text", r"\A[^\r\n]*(\r\n|\r|\n|\z)", "")
    return (
        text.withColumn("_text", decode_utf8_lossy("body"))
        .select("upload_id", "file_name", cleaned_text("_text").alias("content"))
        .unionByName(headed.select("upload_id", "file_name", F.regexp_replace(without_header, r"\r\n|\r", "\n").alias("content")))
    )
