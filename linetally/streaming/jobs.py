"""Structured Streaming jobs that keep totals current while lines arrive.

Shape of every job: a file stream over the stored table -> narrow parse ->
``dropDuplicates`` on the line key, so a copy stored far from the original still
counts once -> a streaming aggregate.  Spark keeps both states and restores
them from the checkpoint after a restart.

After each micro-batch the totals that changed are appended to one table, with the
batch's number; the newest row of a key is its total.  A replayed batch adds
rows equal to those it wrote before, which changes nothing, so no bookkeeping is needed.
Typed rows go to Spark's own file sink, which lists each batch's files once.

No watermark is used: files arrive days or months late and no line may be
dropped for lateness, so the copy-removal state keeps every line key.  At
scale that state belongs in RocksDB (``spark.sql.streaming.stateStore.
providerClass``), which the jobs select when the session names no
provider.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linetally.functions.text import ascii_words, cleaned_words
from linetally.operators.lines import drop_first_line, pairs_within
from linetally.operators.records import LINE_KEY, poll_records, tax_records
from linetally.plans import stations
from linetally.sources import storage
from linetally.sources.tables import POLL_LINES, STATION_LINES, TAX_LINES, TEXT_LINES, table_path

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# --- sources and sinks ---------------------------------------------------------

def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored table ``name`` as a file stream, in the order files appear.

    A table stored as one file is watched through its folder with a file
    name filter, since a file stream needs a folder to list.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if storage.is_directory(spark, path):
        return reader.parquet(path)
    parent, base = os.path.split(path)
    return reader.option("pathGlobFilter", base).parquet(parent)


def names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(",")]


def read_sink(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """All rows that a stream wrote to ``sink`` (none before its first batch)."""
    if not storage.exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink)


def append_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Add one micro-batch's rows, with its number as ``batch``."""
    df.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(sink)


def newest_totals(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """The newest row of each key; the last column of ``schema`` is the total, the others are the key."""
    *keys, total = names(schema)
    return read_sink(spark, sink, f"{schema}, batch bigint").groupBy(*keys).agg(F.max_by(total, "batch").alias(total))


def _use_rocksdb_state(spark: SparkSession) -> None:
    if spark.conf.get(STATE_PROVIDER_KEY, None) is None:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def start(writer: DataStreamWriter, state: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream with its checkpoint in ``state``; default: all available data."""
    return writer.option("checkpointLocation", f"{state}/checkpoint").trigger(**(trigger or {"availableNow": True})).start()


def start_totals(totals: DataFrame, state: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``totals``, a streaming aggregate, current in the table ``totals`` of ``state``."""
    writer = totals.writeStream.outputMode("update").foreachBatch(lambda batch, n: append_batch(batch, f"{state}/totals", n))
    return start(writer, state, trigger)


# --- polling-station lines -------------------------------------------------------

VOTER_TOTAL_SCHEMA = "district string, total_voters bigint"
POLL_TYPED_SCHEMA = "file_id bigint, line_no int, district string, voters bigint, arrived_at timestamp"
POLL_ROW_SCHEMA = (
    "file_id bigint, line_no int, value string, district string, voters bigint, voters_text string, "
    "reason string, arrived_at timestamp, accepted boolean"
)
POLL_QUARANTINE_SCHEMA = "file_id bigint, line_no int, value string, reason string, voters_text string"


def _poll_stream(spark: SparkSession, folder: str, max_files: int | None) -> DataFrame:
    lines = drop_first_line(stream_table(spark, folder, POLL_LINES, max_files))
    parsed = poll_records(lines).select(
        "file_id", "line_no", "value", "district", "voters", "voters_text", "reason", "arrived_at"
    )
    return parsed.dropDuplicates(list(LINE_KEY))


def start_voter_totals(spark: SparkSession, folder: str, state: str, trigger: dict | None = None,
                       max_files: int | None = None) -> StreamingQuery:
    """District totals kept current from streamed poll lines.

    ``state`` holds the checkpoint and the totals.  Restarting with the same ``state`` resumes.
    """
    _use_rocksdb_state(spark)
    rows = _poll_stream(spark, folder, max_files).where("reason is null")
    return start_totals(rows.groupBy("district").agg(F.sum("voters").alias("total_voters")), state, trigger)


def stored_voter_totals(spark: SparkSession, state: str) -> DataFrame:
    return newest_totals(spark, f"{state}/totals", VOTER_TOTAL_SCHEMA)


def voters_by_district_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the district-totals stream over all stored lines; return its totals."""
    state = storage.fresh_folder(spark, "voters_by_district_stream")
    start_voter_totals(spark, folder, state).awaitTermination()
    return stored_voter_totals(spark, state)


def start_poll_ingest(spark: SparkSession, folder: str, state: str, trigger: dict | None = None,
                      max_files: int | None = None) -> StreamingQuery:
    """Append parsed poll lines, each once, to a table that holds accepted and rejected ones apart."""
    _use_rocksdb_state(spark)
    rows = _poll_stream(spark, folder, max_files).withColumn("accepted", F.col("reason").isNull()).select(names(POLL_ROW_SCHEMA))
    return start(rows.writeStream.format("parquet").partitionBy("accepted").option("path", f"{state}/rows"), state, trigger)


def ingested_poll_rows(spark: SparkSession, state: str) -> DataFrame:
    """Typed rows of accepted lines."""
    return read_sink(spark, f"{state}/rows", POLL_ROW_SCHEMA).where("accepted").select(names(POLL_TYPED_SCHEMA))


def quarantined_poll_rows(spark: SparkSession, state: str) -> DataFrame:
    """Rejected lines with the reason."""
    return read_sink(spark, f"{state}/rows", POLL_ROW_SCHEMA).where("not accepted").select(names(POLL_QUARANTINE_SCHEMA))


def poll_rows_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingestion stream over all stored lines; return the typed table."""
    state = storage.fresh_folder(spark, "poll_rows_ingest_stream")
    start_poll_ingest(spark, folder, state).awaitTermination()
    return ingested_poll_rows(spark, state)


# --- station reports -------------------------------------------------------------

REPORT_SCHEMA = (
    "arrived_at timestamp, file_id bigint, line_no int, district string, station_id string, "
    "voters bigint, ballots_cast bigint, list_a bigint, list_b bigint, list_c bigint"
)


def start_election_results(spark: SparkSession, folder: str, state: str, trigger: dict | None = None,
                           max_files: int | None = None) -> StreamingQuery:
    """The latest report of every station, kept current from streamed station reports.

    Each batch adds the latest report of its stations.  The latest report is a
    maximum, so late, repeated and replayed lines need no streaming state.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        found = stations.latest_reports(stations.reports(batch, stations.STATION, stations.RESULTS))
        append_batch(found.select(names(REPORT_SCHEMA)), f"{state}/reports", batch_id)

    return start(stream_table(spark, folder, STATION_LINES, max_files).writeStream.foreachBatch(process), state, trigger)


def stored_election_results(spark: SparkSession, state: str) -> DataFrame:
    """District results from the latest reports so far."""
    return stations.district_results(stations.latest_reports(read_sink(spark, f"{state}/reports", REPORT_SCHEMA)))


def election_result_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the election stream over all stored reports; return its results."""
    state = storage.fresh_folder(spark, "election_result_stream")
    start_election_results(spark, folder, state).awaitTermination()
    return stored_election_results(spark, state)


# --- tax lines -------------------------------------------------------------------

TAX_TOTAL_SCHEMA = "state string, category string, total_amount bigint"


def start_tax_totals(spark: SparkSession, folder: str, state: str, trigger: dict | None = None,
                     max_files: int | None = None) -> StreamingQuery:
    """Tax totals per (state, category) kept current from streamed tax lines."""
    _use_rocksdb_state(spark)
    lines = drop_first_line(stream_table(spark, folder, TAX_LINES, max_files))
    rows = tax_records(lines).select(*LINE_KEY, "state", "category", "amount", "reason").dropDuplicates(list(LINE_KEY))
    totals = rows.where("reason is null").groupBy("state", "category").agg(F.sum("amount").alias("total_amount"))
    return start_totals(totals, state, trigger)


def stored_tax_totals(spark: SparkSession, state: str) -> DataFrame:
    return newest_totals(spark, f"{state}/totals", TAX_TOTAL_SCHEMA)


def tax_by_state_category_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the tax-totals stream over all stored lines; return its totals."""
    state = storage.fresh_folder(spark, "tax_by_state_category_stream")
    start_tax_totals(spark, folder, state).awaitTermination()
    return stored_tax_totals(spark, state)


# --- corpus lines ----------------------------------------------------------------

WORD_TOTAL_SCHEMA = "word string, freq bigint"
PAIR_TOTAL_SCHEMA = "word1 string, word2 string, freq bigint"


def _text_stream(spark: SparkSession, folder: str, max_files: int | None) -> DataFrame:
    lines = stream_table(spark, folder, TEXT_LINES, max_files).select("doc_id", "line_no", "line")
    return lines.dropDuplicates(["doc_id", "line_no"])


def start_word_counts(spark: SparkSession, folder: str, state: str, trigger: dict | None = None,
                      max_files: int | None = None) -> StreamingQuery:
    """Cleaned word counts kept current from streamed corpus lines."""
    _use_rocksdb_state(spark)
    words = _text_stream(spark, folder, max_files).select(F.explode(cleaned_words(F.col("line"))).alias("word"))
    return start_totals(words.groupBy("word").agg(F.count(F.lit(1)).alias("freq")), state, trigger)


def stored_word_counts(spark: SparkSession, state: str) -> DataFrame:
    return newest_totals(spark, f"{state}/totals", WORD_TOTAL_SCHEMA)


def word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the word-count stream over all stored lines; return its counts."""
    state = storage.fresh_folder(spark, "word_count_stream")
    start_word_counts(spark, folder, state).awaitTermination()
    return stored_word_counts(spark, state)


def start_raw_pair_counts(spark: SparkSession, folder: str, state: str, trigger: dict | None = None,
                          max_files: int | None = None) -> StreamingQuery:
    """Within-line raw word pair counts kept current from streamed corpus lines."""
    _use_rocksdb_state(spark)
    pairs = pairs_within(_text_stream(spark, folder, max_files).select(ascii_words(F.col("line")).alias("_w")), "_w")
    return start_totals(pairs.groupBy("word1", "word2").agg(F.count(F.lit(1)).alias("freq")), state, trigger)


def stored_raw_pair_counts(spark: SparkSession, state: str) -> DataFrame:
    return newest_totals(spark, f"{state}/totals", PAIR_TOTAL_SCHEMA)


def pair_count_raw_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the raw pair-count stream over all stored lines; return its counts."""
    state = storage.fresh_folder(spark, "pair_count_raw_stream")
    start_raw_pair_counts(spark, folder, state).awaitTermination()
    return stored_raw_pair_counts(spark, state)
