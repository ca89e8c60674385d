"""The operators of this package applied to stored tables.

Each query is a function ``(spark, folder) -> DataFrame`` over whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm import byte_network, decontamination, fill_in_middle, hash_tree, jaccard_join, line_dedup, mixture, paragraphs, quality_rules, token_records, url_rules, warc
from linetally.sources.storage import fresh_folder, stored
from linetally.sources.tables import read_table

#: Hosts and paths to allow or block; the longest that fits a URL decides.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def placed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents on 24 shards of a region, rack and shard tree, and where one more shard would put them."""
    docs = read_table(spark, folder, "documents")
    tree = hash_tree.even_tree(2, 3, 4)
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        hash_tree.shard_of(F.col("doc_id"), tree).alias("shard"),
        hash_tree.shard_of(F.col("doc_id"), hash_tree.grown(tree, 24)).alias("grown_shard"),
    )
    numbered = hash_tree.numbered(stored(rows, "shards"), "shard", "doc_id", "text_crc32")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document encoded, written to record files and read back: its place, length and checksum."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, folder, "documents")
    return token_records.read_tokens(spark, token_records.write_tokens(docs, tokenizer, fresh_folder(spark, "tokens")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 85 % of their 4-word shingles."""
    return jaccard_join.similar_documents(read_table(spark, folder, "documents"), 4, 85)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times all words takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", mixture.word_count(F.col("text")).alias("size"))
    return mixture.mixed(stored(docs, "sizes")).select("row.doc_id", "row.size", "source_size", "target", "taken")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a network that never sees the labels of a quarter of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    found = byte_network.scored(docs, byte_network.fitted(docs, labels))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    return url_rules.judged_urls(read_table(spark, folder, "pages"), URL_RULES)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that an earlier document already has."""
    return paragraphs.repeated_passages(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back, repeated payloads as revisits."""
    archives = fresh_folder(spark, "archives")
    warc.archive(read_table(spark, folder, "pages"), archives)
    return warc.archived(spark, archives)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Size and repetition measures of every document, and whether it reads like the trusted ones."""
    trusted = read_table(spark, folder, "labels").where("quality = 1")
    return quality_rules.judged(read_table(spark, folder, "documents"), trusted).select(
        "doc_id", *quality_rules.MEASURES, "base_failed", "kept", "score"
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold benchmark items, replaced words allowed."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document keeps when long lines of many documents stay in one only."""
    found = line_dedup.without_repeated_lines(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def middles_moved(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its middle moved to the end, and the text restored from that."""
    found = fill_in_middle.filled_in_middle(read_table(spark, folder, "documents"))
    restored = fill_in_middle.restored(F.col("output"), F.col("form"))
    sums = [F.sha2(F.encode(text, "UTF-8"), 256).alias(name) for text, name in ((F.col("output"), "output_sha256"), (restored, "restored_sha256"))]
    return found.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", *sums)
