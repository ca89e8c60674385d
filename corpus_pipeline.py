"""From raw documents to mixed, encoded training data, in five stages.

Each stage is a function ``(spark, docs, folder) -> DataFrame`` over what the
stage before kept; ``folder`` holds the tables that a stage compares with.
All but the last return the columns of ``documents``.

Rows are told apart by the place where they are stored, so those without doc_id
count like others, and so do those that share one.  An empty table stays empty, and
columns of any other name are passed on.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm import decontamination, jaccard_join, mixture, quality_rules, token_records
from linetally.sources.storage import fresh_folder, stored
from linetally.sources.tables import read_table


#: More rows than one file holds.
FILE_ROWS = 1 << 40


def _keyed(docs: DataFrame) -> DataFrame:
    """``row``, the rows of ``docs``, with a number ``key`` for each, from its file and position there; rows not read from files are stored first."""
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        docs = stored(docs, "documents")
    place = docs.metadataColumn("_metadata")
    paths = sorted(r[0] for r in docs.select(place["file_path"]).distinct().collect())
    files = docs.sparkSession.createDataFrame([(path, k * FILE_ROWS) for k, path in enumerate(paths)], "path string, first long")
    placed = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), place["file_path"].alias("path"), place["row_index"].alias("at"))
    return placed.join(F.broadcast(files), "path").select("row", (F.col("first") + F.col("at")).alias("key"))


def _texts(keyed: DataFrame) -> DataFrame:
    """Texts with their row's key as doc_id."""
    return keyed.select(F.col("key").alias("doc_id"), "row.text")


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the plain rules and read like the trusted ones; null and empty texts never do."""
    return quality_rules.good_documents(docs, read_table(spark, folder, "labels").where("quality = 1"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by 80 % of their five-word shingles: the one with the smallest doc_id.

    A missing doc_id is the largest.  Of rows equal in text and doc_id one stays.  Rows without words all stay.
    """
    keyed = _keyed(docs)
    found = jaccard_join.similar_documents(_texts(keyed), 5, 80).select(F.col("doc_id").alias("key"), "component_id")
    order = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "key")
    linked = found.join(found.groupBy("component_id").count().where("count > 1"), "component_id").join(keyed, "key")
    first = linked.groupBy("component_id").agg(F.min(order).alias("first"))
    others = linked.select("component_id", "key").join(first, "component_id").where("key != first.key").select("key")
    return keyed.join(others, "key", "left_anti").select("row.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item; null and empty texts hold none."""
    keyed = _keyed(docs)
    found = decontamination.contaminated(_texts(keyed), read_table(spark, folder, "benchmark"))
    return keyed.join(found.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources in their target proportions: whole documents, some of them twice, some left out.

    A null source is a source of its own.  Null and empty texts are left out.  Repeated rows are taken alike.
    """
    return mixture.mixed_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix as record files of token ids; returns where each document's ids lie.

    Documents without doc_id come first.  A null text has its end id only; repeated rows are all written.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_records.read_tokens(spark, token_records.write_tokens(docs, tokenizer, fresh_folder(spark, "tokens")))


STAGES = [
    ("quality rules", keep_good_text),
    ("similar documents", keep_one_of_similar),
    ("benchmark text", drop_benchmark_text),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is stored before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
