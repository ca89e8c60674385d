"""Reading the stored tables.

Each table is a Parquet dataset named ``<table>.parquet`` inside a folder
given by the caller.  Reads are lazy and declarative, so Catalyst prunes
columns and pushes filters (``line_no != 1``, ``job = ...``) into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

POLL_LINES = "poll_lines"
STATION_LINES = "station_lines"
TAX_LINES = "tax_lines"
TEXT_LINES = "text_lines"
TEXT_DOCS = "text_docs"
RAW_UPLOADS = "raw_uploads"
SAVED_OUTPUTS = "saved_outputs"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored in ``folder``."""
    return spark.read.parquet(table_path(folder, name))
