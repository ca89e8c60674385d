"""WARC archives as a Spark data source, and archiving pages without repeated payloads.

``spark.read.format("warc")`` plans one partition for each archive file.
Filters on a record's type and headers are pushed into the reader, which
parses headers first and seeks past the payloads of other records.  Payloads
are decoded only if the read schema has the column ``payload``.

``df.write.format("warc")`` writes files under names of their own and lists
them in ``_archives`` when the job commits, so what a lost or repeated task
left behind is never read.  A folder without that list is read whole, ``.gz``
files included.
"""

from __future__ import annotations

import base64
import gzip
import uuid
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, StringStartsWith, WriterCommitMessage
from pyspark.sql.types import StringType

from linetally.llm.files import create, locate, open_file
from linetally.sources.storage import stored

LISTING = "_archives"
FILE_BYTES = 1 << 30
#: Columns and the header each comes from.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "date": "warc-date",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long, payload binary"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Archive(InputPartition):
    def __init__(self, path: str):
        self.path = path


class Written(WriterCommitMessage, NamedTuple("Written", [("names", list)])):
    """Names of the files a task finished."""


def _headers(file) -> dict[str, str]:
    """The header lines up to an empty one, by lower-case name."""
    found = {}
    while (line := file.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns, self.tests = path, columns, []

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith)) and f.attribute[0] in HEADERS:
                self.tests.append(f)
            else:
                yield f

    def partitions(self):
        fs, folder = locate(self.path)
        listing = f"{folder}/{LISTING}"
        if fs.get_file_info(listing).type == pafs.FileType.File:
            names = fs.open_input_stream(listing).read().decode().split("\n")
            return [Archive(f"{self.path}/{n}") for n in names if n] or [Archive("")]
        found = fs.get_file_info(pafs.FileSelector(folder))
        return [Archive(f"{self.path}/{f.base_name}") for f in found if f.base_name.endswith((".warc", ".warc.gz"))] or [Archive("")]

    def _wanted(self, headers: dict[str, str]) -> bool:
        for f in self.tests:
            value = headers.get(HEADERS[f.attribute[0]])
            if value is None or not (value.startswith(f.value) if isinstance(f, StringStartsWith) else value in f.value if isinstance(f, In) else value == f.value):
                return False
        return True

    def read(self, partition: Archive):
        if not partition.path:
            return
        with open_file(partition.path) as raw:
            file = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else raw
            at = 0
            file = file if isinstance(file, gzip.GzipFile) else _Seekable(raw)
            while line := file.readline():
                if not line.strip():
                    continue
                if not line.startswith(b"WARC/"):
                    raise ValueError(f"no WARC record at the expected place in {partition.path}")
                headers = _headers(file)
                end = file.tell() + int(headers.get("content-length", 0))
                if self._wanted(headers):
                    yield self._row(file, headers, end)
                file.seek(end)

    def _row(self, file, headers: dict[str, str], end: int) -> tuple:
        size = None
        if "application/http" in headers.get("content-type", "") and ("payload" in self.columns or "payload_bytes" in self.columns):
            file.readline()
            size = _headers(file).get("content-length")
        values = {c: headers.get(h) for c, h in HEADERS.items()}
        values["payload_bytes"] = int(size) if size else end - file.tell()
        if "payload" in self.columns:
            values["payload"] = file.read(end - file.tell())
        return tuple(values[c] for c in self.columns)


class _Seekable:
    """Lines from a file that can only read at a position; skipping costs no read."""

    def __init__(self, file, block: int = 1 << 16):
        self.file, self.block, self.start, self.data, self.at = file, block, 0, b"", 0

    def tell(self) -> int:
        return self.start + self.at

    def seek(self, place: int) -> None:
        if self.start <= place <= self.start + len(self.data):
            self.at = place - self.start
        else:
            self.file.seek(place)
            self.start, self.data, self.at = place, b"", 0

    def _more(self, size: int) -> bool:
        self.start, self.data, self.at = self.tell(), self.data[self.at :], 0
        self.file.seek(self.start + len(self.data))
        new = self.file.read(max(size, self.block))
        self.data += new
        return bool(new)

    def read(self, size: int) -> bytes:
        if len(self.data) - self.at < size:
            self._more(size - (len(self.data) - self.at))
        found = self.data[self.at : self.at + size]
        self.at += len(found)
        return found

    def readline(self) -> bytes:
        while (end := self.data.find(b"\n", self.at)) < 0:
            if not self._more(self.block):
                return self.read(len(self.data) - self.at)
        return self.read(end + 1 - self.at)


def _record(row: dict, date: str) -> bytes:
    """One record: an HTTP response with its payload, or its headers alone for a revisit."""
    payload, revisit = row["payload"] or b"", row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    uri = (row["target_uri"] or "").replace("\r", "%0D").replace("\n", "%0A")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {row['record_id']}",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {uri}"] if uri else []),
        f"WARC-Payload-Digest: {row['payload_digest']}",
        *([f"WARC-Refers-To: {row['refers_to']}", f"WARC-Profile: {_REVISIT}"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + len(payload)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator):
        names, file, size, date = [], None, 0, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        for batch in iterator:
            for row in batch.to_pylist():
                if file is None or size > FILE_BYTES:
                    if file is not None:
                        file.close()
                    names.append(f"{uuid.uuid4().hex}.warc")
                    file, size = create(f"{self.path}/{names[-1]}"), 0
                record = _record(row, date)
                file.write(record)
                size += len(record)
        if file is not None:
            file.close()
        return Written(names)

    def commit(self, messages):
        with create(f"{self.path}/{LISTING}") as file:
            file.write("\n".join(n for m in messages if m for n in m.names).encode())


class Warc(DataSource):
    """The format "warc"; its one option is the folder."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema, overwrite):
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to a session, and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(Warc)


@F.udf(StringType(), useArrow=True)
def _base32(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def archive(pages: DataFrame, folder: str) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) into a new folder.

    Of rows with equal payloads, those with the smallest page_id become
    responses, and the others revisits that refer to it and hold no payload.
    Null html is an empty payload; a row without page_id is never referred to.
    """
    register(pages.sparkSession)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    # stored, so that Spark knows its size and moves the payloads only if it is large
    first = stored(rows.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated")
    name = lambda page: F.format_string("<urn:page:%s>", page.cast("string"))
    again = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))
    records = rows.join(first, "sha1", "left").select(
        name(F.col("page_id")).alias("record_id"),
        F.col("url").alias("target_uri"),
        _base32(F.unhex("sha1")).alias("payload_digest"),
        F.when(again, name(F.col("first"))).alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(~again, F.col("payload")).alias("payload"),
    )
    records.write.format("warc").mode("append").save(folder)


def archived(spark: SparkSession, folder: str) -> DataFrame:
    """Each record of an archive of pages: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    register(spark)
    page = lambda column: F.regexp_extract(column, r"(-?\d+)>$", 1).try_cast("long")
    records = spark.read.format("warc").schema("record_id string, record_type string, payload_digest string, refers_to string, payload_bytes long").load(folder)
    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
