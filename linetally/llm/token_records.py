"""Token ids in files of length-delimited binary records, with an offset index.

A record file holds, for each document in order::

    length     8 bytes  of the payload, little-endian
    check      4 bytes  masked CRC-32 of the length
    payload             doc_id (8 bytes), then the ids
    check      4 bytes  masked CRC-32 of the payload

Ids take 2 bytes where the vocabulary allows, else 4.  Masking (rotate by 15
bits, add a constant) keeps a checksum of data that holds checksums sound.
Beside each file, ``.index`` holds the 8-byte position of every record, so a
shuffled read fetches single records without a scan.

Tasks write files under names of their own, and only files named in the
returned listing count; what a lost or repeated task left behind is ignored.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.encode import shared_encoder
from linetally.llm.files import create, open_file

END_ID = 2
FILES = "part int, path string, width int, documents long, tokens long"


def masked(data: bytes) -> bytes:
    """CRC-32 of ``data``, rotated right by 15 bits and shifted by a constant, in 4 bytes."""
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF).to_bytes(4, "little")


def frame(payload: bytes) -> bytes:
    length = len(payload).to_bytes(8, "little")
    return b"".join((length, masked(length), payload, masked(payload)))


def read_record(file) -> bytes | None:
    """The next payload of an open record file, or None at its end; damage raises ValueError."""
    head = file.read(12)
    if not head:
        return None
    if masked(head[:8]) != head[8:]:
        raise ValueError("damaged record length")
    size = int.from_bytes(head[:8], "little")
    body = file.read(size + 4)
    if masked(body[:size]) != body[size:]:
        raise ValueError("damaged record")
    return body[:size]


def read_at(path: str, numbers: list[int]) -> Iterator[bytes]:
    """Payloads of the given records of a file, in the given order, found through its index."""
    with open_file(f"{path}.index") as index, open_file(path) as file:
        for n in numbers:
            index.seek(8 * n)
            file.seek(int.from_bytes(index.read(8), "little"))
            yield read_record(file)


def write_tokens(docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Encode each text of ``docs`` (doc_id, text), end it with id 2, and write record files.

    ``tokenizer`` is the path of a tokenizers JSON file on the machine that
    calls this.  Documents lie in ascending doc_id order within and across
    files, null doc_ids first (stored as the smallest number); rows with an
    equal doc_id are all kept.  Null texts count as empty.  Returns the listing
    of files: part, path, width of an id, documents, tokens.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches):
        encoder, start, documents, tokens = shared_encoder(shared.value), 0, 0, 0
        end = np.array([END_ID], encoder.kind).tobytes()
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.records"
        file = index = None
        for batch in batches:
            ids_of = batch["doc_id"].fill_null(-(1 << 63)).to_numpy()
            for row, ids in encoder.encode(batch["text"]):
                if file is None:
                    file, index = create(path), create(f"{path}.index")
                record = frame(ids_of[row].tobytes() + ids.tobytes() + end)
                file.write(record)
                index.write(start.to_bytes(8, "little"))
                start, documents, tokens = start + len(record), documents + 1, tokens + len(ids) + 1
        if file is not None:
            file.close()
            index.close()
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "path": path, "width": encoder.kind.itemsize, "documents": documents, "tokens": tokens}],
                pa.schema([("part", pa.int32()), ("path", pa.string()), ("width", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64())]),
            )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    listing = ordered.mapInArrow(write, FILES).collect()  # one row for each file
    return docs.sparkSession.createDataFrame(sorted(listing), FILES)


def read_tokens(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Every record of the listed files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the tokens of all documents before, over all files.
    ``ids_crc32`` is taken over the ids as little-endian 32-bit numbers.
    """
    listing, start = [], 0
    for file in sorted(files.collect()):
        listing.append((file["path"], file["width"], start))
        start += file["tokens"]

    def read(batches):
        for batch in batches:
            for path, width, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with open_file(path) as source:
                    file = pa.BufferedInputStream(source, 1 << 20)
                    rows = []
                    while (payload := read_record(file)) is not None:
                        ids = np.frombuffer(payload, f"<u{width}", offset=8)
                        rows.append((int.from_bytes(payload[:8], "little", signed=True), start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    table = spark.createDataFrame(listing, "path string, width int, start long").repartition(max(1, len(listing)))
    found = table.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.withColumn("doc_id", F.when(F.col("doc_id") != -(1 << 63), F.col("doc_id")))
