"""Whole uploaded files: lossy UTF-8 decoding and splitting into lines.

Decoding drops every byte that is not part of a well-formed UTF-8
sequence and inserts nothing, yet keeps genuine U+FFFD characters.  Spark's
``make_valid_utf8`` marks each ill-formed sequence with U+FFFD, which alone
cannot tell an inserted mark from a real one.  So real U+FFFD characters
are first written as an escape, the noncharacter U+FDD0 followed by ``1``
(and U+FDD0 itself, followed by ``0``), the marks Spark inserts are deleted,
and the escapes are undone.

Lines end at LF, CRLF or CR; a final terminator does not start another
line; an empty body has no lines.  Each upload is one row, so a file is
decoded by one task; lines are exploded from it without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPLACEMENT = "�"
ESCAPE = "\ufdd0"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8_lossy(body) -> Column:
    """Text of a binary column, ill-formed bytes removed, real U+FFFD kept."""
    text = _col(body).cast("string")
    for old, new in ((ESCAPE, ESCAPE + "0"), (REPLACEMENT, ESCAPE + "1")):
        text = F.replace(text, F.lit(old), F.lit(new))
    text = F.make_valid_utf8(text)
    for old, new in ((REPLACEMENT, ""), (ESCAPE + "1", REPLACEMENT), (ESCAPE + "0", ESCAPE)):
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def text_lines_of(text) -> Column:
    """Lines of a text: split at CRLF, CR or LF, no line after a final terminator."""
    t = _col(text)
    body = F.regexp_replace(t, r"(\r\n|\r|\n)\z", "")
    return F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(body, r"\r\n|\r|\n", -1))


def upload_lines(uploads: DataFrame, keep=("upload_id",)) -> DataFrame:
    """``(*keep, line_no, line)``: every line of every upload, 1-based."""
    decoded = uploads.select(*keep, text_lines_of(decode_utf8_lossy("body")).alias("_lines"))
    return decoded.select(*keep, F.posexplode("_lines").alias("_pos", "line")).select(
        *keep, (F.col("_pos") + 1).cast("int").alias("line_no"), "line"
    )


def uploads_of_kind(uploads: DataFrame, kind: str) -> DataFrame:
    """Uploads whose file name lies in ``inbox/<kind>/``."""
    return uploads.where(F.col("file_name").startswith(f"inbox/{kind}/"))
