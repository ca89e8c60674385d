"""Writing results as text folders in the layouts earlier runs used.

* ``key<TAB>value`` lines, two-part keys joined by a space;
* ``(first,second)`` lines in order, as one part file;
* a bare number;
* plain lines (header-free CSV, cleaned corpus).

Every writer here creates a new folder and fails if it exists (Spark's
``errorifexists``); nothing is deleted.  Results that a rerun replaces go
through :func:`linetally.sources.storage.replace_result`.
A single ordered part file is produced by
sorting in parallel, checkpointing the sorted partitions to the shared
checkpoint folder, and letting one task stream them out in order, so the
sort itself never runs in one task.
"""

from __future__ import annotations

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.render import tab_line, tuple_line
from linetally.sources.storage import qualified, work_root


def write_text(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column string DataFrame as text files."""
    lines.write.mode(mode).text(path)


def write_ordered_single_file(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write already-ordered lines as one part file, keeping their order."""
    work_root(lines.sparkSession)
    lines.checkpoint(eager=True).coalesce(1).write.mode(mode).text(path)


def write_kv_text(df: DataFrame, keys, value, path: str) -> None:
    """``key<TAB>value`` lines into a new folder."""
    write_text(df.select(tab_line(keys, value).alias("value")), path)


def write_tuple_text(df: DataFrame, first: Column, second: Column, path: str) -> None:
    """``(first,second)`` lines, in the DataFrame's order, as one part file."""
    write_ordered_single_file(df.select(tuple_line(first, second).alias("value")), path)


def write_scalar(df: DataFrame, column: str, path: str) -> None:
    """A one-row result as a bare value in a new folder."""
    write_text(df.select(F.col(column).cast("string").alias("value")).coalesce(1), path)


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Plain lines into a new folder."""
    write_text(df.select(F.col(column).alias("value")), path)


def write_documents(fragments: DataFrame, path: str) -> None:
    """One text file per document, in its own folder ``doc_id=<id>`` under a new folder.

    ``fragments`` has doc_id, line_no and text, each text empty or ending in a
    space.  A document's fragments stream into its file one after another, so it
    need not fit in a row.  The last space of each is written as the separator.
    """
    ordered = fragments.where("text != ''").repartition("doc_id").sortWithinPartitions("doc_id", "line_no")
    lines = ordered.select("doc_id", F.expr("left(text, length(text) - 1)").alias("value"))
    lines.write.mode("errorifexists").option("lineSep", " ").partitionBy("doc_id").text(path)


def write_exact_files(df: DataFrame, name: str, content: str, path: str) -> None:
    """One file per row: named by the column ``name``, holding exactly the text ``content``.

    A task that runs again writes the same files again.
    """
    path = qualified(df.sparkSession, path)

    def write(batches):
        store, root = FileSystem.from_uri("file:///" + path[5:].lstrip("/") if path.startswith("file:") else path)
        store.create_dir(root, recursive=True)
        for batch in batches:
            for file, text in zip(batch[name], batch[content], strict=True):
                with store.open_output_stream(f"{root}/{file.as_py()}") as out:
                    out.write((text.as_py() or "").encode())
            yield batch.select([name])

    df.select(name, content).mapInArrow(write, df.select(name).schema).write.format("noop").mode("overwrite").save()
