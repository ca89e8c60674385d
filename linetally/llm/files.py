"""Opening files by the path or URI that Spark uses, from any process."""

from __future__ import annotations

import pyarrow.fs as pafs


def locate(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path (``/x``, ``file:/x``, ``hdfs://...``) and the path on it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(path)


def create(path: str) -> pafs.FileSystem:
    """Open a new file for writing, with its folder."""
    fs, inner = locate(path)
    fs.create_dir(inner.rpartition("/")[0], recursive=True)
    return fs.open_output_stream(inner)


def open_file(path: str):
    """Open a file for reading at any position."""
    fs, inner = locate(path)
    return fs.open_input_file(inner)
