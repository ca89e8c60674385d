"""Paths on the cluster's file system and the job's shared work folder.

State that must survive a lost executor or a restarted job (stream
checkpoints, stored totals) lives under the folder the
cluster names in ``spark.checkpoint.dir``.  Paths go through Hadoop's
``FileSystem`` of the session, so they work on HDFS, object stores and
local disks alike.

Only tables that a computation stored on its own way are deleted, once its
result is stored (:func:`clearing`).  A result that a rerun must *replace* is first written
whole beside its place; then the earlier result is moved aside and the new one
takes over its path, so plain readers of the path find one result only.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI, the same for every process of the cluster."""
    fs, p = _fs_path(spark, path)
    return str(fs.makeQualified(p).toString())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, replacing any existing one."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def work_root(spark: SparkSession) -> str:
    """The shared folder for durable job state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without either gets a fresh temporary folder,
    which is then also set as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="linetally-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of ``name``."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the work root and read back.

    Cuts the lineage: later steps, and retries after a lost executor, read the
    same rows instead of computing them again.
    """
    path = fresh_folder(df.sparkSession, name)
    if _STEPS.get():
        _STEPS.get()[-1].append(path)
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    # what was shuffled for these rows is not needed once they are written
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: Folders that ``stored`` wrote in each call of a clearing function that has not ended.
_STEPS: ContextVar[tuple[list[str], ...]] = ContextVar("steps", default=())


def clearing(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``function`` leave nothing behind but its result, which is stored.

    Tables that it passed through :func:`stored` are deleted once the result, which
    reads them, is written.  Its arguments and all other folders stay.
    """

    @wraps(function)
    def run(*args, **kwargs) -> DataFrame:
        steps: list[str] = []
        outer = _STEPS.get()
        token = _STEPS.set((*outer, steps))
        try:
            result = function(*args, **kwargs)
            _STEPS.set(outer)
            kept = stored(result, function.__name__)
        finally:
            _STEPS.reset(token)
        for path in steps:
            fs, p = _fs_path(kept.sparkSession, path)
            fs.delete(p, True)
        return kept

    return run


def new_name(prefix: str) -> str:
    """A fresh folder name that sorts after every earlier one from this clock."""
    return f"{prefix}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; ``target`` must not exist."""
    fs, p = _fs_path(spark, source)
    if exists(spark, target) or not fs.rename(p, _fs_path(spark, target)[1]):
        raise OSError(f"can't move {source} to {target}")


def replace_result(spark: SparkSession, out: str, name: str, write: Callable[[str], None]) -> None:
    """Make ``out`` hold the result ``name`` that ``write(folder)`` writes, and nothing else.

    A folder that an earlier run of the same ``name`` wrote is kept beside it as
    ``_<folder>.before-<time>``, which Spark's readers skip.  Any other existing
    folder stays as it is, and FileExistsError is raised before anything is written.
    """
    out, mark = out.rstrip("/"), f"_RESULT_OF_{name}"
    parent, _, base = out.rpartition("/")
    if exists(spark, out) and not exists(spark, f"{out}/{mark}"):
        raise FileExistsError(f"{out} was not written by {name}")
    new = f"{parent}/_{base}.{new_name('new-')}"
    write(new)
    touch(spark, f"{new}/{mark}")
    if exists(spark, out):
        move(spark, out, f"{parent}/_{base}.{new_name('before-')}")
    move(spark, new, out)
