"""Materialising intermediate results in the shared folder.

A written table cuts lineage: what follows reads stable files instead of
recomputing (and possibly re-sampling) the plan that produced them, and it
survives the loss of the executors that computed it.

Intermediate folders are scratch: once the table built from one has been
stored, :func:`release` deletes it.  Folders still held by report results
that were never stored are deleted when the Python process exits, while the
session is still reachable.  Only folders written by :func:`materialize` in
this process are ever deleted.
"""

from __future__ import annotations

import atexit
import threading

from pyspark.sql import DataFrame, SparkSession

from emporium.session import fresh_folder

_SCRATCH: set[str] = set()
_OWNER: dict[str, SparkSession] = {}
_LOCK = threading.Lock()


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder below the shared folder and read it back."""
    spark = df.sparkSession
    folder = fresh_folder(spark, label)
    df.write.mode("errorifexists").parquet(folder)
    with _LOCK:
        _SCRATCH.add(folder)
        _OWNER[folder] = spark
    return spark.read.parquet(folder)


def _delete(spark: SparkSession, folder: str) -> None:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.delete(jvm_path, True)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` committed (its ``_SUCCESS`` marker exists)."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return bool(marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker))


def listed(spark: SparkSession, folder: str) -> list[tuple[str, int, int]]:
    """(name, length, modification time) of what lies in a folder, or of a single file; empty if there is no such path."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(path))


def release(df: DataFrame) -> None:
    """Delete the scratch folders that ``df`` reads; call once its result is stored."""
    files = df.inputFiles()
    with _LOCK:
        mine = [f for f in _SCRATCH if any(f"/{f.rsplit('/', 1)[-1]}/" in path for path in files)]
        for folder in mine:
            _SCRATCH.discard(folder)
            _OWNER.pop(folder, None)
    for folder in mine:
        _delete(df.sparkSession, folder)


@atexit.register
def _release_remaining() -> None:
    """Best effort at exit: delete this process's scratch folders that are still held."""
    with _LOCK:
        remaining = [(folder, _OWNER.get(folder)) for folder in _SCRATCH]
        _SCRATCH.clear()
        _OWNER.clear()
    for folder, spark in remaining:
        try:
            if spark is not None and spark.sparkContext._jsc is not None:
                _delete(spark, folder)
        except Exception:
            pass


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a warehouse table as Parquet (``overwrite`` replaces it, ``append`` adds files).

    Zstandard halves the ids, which are most of a table.  Scratch folders the
    table was computed from are deleted afterwards.
    """
    df.write.mode(mode).option("compression", "zstd").parquet(path)
    release(df)
