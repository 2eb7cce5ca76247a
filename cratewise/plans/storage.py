"""Versioned table folders for jobs that must resume after a stop.

A job writes each new version of a table into its own folder (``v00001``, ``v00002`` …)
through Spark's committed write, which leaves a ``_SUCCESS`` marker only when every task
has finished. Readers take the greatest complete version, so a job stopped half way leaves
the previous version in place and simply writes the next version again when rerun. Only
folder listings go through the driver (metadata, not data).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def complete_versions(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> list[int]:
    """Numbers of the versions under ``folder`` whose write committed (``marker`` present)."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)):
                out.append(int(name[1:]))
    return sorted(out)


def current_version(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> int | None:
    versions = complete_versions(spark, folder, marker)
    return versions[-1] if versions else None


def next_version(spark: SparkSession, folder: str) -> int:
    """A version number above every existing one, complete or not."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return 1
    numbers = [int(s.getPath().getName()[1:]) for s in fs.listStatus(hpath)
               if s.getPath().getName().startswith("v") and s.getPath().getName()[1:].isdigit()]
    return max(numbers, default=0) + 1


def version_path(folder: str, version: int) -> str:
    return os.path.join(folder, f"v{version:05d}")


def read_current(spark: SparkSession, folder: str) -> DataFrame | None:
    """The latest complete version of a table, or ``None`` when there is none."""
    v = current_version(spark, folder)
    return None if v is None else spark.read.parquet(version_path(folder, v))


def write_next(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table in ``folder``; returns its path."""
    spark = df.sparkSession
    v = (current_version(spark, folder) or 0) + 1
    path = version_path(folder, v)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
