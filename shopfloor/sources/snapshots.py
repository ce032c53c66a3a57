"""Versioned snapshot folders: publish a new version, read the latest.

Spark tables here are plain Parquet folders, which cannot be updated in
place.  A job therefore writes its result as a new version folder under the
table's root and readers take the newest complete version.  Nothing is ever
deleted or overwritten, so a failed or repeated run leaves earlier versions
intact and a rerun simply publishes a newer one.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _name(key: str) -> str:
    return f"{VERSION_PREFIX}{key}.{uuid.uuid4().hex[:8]}"


def _key(name: str) -> str:
    return name[len(VERSION_PREFIX):].split(".", 1)[0]


def publish(
    df: DataFrame, root: str, version: int | None = None, partition_by: list[str] | None = None
) -> str:
    """Write ``df`` as a new version folder under ``root`` and return its path.

    Versions are ordered by creation time, or by ``version`` (for example a
    streaming batch id) when given.  When a complete folder for that
    ``version`` already exists it is returned unchanged, which makes a replay
    of the same batch harmless; an incomplete one left by a failed attempt is
    ignored and a fresh folder is written beside it.
    """
    spark = df.sparkSession
    key = f"{time.time_ns():020d}" if version is None else f"{int(version):020d}"
    if version is not None:
        for existing in complete_versions(spark, root):
            if _key(os.path.basename(existing)) == key:
                return existing
    path = os.path.join(root, _name(key))
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a committed write (Spark's _SUCCESS marker)."""
    fs, p = _fs(spark, os.path.join(path, "_SUCCESS"))
    return bool(fs.exists(p))


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    return [
        os.path.join(root, n)
        for n in names
        if n.startswith(VERSION_PREFIX) and is_complete(spark, os.path.join(root, n))
    ]


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version under ``root``, or None."""
    versions = complete_versions(spark, root)
    if not versions:
        return None
    return max(versions, key=lambda v: _key(os.path.basename(v)))


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version under ``root``."""
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(path)


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """All rows of a log whose runs were published under ``root``; a repeated run counts once."""
    runs = {_key(os.path.basename(path)): path for path in sorted(complete_versions(spark, root))}
    if not runs:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(*runs.values())
