"""Several tables that grow together, in one commit for each run.

A run writes its rows for every table to new folders.  Only then does it write
one small file that names them all, and readers follow those files alone.  A run
that ends halfway thus leaves nothing to be seen, and a run that has its file is
not written again.  One loader at a time may add to a root.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from shopfloor.sources.snapshots import _fs


def _commit_file(root: str, run: int) -> str:
    return os.path.join(root, "commits", f"{run:020d}.json")


def committed_runs(spark: SparkSession, root: str) -> dict[int, dict[str, str]]:
    """The folders of each committed run, by table."""
    fs, folder = _fs(spark, os.path.join(root, "commits"))
    if not fs.exists(folder):
        return {}
    names = sorted(s.getPath().getName() for s in fs.listStatus(folder))
    files = [os.path.join(root, "commits", n) for n in names if n.endswith(".json")]
    return {int(os.path.basename(f)[:-5]): json.loads(_read(spark, f)) for f in files}


def _read(spark: SparkSession, path: str) -> str:
    fs, file = _fs(spark, path)
    stream = fs.open(file)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def commit(frames: dict[str, DataFrame], root: str, run: int) -> bool:
    """Add each of ``frames`` to the table of its name under ``root``, all or none.

    Returns False, and writes nothing, if ``run`` has been committed before.
    """
    spark = next(iter(frames.values())).sparkSession
    fs, target = _fs(spark, _commit_file(root, run))
    if fs.exists(target):
        return False
    attempt = uuid.uuid4().hex[:8]
    folders = {name: os.path.join(root, name, f"run={run}.{attempt}") for name in frames}
    for name, frame in frames.items():
        frame.write.mode("errorifexists").parquet(folders[name])
    _, draft = _fs(spark, os.path.join(root, "commits", f".{run}.{attempt}"))
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(json.dumps(folders).encode()))
    finally:
        stream.close()
    if not fs.rename(draft, target):
        raise OSError(f"run {run} was committed by another loader")
    return True


def read_committed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All rows that committed runs have added to ``table``."""
    folders = [tables[table] for tables in committed_runs(spark, root).values() if table in tables]
    if not folders:
        raise FileNotFoundError(f"no committed rows of {table} under {root}")
    return spark.read.parquet(*folders)
