"""The shared folder for intermediate data, and files written there by tasks."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.session import checkpoint_dir

#: Rows of a key table up to which joins ship it to every executor (about 100 MB);
#: larger ones are shuffled.
BROADCAST_ROWS = 1_000_000


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors see, from ``spark.checkpoint.dir``.

    A local session without that setting gets a new temporary folder.
    """
    folder = checkpoint_dir(spark)
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared one, as a URI."""
    base = shared_folder(spark)
    uri = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    return uri if ":/" in uri else f"file://{uri}"


def materialized(frame: DataFrame) -> DataFrame:
    """``frame`` written to the shared folder, so that a lost executor costs no recomputation."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint(eager=True)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written as a compressed table to the shared folder; for large tables that are read several times."""
    folder = new_folder(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def bounded(frame: DataFrame) -> DataFrame:
    """``frame``, a materialized table, marked for broadcast if it has few enough rows."""
    return F.broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame


def write_file(folder: str, name: str, parts: Iterable[bytes]) -> str:
    """Write a file under a temporary name and move it into place, so that
    repeated attempts of a task leave one whole file."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    draft = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        for part in parts:
            out.write(part)
    store.move(draft, f"{path}/{name}")
    return f"{folder}/{name}"


def open_file(uri: str):
    """A seekable binary reader of a file written by ``write_file``."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)
