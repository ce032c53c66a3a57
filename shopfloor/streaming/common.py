"""Shared pieces of the streaming jobs: typed file sources, work folders and
per-batch outputs.

Every job writes what each micro-batch produces into its own folder named by
the batch id (``shopfloor.sources.snapshots.publish`` with ``version``), so a
batch replayed after a failure finds its output already committed and writes
nothing twice.  The final, batch-readable result combines those folders.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shopfloor.session import checkpoint_dir
from shopfloor.sources.snapshots import complete_versions, publish
from shopfloor.sources.tables import INVOICE_KEY, SCHEMAS, clean_codes


def table_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of one sales-database table, typed and with codes trimmed.

    ``path`` is a Parquet file or a folder that new files are added to.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return clean_codes(reader.parquet(_listable(spark, path)))


def _listable(spark: SparkSession, path: str) -> str:
    """The file source lists folders; a single file is given as a one-file glob."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def table_path(root: str, table: str) -> str:
    return os.path.join(root, f"{table}.parquet")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for a job's checkpoint and outputs under the shared
    checkpoint folder named by ``spark.checkpoint.dir``."""
    base = checkpoint_dir(spark)
    if base is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder, or pass work_dir")
    return os.path.join(base, f"{job}-{uuid.uuid4().hex[:12]}")


def run_until_drained(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    finished = query.awaitTermination(timeout_s) if timeout_s is not None else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not drain in {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()


def batch_folders(spark: SparkSession, root: str, schema: StructType, before: int | None = None) -> DataFrame:
    """Union of every committed per-batch folder under ``root`` (empty if none), or of
    those of the batches ``before`` one."""
    paths = complete_versions(spark, root)
    if before is not None:
        paths = [p for p in paths if int(os.path.basename(p)[len("version="):].split(".", 1)[0]) < before]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def arriving_sales(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Streaming ``lines`` and ``invoices`` as one stream, for ``new_sales``."""
    return lines.withColumn("_line", F.lit(True)).unionByName(
        invoices.withColumn("_line", F.lit(False)), allowMissingColumns=True
    )


def new_sales(spark: SparkSession, batch: DataFrame, batch_id: int, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """What a batch of ``arriving_sales`` adds: its new invoices, and the lines that
    have now met their invoice, with the invoice's columns.

    Repeats count once, and each line meets its invoice once, whichever comes
    first.  New rows are kept as files under ``work_dir/seen``, so a batch costs a
    few joins instead of a state store entry for every row ever seen.
    """
    known, new = {}, {}
    for name, is_line in (("invoice_lines", True), ("invoices", False)):
        root, schema = os.path.join(work_dir, "seen", name), SCHEMAS[name]
        rows = batch.filter(F.col("_line") == is_line).select(*schema.names)
        known[name] = batch_folders(spark, root, schema, before=batch_id)
        if is_line:
            fresh = rows.subtract(known[name])
        else:
            fresh = rows.dropDuplicates(INVOICE_KEY).join(known[name], INVOICE_KEY, "left_anti")
        new[name] = spark.read.schema(schema).parquet(publish(fresh, root, version=batch_id))
    met = new["invoice_lines"].join(known["invoices"].unionByName(new["invoices"]), INVOICE_KEY)
    return new["invoices"], met.unionByName(known["invoice_lines"].join(new["invoices"], INVOICE_KEY))
