"""Apply stock depletion to warehouse stock as sale lines arrive.

Unlike the batch ``deplete_stock``, which takes a product's summed demand at
once, the ledger replays lines one at a time: each line is taken from the
product's warehouses fullest first, so the order of lines matters.  That is a
sequential fold per product.  Each micro-batch is handled in
``foreachBatch``:

1. The batch's new distinct lines (without those in the files of earlier
   batches) are kept as files, and get their invoice's loaded_at from the
   static invoices.
2. The stock rows of the touched products, as left by the previous batch
   (the opening stock for the first one), are put in front of them.
3. Rows are hash-partitioned by product and sorted by stock rows first, then
   loaded_at, invoice key and qty; one ``mapInPandas`` pass walks each
   partition in order, keeping only the current product's warehouse
   quantities.  Lines loaded after the month that uses up a product's stock
   are taken as one sum.
4. The changed stock rows and the unplaced demand are written as folders keyed
   by the batch id, and the full stock snapshot as of the batch is published.
   A replayed batch starts again from the previous batch's snapshot and finds
   its folders already committed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.operators.replay import MOVES, QTY, replay_lines
from shopfloor.sources import INVOICE_KEY
from shopfloor.sources.snapshots import complete_versions, publish, read_latest
from shopfloor.sources.tables import SCHEMAS, read_table
from shopfloor.streaming.common import (
    batch_folders,
    new_work_dir,
    run_until_drained,
    table_path,
    table_stream,
)

CHANGE_SCHEMA = T.StructType([*MOVES.fields, T.StructField("batch_id", T.LongType())])


def replay_batch(lines: DataFrame, loaded: DataFrame, stock_before: DataFrame) -> DataFrame:
    """Changed stock rows and unplaced demand after replaying ``lines`` (with
    their invoice's loaded_at from ``loaded``) against ``stock_before``."""
    return replay_lines(lines.join(loaded, INVOICE_KEY), stock_before)


def start_stock_ledger(
    spark: SparkSession,
    lines: DataFrame,
    invoices: DataFrame,
    stock: DataFrame,
    work_dir: str,
    trigger: dict | None = None,
):
    """Start replaying streaming ``lines`` against ``stock``; ``invoices`` is static
    and gives each line its loaded_at (lines without an invoice are skipped)."""
    keys = ["product_id", "warehouse_id"]
    loaded = invoices.dropDuplicates(INVOICE_KEY).select(*INVOICE_KEY, "loaded_at")
    opening = stock.dropDuplicates(keys).select(*keys, F.col("qty").cast(QTY).alias("qty"))
    seen_dir = os.path.join(work_dir, "seen")
    changes_dir = os.path.join(work_dir, "changes")
    snapshot_dir = os.path.join(work_dir, "stock")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        before = _snapshot_before(spark, snapshot_dir, batch_id, opening)
        schema = SCHEMAS["invoice_lines"]
        fresh = batch.select(*schema.names).subtract(batch_folders(spark, seen_dir, schema, before=batch_id))
        new = spark.read.schema(schema).parquet(publish(fresh, seen_dir, version=batch_id))
        moves = replay_batch(new, loaded, before).withColumn("batch_id", F.lit(batch_id).cast("long"))
        path = publish(moves, changes_dir, version=batch_id)
        changed = spark.read.schema(CHANGE_SCHEMA).parquet(path).filter(F.col("kind") == "stock")
        snapshot = before.join(changed.select(*keys, F.col("qty").alias("_new")), keys, "left").select(
            *keys, F.coalesce("_new", "qty").cast(QTY).alias("qty")
        )
        publish(snapshot, snapshot_dir, version=batch_id)

    writer = (
        lines.writeStream.outputMode("append")
        .foreachBatch(per_batch)
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _snapshot_before(spark: SparkSession, snapshot_dir: str, batch_id: int, opening: DataFrame) -> DataFrame:
    """The stock snapshot published by the latest batch before ``batch_id``, or the opening stock."""
    earlier = [
        p for p in complete_versions(spark, snapshot_dir)
        if int(os.path.basename(p)[len("version="):].split(".", 1)[0]) < batch_id
    ]
    if not earlier:
        return opening
    return spark.read.parquet(max(earlier, key=os.path.basename))


def unmet_demand(spark: SparkSession, work_dir: str) -> DataFrame:
    """Units of lines whose product had no stock row, per product."""
    return (
        batch_folders(spark, os.path.join(work_dir, "changes"), CHANGE_SCHEMA)
        .filter(F.col("kind") == "unmet")
        .groupBy("product_id")
        .agg(F.sum("qty").cast(QTY).alias("unmet"))
    )


def stream_stock_ledger(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Replay invoice_lines under ``root`` as a stream against its stock rows and
    return the stock snapshot after the last batch."""
    work_dir = work_dir or new_work_dir(spark, "stock_ledger")
    stock = read_table(spark, root, "stock")
    query = start_stock_ledger(
        spark,
        table_stream(spark, table_path(root, "invoice_lines"), "invoice_lines"),
        read_table(spark, root, "invoices"),
        stock,
        work_dir,
    )
    run_until_drained(query)
    return read_latest(spark, os.path.join(work_dir, "stock"))
