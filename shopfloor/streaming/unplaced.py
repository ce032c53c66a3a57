"""Demand that no warehouse can meet, kept current as sale lines arrive.

A line can't be placed if its product has no stock row at all.  Each batch adds
the few such lines, and the keys of new invoices, to folders of their own.  The
report takes distinct rows of all batches, so that neither their order, nor
repeated rows, nor a restart can change it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.sources import INVOICE_KEY, SCHEMAS
from shopfloor.sources.snapshots import publish
from shopfloor.sources.tables import read_table
from shopfloor.streaming.common import batch_folders, new_work_dir, run_until_drained, table_path, table_stream

LOADED = T.StructType([f for f in SCHEMAS["invoices"] if f.name in (*INVOICE_KEY, "loaded_at")])


def start_unplaced_demand(spark: SparkSession, lines: DataFrame, invoices: DataFrame, stock: DataFrame, work_dir: str, trigger: dict | None = None) -> list:
    """Start both streams, of ``lines`` and of ``invoices``, against the static ``stock``; returns the two queries."""
    stocked = stock.select("product_id").distinct()

    def start(name: str, rows: DataFrame):
        def add(batch: DataFrame, batch_id: int) -> None:
            found = batch.join(stocked, "product_id", "left_anti") if name == "lines" else batch
            publish(found.distinct(), os.path.join(work_dir, name), version=batch_id)

        writer = rows.writeStream.foreachBatch(add).option("checkpointLocation", os.path.join(work_dir, "checkpoints", name))
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    return [start("lines", lines.filter(F.col("qty") > 0)), start("invoices", invoices.select(*LOADED.names))]


def unplaced_demand(spark: SparkSession, work_dir: str) -> DataFrame:
    """Per product without stock row, over all batches so far: its ``units`` sold, their distinct ``lines``,
    and when the first of them was loaded.  Lines wait here for their invoice."""
    lines = batch_folders(spark, os.path.join(work_dir, "lines"), SCHEMAS["invoice_lines"]).distinct()
    invoices = batch_folders(spark, os.path.join(work_dir, "invoices"), LOADED).distinct()
    return lines.join(invoices, INVOICE_KEY).groupBy("product_id").agg(
        F.sum("qty").cast("decimal(22,2)").alias("units"), F.count(F.lit(1)).alias("lines"), F.min("loaded_at").alias("first_loaded_at")
    )


def stock_ledger_unmet_demand(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Read the sales under ``root`` as streams and report the demand that the stock can't place."""
    work_dir = work_dir or new_work_dir(spark, "unplaced_demand")
    lines, invoices = (table_stream(spark, table_path(root, name), name) for name in ("invoice_lines", "invoices"))
    for query in start_unplaced_demand(spark, lines, invoices, read_table(spark, root, "stock"), work_dir):
        run_until_drained(query)
    return unplaced_demand(spark, work_dir)
