"""Keep the per-year top products current while sale lines arrive.

Lines and invoices are both streams.  Repeats count once, and every line meets
its invoice exactly once whichever of them arrives first
(``shopfloor.streaming.common.new_sales``).
Each micro-batch adds its units per (year, product) as a delta folder; the
totals are the sum of all deltas (at most years x products rows), and the
top-n table is re-ranked from them and published as a new version per batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.operators.ranking import rank_within
from shopfloor.sources.snapshots import publish, read_latest
from shopfloor.streaming.common import (
    arriving_sales,
    batch_folders,
    new_sales,
    new_work_dir,
    run_until_drained,
    table_path,
    table_stream,
)

UNITS = T.DecimalType(22, 2)
DELTA_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("units", UNITS),
    ]
)


def rank_totals(totals: DataFrame, n: int) -> DataFrame:
    """Top ``n`` products per year by units, ties to the lowest product id."""
    return rank_within(totals, ["year"], [F.col("units").desc(), F.col("product_id")], n).select(
        "year", F.col("rank").cast("int").alias("rank"), "product_id", F.col("units").cast(UNITS).alias("units")
    )


def start_top_products(
    spark: SparkSession,
    lines: DataFrame,
    invoices: DataFrame,
    work_dir: str,
    n: int = 10,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Start the stream over ``lines`` and ``invoices`` (streaming frames);
    returns the running query.  Outputs go under ``work_dir``."""
    deltas_dir = os.path.join(work_dir, "deltas")
    top_dir = os.path.join(work_dir, "top_products")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        _, sold = new_sales(spark, batch, batch_id, work_dir)
        year = F.year("invoice_date").cast("int").alias("year")
        delta = sold.groupBy(year, "product_id").agg(F.sum("qty").cast(UNITS).alias("units"))
        publish(delta, deltas_dir, version=batch_id)
        totals = (
            batch_folders(spark, deltas_dir, DELTA_SCHEMA)
            .groupBy("year", "product_id")
            .agg(F.sum("units").cast(UNITS).alias("units"))
        )
        publish(rank_totals(totals, n), top_dir, version=batch_id)

    writer = (
        arriving_sales(lines, invoices)
        .writeStream.outputMode("append")
        .foreachBatch(per_batch)
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .queryName(f"top_products_{os.path.basename(work_dir)}")
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def current_top_products(spark: SparkSession, work_dir: str) -> DataFrame:
    """The latest published top-products table."""
    return read_latest(spark, os.path.join(work_dir, "top_products"))


def stream_top_products(spark: SparkSession, root: str, work_dir: str | None = None, n: int = 10) -> DataFrame:
    """Read invoice_lines and invoices under ``root`` as streams until drained and
    return the resulting per-year top-``n`` table."""
    work_dir = work_dir or new_work_dir(spark, "top_products")
    query = start_top_products(
        spark,
        table_stream(spark, table_path(root, "invoice_lines"), "invoice_lines"),
        table_stream(spark, table_path(root, "invoices"), "invoices"),
        work_dir,
        n,
    )
    run_until_drained(query)
    return current_top_products(spark, work_dir).orderBy("year", "rank")
