"""Append audit rows for customer changes as change statements arrive.

Change rows are de-duplicated in the stream (a repeated delivery counts
once) and each micro-batch writes its audit rows into its own batch folder.
Whether a statement is a rejected bulk change depends on all of its rows,
which may arrive in different batches, so each batch also writes the
smallest and largest customer id it saw per statement; a statement is bulk
exactly when the overall smallest and largest differ.  The final audit joins
the rows with that decision, so it does not depend on the batch split.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.plans.rules.logs import apply_customer_changes
from shopfloor.sources.snapshots import publish
from shopfloor.sources.tables import SCHEMAS, read_table
from shopfloor.streaming.common import batch_folders, new_work_dir, run_until_drained, table_path, table_stream

ROW_SCHEMA = SCHEMAS["customer_changes"]
SPAN_SCHEMA = T.StructType(
    [
        T.StructField("statement_id", T.LongType()),
        T.StructField("customer_min", T.StringType()),
        T.StructField("customer_max", T.StringType()),
    ]
)


def start_customer_audit(spark: SparkSession, changes: DataFrame, work_dir: str, trigger: dict | None = None):
    """Start auditing streaming ``changes``; returns the running query."""
    rows = changes.dropDuplicates(["statement_id", "op", "changed_at", "customer_id", "before", "after"])
    rows_dir = os.path.join(work_dir, "rows")
    spans_dir = os.path.join(work_dir, "spans")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        publish(batch.select(*ROW_SCHEMA.fieldNames()), rows_dir, version=batch_id)
        spans = batch.groupBy("statement_id").agg(
            F.min("customer_id").alias("customer_min"), F.max("customer_id").alias("customer_max")
        )
        publish(spans, spans_dir, version=batch_id)
        batch.unpersist()

    writer = (
        rows.writeStream.outputMode("append")
        .foreachBatch(per_batch)
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def audit_rows(spark: SparkSession, work_dir: str) -> DataFrame:
    """The audit of every change row read so far."""
    rows = batch_folders(spark, os.path.join(work_dir, "rows"), ROW_SCHEMA).distinct()
    spans = (
        batch_folders(spark, os.path.join(work_dir, "spans"), SPAN_SCHEMA)
        .groupBy("statement_id")
        .agg(F.min("customer_min").alias("_lo"), F.max("customer_max").alias("_hi"))
    )
    return rows.join(spans, "statement_id").select(
        "statement_id",
        "customer_id",
        "op",
        "changed_at",
        F.when(F.col("_lo") != F.col("_hi"), F.lit("rejected")).otherwise(F.lit("applied")).alias("status"),
        F.col("before.customer_name").alias("old_name"),
        F.col("after.customer_name").alias("new_name"),
        F.col("before.credit_limit").alias("old_credit_limit"),
        F.col("after.credit_limit").alias("new_credit_limit"),
        F.col("before.seller_id").alias("old_seller_id"),
        F.col("after.seller_id").alias("new_seller_id"),
    )


def customers_after_audit(spark: SparkSession, work_dir: str, customers: DataFrame) -> DataFrame:
    """The customers snapshot with only the applied statements read so far."""
    rows = batch_folders(spark, os.path.join(work_dir, "rows"), ROW_SCHEMA)
    return apply_customer_changes(customers, rows, audit_rows(spark, work_dir))


def stream_customer_audit(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Read customer_changes under ``root`` as a stream until drained and return
    the audit rows; the customers snapshot with the applied statements is
    published under the work folder."""
    work_dir = work_dir or new_work_dir(spark, "customer_audit")
    query = start_customer_audit(
        spark, table_stream(spark, table_path(root, "customer_changes"), "customer_changes"), work_dir
    )
    run_until_drained(query)
    publish(
        customers_after_audit(spark, work_dir, read_table(spark, root, "customers")),
        os.path.join(work_dir, "customers"),
    )
    return audit_rows(spark, work_dir)
