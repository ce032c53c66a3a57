"""Admit arriving invoices only while the customer stays within the monthly
credit limit and the monthly per-product unit cap.

A rejected invoice consumes nothing, so admission is a fold over a
customer-month's invoices in order of arrival, not a running sum.  Invoices and
lines are streams that meet in ``new_sales``.  Each micro-batch:

1. adds its invoices, and the lines that have met their invoice, to the event
   log under ``work_dir/events``, ordered by month;
2. reads the events of the customer-months that it touches, of no other months,
   and decides all their invoices anew.  An invoice or a line that comes late
   therefore counts as if it had come in time, and the decisions don't depend
   on how the input was split into batches;
3. writes those decisions to ``work_dir/decisions``.  The latest batch that
   decided an invoice holds.

Months that are over are read no more unless something still arrives for them.
Most customer-months stay within all bounds as a whole and are admitted by one
aggregation.  The others are hash-partitioned, sorted and walked through in
order, with a small accumulator for each; a hot one is never materialized.

Batch folders are keyed by batch id: a replayed batch finds its events
committed and takes the same decisions.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.operators.replay import fold_partitions
from shopfloor.sources import INVOICE_KEY
from shopfloor.sources.snapshots import publish
from shopfloor.sources.tables import read_table
from shopfloor.streaming.common import (
    arriving_sales,
    batch_folders,
    new_sales,
    new_work_dir,
    run_until_drained,
    table_path,
    table_stream,
)

OUT_SCHEMA = T.StructType(
    [
        T.StructField("invoice_type", T.StringType()),
        T.StructField("branch", T.StringType()),
        T.StructField("invoice_number", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
DECISIONS = T.StructType([*OUT_SCHEMA.fields, T.StructField("batch", T.LongType())])
AMOUNT = T.DecimalType(18, 4)
# An invoice is one event without product whose amount is its total, and one
# for each of its lines whose amount is the line's quantity.
EVENTS = T.StructType(
    [
        *OUT_SCHEMA.fields[:5],
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("late", T.BooleanType()),
        T.StructField("is_line", T.BooleanType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("amount", AMOUNT),
    ]
)
GROUP = ["customer_id", "month"]
FOLD_ORDER = [*GROUP, "loaded_at", *INVOICE_KEY, "is_line"]


def admit(cap: Decimal):
    """The per-partition fold: events with ``credit_limit`` arrive sorted by FOLD_ORDER."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, total, units = None, Decimal(0), {}
        invoice, own = None, {}
        out: list[tuple] = []

        def close_invoice():
            nonlocal total
            if invoice is None:
                return
            if total + invoice.amount > invoice.credit_limit:
                status, reason = "rejected", "credit"
            elif any(units.get(p, 0) + u > cap for p, u in own.items()):
                status, reason = "rejected", "units"
            else:
                status, reason = "admitted", None
                total += invoice.amount
                for p, u in own.items():
                    units[p] = units.get(p, 0) + u
            out.append((*invoice[:5], status, reason))

        for pdf in batches:
            for row in pdf.itertuples(index=False, name="Event"):
                if row.is_line:
                    own[row.product_id] = own.get(row.product_id, 0) + row.amount
                    continue
                close_invoice()
                if (row.customer_id, row.month) != group:
                    group, total, units = (row.customer_id, row.month), Decimal(0), {}
                invoice, own = row, {}
            if len(out) > 10_000:
                yield pd.DataFrame(out, columns=OUT_SCHEMA.fieldNames())
                out = []
        close_invoice()
        yield pd.DataFrame(out, columns=OUT_SCHEMA.fieldNames())

    return run


def decide(events: DataFrame, limits: DataFrame, cap: float = 100) -> DataFrame:
    """The decision on every invoice in ``events``, which holds whole customer-months.

    ``limits`` has ``customer_id`` and ``credit_limit``; a missing limit is 0.
    """
    cap = Decimal(str(cap))
    credit = F.coalesce("credit_limit", F.lit(0)).cast(AMOUNT).alias("credit_limit")
    # Where no amount is negative and all together stay within the bounds, so
    # does every invoice on the way there.
    sums = (
        events.filter(~F.col("late"))
        .groupBy(*GROUP, "is_line", "product_id")
        .agg(F.sum("amount").alias("_sum"), F.min("amount").alias("_min"))
        .join(limits, "customer_id", "left")
        .select(*GROUP, "is_line", "_sum", "_min", credit)
    )
    bound = F.when(F.col("is_line"), F.lit(cap)).otherwise(F.col("credit_limit"))
    contested = (
        sums.filter((F.col("_sum") > bound) | (F.col("_min") < 0))
        .groupBy(*GROUP)
        .agg(F.first("credit_limit").alias("credit_limit"))
    )
    simple = (
        events.filter(~F.col("is_line"))
        .join(contested.select(*GROUP, F.lit(True).alias("_contested")), GROUP, "left")
        .filter(F.col("late") | F.col("_contested").isNull())
        .select(
            *OUT_SCHEMA.fieldNames()[:5],
            F.when(F.col("late"), "late").otherwise("admitted").alias("status"),
            F.lit(None).cast("string").alias("reason"),
        )
    )
    folded = (
        events.filter(~F.col("late"))
        .join(contested, GROUP)
        .select(*EVENTS.fieldNames(), "credit_limit")
        .repartition(fold_partitions(events.sparkSession), *GROUP)
        .sortWithinPartitions(*FOLD_ORDER)
        .mapInPandas(admit(cap), OUT_SCHEMA)
    )
    return simple.unionByName(folded)


def _utc_midnight(day):
    """Midnight UTC at the start of ``day``, whatever the session time zone."""
    return F.make_timestamp(
        F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )


def start_monthly_limits(
    spark: SparkSession,
    invoices: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    work_dir: str,
    cap: float = 100,
    late: int = 7,
    trigger: dict | None = None,
):
    """Start admission over streaming ``invoices`` and ``lines``; ``customers`` is
    static.  Returns the running query; ``admission_decisions`` reads its results."""
    limits = customers.select("customer_id", "credit_limit")
    events_dir = os.path.join(work_dir, "events")
    deadline = _utc_midnight(F.date_add(F.last_day("invoice_date"), late + 1))
    head = [
        *INVOICE_KEY,
        "customer_id",
        (F.year("invoice_date") * 100 + F.month("invoice_date")).cast("int").alias("month"),
        "loaded_at",
        F.coalesce(F.col("loaded_at") >= deadline, F.lit(False)).alias("late"),
    ]

    def amount(column: str):
        return F.coalesce(F.col(column), F.lit(0)).cast(AMOUNT).alias("amount")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        arrived, sold = new_sales(spark, batch, batch_id, work_dir)
        no_product = F.lit(None).cast("string").alias("product_id")
        totals = arrived.select(*head, F.lit(False).alias("is_line"), no_product, amount("total"))
        units = sold.select(*head, F.lit(True).alias("is_line"), "product_id", amount("qty"))
        # Ordered by month, so that later batches skip the files of other months.
        new = spark.read.schema(EVENTS).parquet(
            publish(totals.unionByName(units).repartitionByRange(*GROUP, *INVOICE_KEY), events_dir, version=batch_id)
        )
        touched = new.select(*GROUP).distinct()
        months = [r.month for r in touched.select("month").distinct().collect()]  # calendar months
        known = batch_folders(spark, events_dir, EVENTS).filter(F.col("month").isin(months))
        decided = decide(known.join(touched, GROUP, "left_semi"), limits, cap)
        publish(decided.withColumn("batch", F.lit(batch_id).cast("long")), os.path.join(work_dir, "decisions"), version=batch_id)

    writer = (
        arriving_sales(lines, invoices)
        .writeStream.outputMode("append")
        .foreachBatch(per_batch)
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def admission_decisions(spark: SparkSession, work_dir: str) -> DataFrame:
    """The latest decision on every invoice read so far."""
    taken = batch_folders(spark, os.path.join(work_dir, "decisions"), DECISIONS)
    latest = F.max_by(F.struct(*OUT_SCHEMA.fieldNames()[3:]), "batch").alias("latest")
    return taken.groupBy(*INVOICE_KEY).agg(latest).select(*INVOICE_KEY, "latest.*")


def stream_monthly_limits(
    spark: SparkSession, root: str, work_dir: str | None = None, cap: float = 100, late: int = 7
) -> DataFrame:
    """Read invoices and invoice_lines under ``root`` as streams until drained
    and return the admission decision of every invoice."""
    work_dir = work_dir or new_work_dir(spark, "monthly_limits")
    query = start_monthly_limits(
        spark,
        table_stream(spark, table_path(root, "invoices"), "invoices"),
        table_stream(spark, table_path(root, "invoice_lines"), "invoice_lines"),
        read_table(spark, root, "customers"),
        work_dir,
        cap,
        late,
    )
    run_until_drained(query)
    return admission_decisions(spark, work_dir)


def admitted_invoices(spark: SparkSession, work_dir: str) -> DataFrame:
    """The invoices admitted so far."""
    return admission_decisions(spark, work_dir).filter(F.col("status") == "admitted")


def quarantined_invoices(spark: SparkSession, work_dir: str) -> DataFrame:
    """The invoices rejected (with reason 'credit' or 'units') or late so far."""
    return admission_decisions(spark, work_dir).filter(F.col("status") != "admitted")
