"""Split arriving invoices into accepted and quarantined, whole invoices only.

Invoices and lines are read as streams.  What decides an invoice's status is
associative: whether its header has arrived, whether any line refers to it,
whether any of its lines names an unknown product, and the smallest and
largest family among its lines' products.  Each micro-batch writes those
partial facts per invoice key into its own batch folder; combining all
folders with max / min gives the status of every invoice over everything
read so far, independently of how the input was split into batches or how
often a batch was replayed.  Repeated rows change none of the facts, so no
de-duplication state is kept.  The raw rows land beside the facts, so the
accepted sales, the quarantine and the validation and coupon logs can be
published from what was read (``publish_gate_outputs``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.plans.rules.logs import coupon_eligibility, invoice_validation_log
from shopfloor.session import store_rows
from shopfloor.sources import INVOICE_KEY, Tables
from shopfloor.sources.snapshots import publish
from shopfloor.sources.tables import SCHEMAS, read_table
from shopfloor.streaming.common import batch_folders, new_work_dir, run_until_drained, table_path, table_stream

FACTS_SCHEMA = T.StructType(
    [
        T.StructField("invoice_type", T.StringType()),
        T.StructField("branch", T.StringType()),
        T.StructField("invoice_number", T.StringType()),
        T.StructField("has_invoice", T.BooleanType()),
        T.StructField("has_lines", T.BooleanType()),
        T.StructField("unknown_product", T.BooleanType()),
        T.StructField("family_min", T.StringType()),
        T.StructField("family_max", T.StringType()),
    ]
)


def _facts(events: DataFrame) -> DataFrame:
    return events.groupBy(*INVOICE_KEY).agg(
        F.max("has_invoice").alias("has_invoice"),
        F.max("has_lines").alias("has_lines"),
        F.max("unknown_product").alias("unknown_product"),
        F.min("family_id").alias("family_min"),
        F.max("family_id").alias("family_max"),
    )


def start_rule_gate(
    spark: SparkSession,
    invoices: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    work_dir: str,
    trigger: dict | None = None,
) -> list:
    """Start the gate over streaming ``invoices`` and ``lines``; ``products`` is
    the static catalogue.  Returns the two running queries (one per input).

    Each micro-batch lands its raw rows under ``work_dir/landed`` and writes its
    partial facts under ``work_dir/facts``, both keyed by batch id.
    """
    catalogue = products.select("product_id", "family_id").withColumn("_known", F.lit(True))
    facts_dir = os.path.join(work_dir, "facts")
    landed_dir = os.path.join(work_dir, "landed")

    def header_facts(batch: DataFrame) -> DataFrame:
        return batch.select(
            *INVOICE_KEY,
            F.lit(True).alias("has_invoice"),
            F.lit(False).alias("has_lines"),
            F.lit(False).alias("unknown_product"),
            F.lit(None).cast("string").alias("family_id"),
        )

    def line_facts(batch: DataFrame) -> DataFrame:
        return batch.join(catalogue, "product_id", "left").select(
            *INVOICE_KEY,
            F.lit(False).alias("has_invoice"),
            F.lit(True).alias("has_lines"),
            F.col("_known").isNull().alias("unknown_product"),
            "family_id",
        )

    queries = []
    for name, stream, facts in (("invoices", invoices, header_facts), ("invoice_lines", lines, line_facts)):

        def per_batch(batch: DataFrame, batch_id: int, name=name, facts=facts) -> None:
            batch = batch.persist()
            publish(batch, os.path.join(landed_dir, name), version=batch_id)
            publish(_facts(facts(batch)), os.path.join(facts_dir, name), version=batch_id)
            batch.unpersist()

        writer = (
            stream.writeStream.outputMode("append")
            .foreachBatch(per_batch)
            .option("checkpointLocation", os.path.join(work_dir, f"checkpoint_{name}"))
        )
        queries.append(writer.trigger(**(trigger or {"availableNow": True})).start())
    return queries


def gate_status(spark: SparkSession, work_dir: str) -> DataFrame:
    """Status of every invoice read so far: 'quarantined' with the first reason
    that applies ('no_lines', 'unknown_product', 'multiple_families'), else
    'accepted'."""
    facts_dir = os.path.join(work_dir, "facts")
    facts = batch_folders(spark, os.path.join(facts_dir, "invoices"), FACTS_SCHEMA).unionByName(
        batch_folders(spark, os.path.join(facts_dir, "invoice_lines"), FACTS_SCHEMA)
    )
    combined = (
        facts.groupBy(*INVOICE_KEY)
        .agg(
            F.max("has_invoice").alias("has_invoice"),
            F.max("has_lines").alias("has_lines"),
            F.max("unknown_product").alias("unknown_product"),
            F.min("family_min").alias("family_min"),
            F.max("family_max").alias("family_max"),
        )
        .filter(F.col("has_invoice"))
    )
    reason = (
        F.when(~F.col("has_lines"), F.lit("no_lines"))
        .when(F.col("unknown_product"), F.lit("unknown_product"))
        .when(F.col("family_min") != F.col("family_max"), F.lit("multiple_families"))
    )
    return combined.select(
        *INVOICE_KEY,
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("quarantined")).alias("status"),
        reason.alias("reason"),
    )


def landed(spark: SparkSession, work_dir: str, table: str) -> DataFrame:
    """Every row of ``table`` the gate has read so far (repeats included)."""
    return batch_folders(spark, os.path.join(work_dir, "landed", table), SCHEMAS[table])


def publish_gate_outputs(spark: SparkSession, work_dir: str, products: DataFrame, customers: DataFrame, out_root: str) -> dict[str, str]:
    """Publish, as new versions under ``out_root``, what the gate has decided so far.

    The tables are the accepted invoices and their distinct lines (the sales
    tables), the quarantined invoices with their reason, the validation log of
    all invoices and the coupons of the accepted ones.
    """
    status = store_rows(gate_status(spark, work_dir))  # every output but the validation log needs it
    accepted = status.filter(F.col("status") == "accepted").select(*INVOICE_KEY)
    read = {name: landed(spark, work_dir, name) for name in ("invoices", "invoice_lines")}
    m = Tables(
        spark,
        None,
        {
            **{name: rows.join(accepted, INVOICE_KEY, "left_semi") for name, rows in read.items()},
            "products": products,
            "customers": customers,
        },
    )
    outputs = {
        "accepted_invoices": m.invoices,
        "accepted_lines": m.lines,
        "quarantined_invoices": status.filter(F.col("status") == "quarantined"),
        "invoice_validation_log": invoice_validation_log(Tables(spark, None, read)),
        "coupons": coupon_eligibility(m),
    }
    return {name: publish(df, os.path.join(out_root, name)) for name, df in outputs.items()}


def stream_rule_gate(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Read invoices and invoice_lines under ``root`` as streams until drained,
    publish the accepted sales, the quarantine and the logs under
    ``work_dir/outputs``, and return the status of every invoice."""
    work_dir = work_dir or new_work_dir(spark, "rule_gate")
    products = read_table(spark, root, "products")
    queries = start_rule_gate(
        spark,
        table_stream(spark, table_path(root, "invoices"), "invoices"),
        table_stream(spark, table_path(root, "invoice_lines"), "invoice_lines"),
        products,
        work_dir,
    )
    for query in queries:
        run_until_drained(query)
    publish_gate_outputs(spark, work_dir, products, read_table(spark, root, "customers"), os.path.join(work_dir, "outputs"))
    return gate_status(spark, work_dir)
