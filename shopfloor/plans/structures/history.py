"""Customers as they were: versions rebuilt from the change log, and sales with the version of their time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.plans.rules.logs import audit_changes
from shopfloor.sources import CUSTOMER_STATE, INVOICE_KEY, Tables, table_operator

STATE = CUSTOMER_STATE.names


@table_operator
def customer_history(m: Tables) -> DataFrame:
    """Every version of every customer, with the time from which it was valid (``valid_from``,
    null if unknown) and the time at which it ended (``valid_to``, null if it still holds).

    An insert or update starts a version with its new values, and every change
    ends the one before.  The state before a customer's first change is a version
    with unknown start, and so is the current row of a customer without changes.
    Statements that touched several customers were rejected and count for nothing.
    Of changes at the same moment the last statement decides, so a customer's
    versions never overlap.
    """
    changes = m.customer_changes.distinct()
    applied = audit_changes(changes).filter(F.col("status") == "applied").select("statement_id").distinct()
    changes = changes.join(applied, "statement_id", "left_semi")
    order = Window.partitionBy("customer_id").orderBy("changed_at", "statement_id")
    ordered = changes.select(
        "customer_id", "changed_at", "op", "before", "after",
        F.lead("changed_at").over(order).alias("next"),
        F.row_number().over(order).alias("number"),
    )
    earlier = F.when((F.col("number") == 1) & F.col("before").isNotNull(), F.struct(F.lit(None).cast("timestamp").alias("valid_from"), F.col("changed_at").alias("valid_to"), F.col("before").alias("state")))
    started = F.when(F.col("op") != "delete", F.struct(F.col("changed_at").alias("valid_from"), F.col("next").alias("valid_to"), F.col("after").alias("state")))
    versions = ordered.select("customer_id", F.explode(F.array_compact(F.array(earlier, started))).alias("v")).select("customer_id", "v.*")
    versions = versions.filter(~F.equal_null("valid_from", "valid_to") | F.col("valid_from").isNull())
    unchanged = m.customers.distinct().join(ordered, "customer_id", "left_anti")
    never = F.lit(None).cast("timestamp")
    return versions.select("customer_id", "valid_from", "valid_to", *[F.col(f"state.{c}").alias(c) for c in STATE]).unionByName(
        unchanged.select("customer_id", never.alias("valid_from"), never.alias("valid_to"), *STATE)
    )


def valid_at(rows: DataFrame, history: DataFrame, at: Column) -> DataFrame:
    """``rows`` with the customer data of ``history`` that were valid at the time ``at`` of each row.

    Rows at a time when their customer did not exist have nulls.
    """
    versions = history.select(F.col("customer_id").alias("_customer"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"), F.struct(*STATE).alias("customer"))
    begun = F.col("_from").isNull() | (F.col("_from") <= F.col("_at"))
    open_still = F.col("_to").isNull() | (F.col("_at") < F.col("_to"))
    found = rows.withColumn("_at", at).join(versions, (F.col("customer_id") == F.col("_customer")) & begun & open_still, "left")
    return found.drop("_at", "_customer", "_from", "_to")


@table_operator
def invoices_with_customer_data(m: Tables) -> DataFrame:
    """Every invoice with its customer's name, credit limit and seller as they were at the start of its day."""
    invoices = m.invoices.select(*INVOICE_KEY, "invoice_date", "customer_id", "total")
    found = valid_at(invoices, customer_history(m), F.col("invoice_date").cast("timestamp"))
    return found.select(*invoices.columns, "customer.customer_name", "customer.credit_limit", F.col("customer.seller_id").alias("assigned_seller_id"))
