"""Rule outputs that are logs rather than violations: invoice validation,
customer change audit and coupon eligibility, plus the customers after the
accepted changes.

A log grows by runs: ``publish(log, root, version=run)`` adds a run's rows once,
however often it is repeated, and ``read_log`` reads the rows of all runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.sources import CUSTOMER_STATE, INVOICE_KEY, Tables, revenue_of, table_operator

AUDIT_COLUMNS = [
    "statement_id",
    "customer_id",
    "op",
    "changed_at",
    "status",
    "old_name",
    "new_name",
    "old_credit_limit",
    "new_credit_limit",
    "old_seller_id",
    "new_seller_id",
]


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def validate_invoices(
    invoices: DataFrame,
    sales: DataFrame,
    as_of: str | dt.date = "2012-01-01",
    include_tax: bool = True,
    deleted_lines: DataFrame | None = None,
) -> DataFrame:
    """One row per invoice of ``invoices`` (distinct keys): 'valid', or 'invalid'
    with the first reason that applies.

    ``sales`` holds the invoices' line rows.  ``deleted_lines``, when given, holds
    keys of invoices that lost a line in the change set; they are invalid with
    reason 'line_deleted' before anything else is checked.
    """
    revenue = sales.groupBy(*INVOICE_KEY).agg(revenue_of().alias("_revenue"))
    compared = F.col("total") if include_tax else F.col("total") - F.col("tax")
    checked = invoices.select(*INVOICE_KEY, "invoice_date", "total", "tax").join(revenue, INVOICE_KEY, "left")
    reason = F.when(
        F.abs(compared - F.coalesce(F.col("_revenue"), F.lit(0))) > F.lit(0.01), F.lit("total_mismatch")
    ).when(F.col("invoice_date") < F.lit(_as_date(as_of)), F.lit("backdated"))
    if deleted_lines is not None:
        lost = deleted_lines.select(*INVOICE_KEY).distinct().withColumn("_lost", F.lit(True))
        checked = checked.join(lost, INVOICE_KEY, "left")
        reason = F.when(F.col("_lost"), F.lit("line_deleted")).otherwise(reason)
    return checked.select(
        *INVOICE_KEY,
        F.when(reason.isNull(), F.lit("valid")).otherwise(F.lit("invalid")).alias("status"),
        reason.alias("reason"),
    )


@table_operator
def invoice_validation_log(
    m: Tables,
    as_of: str | dt.date = "2012-01-01",
    include_tax: bool = True,
    deleted_lines: DataFrame | None = None,
) -> DataFrame:
    """Log each invoice as valid or invalid, checking its total (with tax, or
    without when ``include_tax`` is false) against its lines and its date
    against the ``as_of`` cut-off."""
    return validate_invoices(m.invoices, m.sales, as_of, include_tax, deleted_lines)


def audit_changes(changes: DataFrame) -> DataFrame:
    """Audit rows for customer change rows (repeats count once).

    A statement whose rows touch more than one customer is a bulk change and
    every one of its rows is logged as 'rejected'; otherwise 'applied'.
    """
    rows = changes.select(
        "statement_id", "op", "changed_at", F.rtrim("customer_id").alias("customer_id"), "before", "after"
    ).distinct()
    touched = rows.groupBy("statement_id").agg(F.count_distinct("customer_id").alias("_customers"))
    return rows.join(touched, "statement_id").select(
        "statement_id",
        "customer_id",
        "op",
        "changed_at",
        F.when(F.col("_customers") > 1, F.lit("rejected")).otherwise(F.lit("applied")).alias("status"),
        F.col("before.customer_name").alias("old_name"),
        F.col("after.customer_name").alias("new_name"),
        F.col("before.credit_limit").alias("old_credit_limit"),
        F.col("after.credit_limit").alias("new_credit_limit"),
        F.col("before.seller_id").alias("old_seller_id"),
        F.col("after.seller_id").alias("new_seller_id"),
    )


@table_operator
def customer_audit_log(m: Tables) -> DataFrame:
    """Audit every customer change with operation, time, and old and new
    values, logging statements that touch several customers as rejected."""
    return audit_changes(m.customer_changes)


def apply_customer_changes(customers: DataFrame, changes: DataFrame, audit: DataFrame) -> DataFrame:
    """The customers snapshot after the applied statements of ``audit``.

    For each customer the last applied change (by changed_at, then
    statement_id) decides: a delete removes the row, an insert or update sets
    the row to the change's ``after`` values.
    """
    applied = audit.filter(F.col("status") == "applied").select("statement_id", "customer_id").distinct()
    rows = (
        changes.select(
            "statement_id", "op", "changed_at", F.rtrim("customer_id").alias("customer_id"), "after"
        )
        .distinct()
        .join(applied, ["statement_id", "customer_id"], "left_semi")
    )
    latest = rows.groupBy("customer_id").agg(
        F.max_by(F.struct("op", "after"), F.struct("changed_at", "statement_id")).alias("_last")
    )
    fields = [f.name for f in CUSTOMER_STATE.fields]
    kept = customers.join(latest, "customer_id", "left_anti")
    changed = latest.filter(F.col("_last.op") != "delete").select(
        "customer_id", *[F.col(f"_last.after.{f}").alias(f) for f in fields]
    )
    return kept.select("customer_id", *fields).unionByName(changed)


@table_operator
def coupon_eligibility(m: Tables, categories: tuple[str, ...] = ("0001", "0002"), max_credit: float = 15000) -> DataFrame:
    """One coupon per invoice holding a product of a listed category, for
    customers whose credit limit is under ``max_credit``."""
    listed = m.products.filter(F.col("category_id").isin(list(categories))).select("product_id")
    small = m.customers.filter(F.col("credit_limit") < F.lit(max_credit)).select("customer_id")
    return (
        m.sales.join(listed, "product_id", "left_semi")
        .join(small, "customer_id", "left_semi")
        .select(*INVOICE_KEY, "customer_id")
        .distinct()
    )
