"""Business rules as batch checks over a whole snapshot.

Every rule returns one row per violating entity in the violations layout
``(rule, entity_key, severity, observed, allowed)``: ``entity_key`` is the
entity's key columns joined with ``|``, ``severity`` is ``reject`` or
``warn`` and ``observed`` / ``allowed`` render the measured value and the
bound as text.  Rules never modify data; callers decide what to do with the
violating rows (quarantine them, refuse a write, or just report).

Running totals per customer and month would put a hot customer's whole month
in one task, so they go through ``shopfloor.operators.running.running_total``,
which reduces each day to a subtotal before windowing.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions import key_text, month_index
from shopfloor.operators.hierarchy import (
    reporting_edges,
    shared_cycle_pairs,
    shared_rolled_prices,
    shared_team_totals,
)
from shopfloor.operators.running import running_total
from shopfloor.sources import INVOICE_KEY, Tables, table_operator
from shopfloor.sources.snapshots import publish

VIOLATIONS = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("entity_key", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("observed", T.StringType()),
        T.StructField("allowed", T.StringType()),
    ]
)

# How the price-drift bounds are stated in its violations.
PRICE_DRIFT_ALLOWED = "0 to {monthly} above last month's mean, at most {yearly} above the mean 12 months back"

# Finer and finer levels used to order invoices inside a customer-month.
INVOICE_ORDER_LEVELS = [["invoice_date"], ["invoice_type", "branch"], ["invoice_number"]]


def violations(
    df: DataFrame,
    rule: str,
    key: list[str],
    observed: Column,
    allowed: Column,
    severity: Column | str = "reject",
) -> DataFrame:
    """Shape violating rows into the violations layout."""
    sev = F.lit(severity) if isinstance(severity, str) else severity
    return df.select(
        F.lit(rule).alias("rule"),
        key_text(*key).alias("entity_key"),
        sev.alias("severity"),
        observed.cast("string").alias("observed"),
        allowed.cast("string").alias("allowed"),
    )


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


@table_operator
def rule_acyclic_bom(m: Tables) -> DataFrame:
    """Reject bill-of-materials edges whose component is, or contains at any depth, its parent."""
    edges = m.bom_rows.select("parent_id", "component_id")
    reach = shared_cycle_pairs(m)
    back = reach.select(F.col("ancestor").alias("component_id"), F.col("descendant").alias("parent_id"))
    bad = edges.filter(F.col("parent_id") == F.col("component_id")).unionByName(
        edges.join(back, ["parent_id", "component_id"], "left_semi")
    ).distinct()
    return violations(
        bad, "rule_acyclic_bom", ["parent_id", "component_id"], F.lit("component reaches parent"), F.lit("no cycle")
    )


@table_operator
def rule_boss_salary(m: Tables, ratio: float = 0.2) -> DataFrame:
    """Reject bosses paid more than ``ratio`` of the salary of everyone below them."""
    emps = m.employees.select("employee_id", "boss_id", "salary")
    bosses = reporting_edges(emps).select(F.col("boss_id").alias("employee_id")).distinct()
    payroll = shared_team_totals(m).select("employee_id", "payroll")
    limit = (F.col("payroll") * F.lit(ratio).cast("decimal(10,4)")).cast("decimal(38,2)")
    bad = (
        emps.join(bosses, "employee_id", "left_semi")
        .join(payroll, "employee_id")
        .withColumn("_limit", limit)
        .filter(F.col("salary") > F.col("payroll") * F.lit(ratio).cast("decimal(10,4)"))
    )
    return violations(bad, "rule_boss_salary", ["employee_id"], F.col("salary"), F.col("_limit"))


@table_operator
def rule_boss_tenure_and_span(
    m: Tables, as_of: str | dt.date = "2013-01-01", years: int = 5, share: float = 0.5
) -> DataFrame:
    """Reject non-root bosses with under ``years`` years of tenure or with more
    than ``share`` of all staff below them."""
    when = _as_date(as_of)
    emps = m.employees.select("employee_id", "boss_id", "hire_date")
    staff = emps.select(F.count(F.lit(1))).scalar()
    bosses = reporting_edges(emps).select(F.col("boss_id").alias("employee_id")).distinct()
    span = shared_team_totals(m).select("employee_id", F.col("subordinates").cast("bigint").alias("subs"))
    tenure = F.lit(when.year) - F.year("hire_date")
    bad = (
        emps.filter(F.col("boss_id").isNotNull())
        .join(bosses, "employee_id", "left_semi")
        .join(span, "employee_id", "left")
        .withColumn("subs", F.coalesce("subs", F.lit(0)))
        .withColumn("tenure", tenure)
        .filter((F.col("tenure") < years) | (F.col("subs") > F.lit(share) * staff))
    )
    observed = F.concat(F.lit("tenure="), F.col("tenure").cast("string"), F.lit(" subordinates="), F.col("subs").cast("string"))
    span_limit = (F.lit(share).cast("decimal(10,4)") * staff).cast("decimal(20,2)")
    allowed = F.concat(F.lit(f"tenure>={years} subordinates<="), span_limit.cast("string"))
    return violations(bad, "rule_boss_tenure_and_span", ["employee_id"], observed, allowed)


@table_operator
def rule_bundle_price_floor(m: Tables, floor: float = 0.5) -> DataFrame:
    """Warn on bundle sales below the rolled-up component price and reject those
    below ``floor`` times it (lowest price per invoice and bundle)."""
    rolled = shared_rolled_prices(m).filter(F.col("rolled_price").isNotNull()).join(m.bundles, "product_id")
    lowest = (
        m.sales.filter(F.col("unit_price").isNotNull())
        .groupBy(*INVOICE_KEY, "product_id")
        .agg(F.min("unit_price").alias("_p"))
        .join(rolled, "product_id")
    )
    below_floor = F.col("_p") < F.col("rolled_price") * F.lit(floor).cast("decimal(10,4)")
    bad = lowest.filter(F.col("_p") < F.col("rolled_price"))
    return violations(
        bad,
        "rule_bundle_price_floor",
        [*INVOICE_KEY, "product_id"],
        F.col("_p"),
        F.col("rolled_price"),
        F.when(below_floor, F.lit("reject")).otherwise(F.lit("warn")),
    )


@table_operator
def rule_stock_bounds(m: Tables) -> DataFrame:
    """Reject stock rows below their reorder point or above their maximum."""
    low = F.coalesce(F.col("qty") < F.col("reorder_point"), F.lit(False))
    high = F.coalesce(F.col("qty") > F.col("max_qty"), F.lit(False))
    bad = m.stock_rows.filter(F.col("qty").isNotNull() & (low | high))
    allowed = F.concat(
        F.coalesce(F.col("reorder_point").cast("string"), F.lit("")),
        F.lit(".."),
        F.coalesce(F.col("max_qty").cast("string"), F.lit("")),
    )
    return violations(bad, "rule_stock_bounds", ["product_id", "warehouse_id"], F.col("qty"), allowed)


@table_operator
def rule_monthly_credit(m: Tables) -> DataFrame:
    """Reject invoices that take a customer's billing in a calendar month above
    the credit limit (running total by date, then invoice key)."""
    inv = m.invoices.select(*INVOICE_KEY, "invoice_date", "customer_id", "total").withColumn(
        "_month", month_index("invoice_date")
    )
    limits = m.customers.select("customer_id", "credit_limit")
    # A customer-month whose totals are never negative and sum to at most the
    # limit cannot have a prefix above it; only the others need running totals.
    contested = (
        inv.groupBy("customer_id", "_month")
        .agg(F.sum("total").alias("_sum"), F.min("total").alias("_min"))
        .join(limits, "customer_id", "left")
        .filter((F.col("_sum") > F.coalesce("credit_limit", F.lit(0))) | (F.col("_min") < 0))
        .select("customer_id", "_month")
    )
    inv = inv.join(contested, ["customer_id", "_month"], "left_semi")
    running = running_total(inv, ["customer_id", "_month"], INVOICE_ORDER_LEVELS, "total", "_billed")
    bad = (
        running.join(limits, "customer_id", "left")
        .withColumn("_limit", F.coalesce("credit_limit", F.lit(0)).cast("decimal(12,2)"))
        .filter(F.col("_billed") > F.col("_limit"))
    )
    return violations(bad, "rule_monthly_credit", INVOICE_KEY, F.col("_billed"), F.col("_limit"))


@table_operator
def rule_monthly_units(m: Tables, cap: float = 100) -> DataFrame:
    """Reject invoices that take a customer above ``cap`` units of one product in
    a calendar month (running total by date, then invoice key); one row per invoice."""
    # A customer-product-month whose line quantities are never negative and
    # sum to at most the cap cannot have a prefix above it; those groups are
    # found from the lines directly, and only the others are aggregated per
    # invoice and get running totals.
    group = ["customer_id", "product_id", "_month"]
    lines = m.sales.select(*INVOICE_KEY, "invoice_date", "customer_id", "product_id", "qty").withColumn(
        "_month", month_index("invoice_date")
    )
    contested = (
        lines.groupBy(*group)
        .agg(F.sum("qty").alias("_sum"), F.min("qty").alias("_min"))
        .filter((F.col("_sum") > F.lit(cap)) | (F.col("_min") < 0))
        .select(*group)
    )
    per = (
        lines.join(contested, group, "left_semi")
        .groupBy(*INVOICE_KEY, "invoice_date", *group)
        .agg(F.sum("qty").alias("_qty"))
    )
    running = running_total(per, group, INVOICE_ORDER_LEVELS, "_qty", "_units")
    bad = (
        running.filter(F.col("_units") > F.lit(cap))
        .groupBy(*INVOICE_KEY)
        .agg(F.max("_units").alias("_units"))
    )
    return violations(bad, "rule_monthly_units", INVOICE_KEY, F.col("_units"), F.lit(cap))


@table_operator
def rule_single_family(m: Tables) -> DataFrame:
    """Reject invoices whose products come from more than one family."""
    bad = (
        m.invoice_products()
        .join(m.products.select("product_id", "family_id"), "product_id")
        .groupBy(*INVOICE_KEY)
        .agg(F.count_distinct("family_id").alias("_n"))
        .filter(F.col("_n") > 1)
    )
    return violations(bad, "rule_single_family", INVOICE_KEY, F.col("_n"), F.lit(1))


@table_operator
def rule_max_bundles(m: Tables, cap: int = 2) -> DataFrame:
    """Reject invoices holding more than ``cap`` distinct bundles."""
    bad = (
        m.invoice_products(among=m.bundles)
        .groupBy(*INVOICE_KEY)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > cap)
    )
    return violations(bad, "rule_max_bundles", INVOICE_KEY, F.col("_n"), F.lit(cap))


@table_operator
def rule_no_components(m: Tables) -> DataFrame:
    """Reject invoices selling any product used as a bill-of-materials component."""
    comps = m.bom_rows.select(F.col("component_id").alias("product_id")).distinct()
    bad = (
        m.invoice_products(among=comps)
        .groupBy(*INVOICE_KEY)
        .agg(F.min("product_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    )
    return violations(bad, "rule_no_components", INVOICE_KEY, F.col("_n"), F.lit(0))


@table_operator
def rule_single_parent_components(m: Tables) -> DataFrame:
    """Reject invoices whose component products belong to more than one bundle."""
    edges = m.bom_rows.select(F.col("component_id").alias("product_id"), "parent_id")
    bad = (
        m.invoice_products(among=edges.select("product_id").distinct())
        .join(edges, "product_id")
        .groupBy(*INVOICE_KEY)
        .agg(F.count_distinct("parent_id").alias("_n"))
        .filter(F.col("_n") > 1)
    )
    return violations(bad, "rule_single_parent_components", INVOICE_KEY, F.col("_n"), F.lit(1))


def price_sums(sales: DataFrame) -> DataFrame:
    """Per product and month of ``sales``, the sum ``_s`` of its unit prices and their number ``_n``."""
    priced = sales.filter(F.col("unit_price").isNotNull())
    return priced.groupBy("product_id", month_index("invoice_date").alias("_month")).agg(F.sum("unit_price").alias("_s"), F.count(F.lit(1)).alias("_n"))


def drifting_prices(sales: DataFrame, sums: DataFrame, monthly: float = 0.05, yearly: float = 0.5) -> DataFrame:
    """The violations of ``rule_price_drift`` among ``sales``, judged by ``price_sums`` of all sales."""
    priced = sales.filter(F.col("unit_price").isNotNull()).withColumn("_month", month_index("invoice_date"))
    # What each month is compared with: the sum and count of the month before
    # and of twelve months back, so that the sales meet them in one join.
    back = F.explode(F.array(F.lit(1), F.lit(12))).alias("_back")
    past = sums.select("product_id", "_month", "_s", "_n", back).groupBy("product_id", (F.col("_month") + F.col("_back")).alias("_month"))
    past = past.agg(
        *[F.max(F.when(F.col("_back") == k, F.col(c))).alias(f"{c}{k}") for k in (1, 12) for c in ("_s", "_n")]
    )
    up = F.lit(1 + monthly).cast("decimal(10,4)")
    up_year = F.lit(1 + yearly).cast("decimal(10,4)")
    # Price times count against the sum is exact; a mean would be rounded.
    p1, p12 = F.col("unit_price") * F.col("_n1"), F.col("unit_price") * F.col("_n12")
    monthly_bad = F.coalesce((p1 < F.col("_s1")) | (p1 > F.col("_s1") * up), F.lit(False))
    yearly_bad = F.coalesce(p12 > F.col("_s12") * up_year, F.lit(False))
    bad = (
        priced.join(past, ["product_id", "_month"])
        .filter(monthly_bad | yearly_bad)
        .groupBy(*INVOICE_KEY, "product_id")
        .agg(F.min("unit_price").alias("_p"))
    )
    allowed = F.lit(PRICE_DRIFT_ALLOWED.format(monthly=monthly, yearly=yearly))
    return violations(bad, "rule_price_drift", [*INVOICE_KEY, "product_id"], F.col("_p"), allowed)


@table_operator
def rule_price_drift(m: Tables, monthly: float = 0.05, yearly: float = 0.5) -> DataFrame:
    """Reject sale prices outside 0 to ``monthly`` above last month's mean price of
    the product, or more than ``yearly`` above its mean twelve months back.
    A missing mean skips its test."""
    return drifting_prices(m.sales, price_sums(m.sales), monthly, yearly)


@table_operator
def rule_bundle_same_category(m: Tables) -> DataFrame:
    """Reject bill-of-materials edges joining products of different categories."""
    cat = m.products.select("product_id", "category_id")
    bad = (
        m.bom_rows.join(cat.toDF("parent_id", "_pc"), "parent_id")
        .join(cat.toDF("component_id", "_cc"), "component_id")
        .filter(F.col("_pc") != F.col("_cc"))
    )
    return violations(bad, "rule_bundle_same_category", ["parent_id", "component_id"], F.col("_cc"), F.col("_pc"))


def seller_counts(invoices: DataFrame) -> DataFrame:
    """Per customer and seller, their invoices ``_n``."""
    named = invoices.filter(F.col("seller_id").isNotNull())
    return named.groupBy("customer_id", "seller_id").agg(F.count(F.lit(1)).alias("_n"))


def unusual_sellers(invoices: DataFrame, counts: DataFrame) -> DataFrame:
    """The violations of ``rule_usual_seller`` among ``invoices``, judged by ``seller_counts`` of all invoices."""
    usual = counts.groupBy("customer_id").agg(F.min_by("seller_id", F.struct(-F.col("_n"), F.col("seller_id"))).alias("_usual"))
    bad = invoices.select(*INVOICE_KEY, "customer_id", "seller_id").join(usual, "customer_id").filter(F.col("seller_id") != F.col("_usual"))
    return violations(bad, "rule_usual_seller", INVOICE_KEY, F.col("seller_id"), F.col("_usual"))


@table_operator
def rule_usual_seller(m: Tables) -> DataFrame:
    """Reject invoices whose seller is not the customer's most frequent seller."""
    return unusual_sellers(m.invoices, seller_counts(m.invoices))


@table_operator
def rule_seller_exists(m: Tables, deleted_employees: DataFrame | None = None) -> DataFrame:
    """Reject invoices naming a seller missing from the staff table; with
    ``deleted_employees`` (a frame of employee_id), also reject deleting an
    employee who is the seller on some invoice."""
    staff = m.employees.select(F.col("employee_id").alias("seller_id"))
    inv = m.invoices.filter(F.col("seller_id").isNotNull())
    bad = inv.join(staff, "seller_id", "left_anti")
    out = violations(bad, "rule_seller_exists", INVOICE_KEY, F.col("seller_id"), F.lit("known employee"))
    if deleted_employees is not None:
        sellers = inv.select(F.col("seller_id").alias("employee_id")).distinct()
        refused = deleted_employees.select("employee_id").distinct().join(sellers, "employee_id", "left_semi")
        out = out.unionByName(
            violations(refused, "rule_seller_exists", ["employee_id"], F.lit("deleted with invoices"), F.lit("kept"))
        )
    return out


BATCH_RULES = [
    rule_acyclic_bom,
    rule_boss_salary,
    rule_boss_tenure_and_span,
    rule_bundle_price_floor,
    rule_stock_bounds,
    rule_monthly_credit,
    rule_monthly_units,
    rule_single_family,
    rule_max_bundles,
    rule_no_components,
    rule_single_parent_components,
    rule_price_drift,
    rule_bundle_same_category,
    rule_usual_seller,
    rule_seller_exists,
]


@table_operator
def audit_business_rules(m: Tables) -> DataFrame:
    """Audit the whole snapshot under every batch business rule at its default
    parameters: the union of their violations, one row per rule and entity.

    Invoices and their lines are read and joined once for all rules."""
    m = m.with_stored_sales()
    return reduce(DataFrame.unionByName, [rule(m) for rule in BATCH_RULES])


def publish_violations(violations_df: DataFrame, root: str, snapshot: str) -> str:
    """Publish the violations of one data snapshot as a new version under
    ``root/snapshot=<snapshot>``; readers take the newest version, so a rerun
    replaces that snapshot's violations without touching the others."""
    return publish(violations_df, os.path.join(root, f"snapshot={snapshot}"))
