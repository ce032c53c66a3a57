"""Customer reports.

The walk-in customer holds a large share of all invoices, so nothing here
windows or collects per customer over raw rows: measures are aggregates
(computed partially on the map side) and "second purchase date" style
questions are answered with a second aggregate instead of a per-customer sort.
Row numbers are assigned only to the reduced output, with range partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import AMOUNT, BILLED, UNITS, in_year, mean_of, month_index, trimmed, units_of
from shopfloor.operators.ranking import numbered, top_n, winner
from shopfloor.sources import INVOICE_KEY, Tables, revenue_of, table_operator


@table_operator
def customers_by_credit(m: Tables, min_limit: float = 1000) -> DataFrame:
    """Customers whose credit limit reaches ``min_limit``, names as stored."""
    return (
        m.customers.filter(F.col("credit_limit") >= F.lit(min_limit))
        .select("customer_id", "customer_name")
        .orderBy("customer_id")
    )


@table_operator
def customer_last_year_stats(m: Tables) -> DataFrame:
    """For every customer, in the data's last year: invoices, mean and highest
    total, and distinct products bought; 0 where they bought nothing."""
    last = m.last_year()
    inv = (
        m.invoices.filter(in_year("invoice_date", last))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            mean_of("total").alias("avg_total"),
            F.max("total").alias("max_total"),
        )
    )
    products = (
        m.sales.filter(in_year("invoice_date", last))
        .groupBy("customer_id")
        .agg(F.count_distinct("product_id").alias("distinct_products"))
    )
    return (
        m.customers.select("customer_id")
        .join(inv, "customer_id", "left")
        .join(products, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
            F.coalesce("avg_total", F.lit(0.0)).alias("avg_total"),
            F.coalesce("max_total", F.lit(0)).cast("decimal(12,2)").alias("max_total"),
            F.coalesce("distinct_products", F.lit(0)).cast("bigint").alias("distinct_products"),
        )
        .orderBy(F.col("invoices").desc(), "customer_id")
    )


@table_operator
def low_spend_customers(m: Tables, year: int = 2012, divisor: int = 3) -> DataFrame:
    """Customers billed less in ``year`` than a ``divisor``-th of the revenue of
    that year's top product by units, with their units and favourite product."""
    ys = m.sales.filter(in_year("invoice_date", year))
    per_product = ys.groupBy("product_id").agg(units_of().alias("units"), revenue_of().alias("revenue"))
    top_revenue = (
        per_product.select(F.min_by("revenue", F.struct(-F.col("units"), F.col("product_id"))).alias("r"))
        .scalar()
    )
    billed = (
        m.invoices.filter(in_year("invoice_date", year))
        .groupBy("customer_id")
        .agg(F.sum("total").cast(BILLED).alias("billed"))
        .filter(F.col("billed") * F.lit(divisor) < top_revenue)
    )
    bought = ys.groupBy("customer_id", "product_id").agg(F.sum("qty").alias("units"))
    per_customer = bought.groupBy("customer_id").agg(
        F.sum("units").cast(UNITS).alias("units"),
        F.min_by("product_id", F.struct(-F.col("units"), F.col("product_id"))).alias("top_product_id"),
    )
    return billed.join(per_customer, "customer_id", "left").select(
        "customer_id",
        "billed",
        F.coalesce("units", F.lit(0)).cast(UNITS).alias("units"),
        "top_product_id",
    )


@table_operator
def misbilled_invoices_by_year(m: Tables, tolerance: float = 1) -> DataFrame:
    """Per year, invoices whose total minus tax differs from their line revenue
    by more than ``tolerance``, and their distinct customers."""
    per_invoice = m.sales.groupBy(*INVOICE_KEY).agg(revenue_of().alias("revenue"))
    inv = m.invoices.select(*INVOICE_KEY, "invoice_date", "customer_id", "total", "tax")
    checked = inv.join(per_invoice, INVOICE_KEY).withColumn(
        "_bad", F.abs(F.col("total") - F.col("tax") - F.col("revenue")) > F.lit(tolerance)
    )
    return (
        checked.groupBy(F.year("invoice_date").cast("int").alias("year"))
        .agg(
            F.count(F.when(F.col("_bad"), 1)).alias("misbilled"),
            F.count_distinct(F.when(F.col("_bad"), F.col("customer_id"))).alias("customers"),
        )
        .orderBy("year")
    )


@table_operator
def returning_customers(m: Tables, months: int = 5, gap: str = "second") -> DataFrame:
    """Customers whose second (``gap='second'``) or last (``gap='last'``)
    purchase date is at least ``months`` calendar months after their first."""
    if gap not in ("second", "last"):
        raise ValueError("gap must be 'second' or 'last'")
    # One row per (customer, day) first: the walk-in customer shrinks to at
    # most one row per calendar day before any join on the customer.
    dates = m.invoices_with("customer_id", "invoice_date").select("customer_id", "invoice_date").distinct()
    first = dates.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last")
    )
    if gap == "second":
        later = (
            dates.join(first, "customer_id")
            .filter(F.col("invoice_date") > F.col("first"))
            .groupBy("customer_id")
            .agg(F.min("invoice_date").alias("other"))
        )
        spans = first.join(later, "customer_id")
    else:
        spans = first.filter(F.col("last") > F.col("first")).withColumn("other", F.col("last"))
    chosen = spans.filter(month_index("other") - month_index("first") >= months).select("customer_id")
    stats = (
        m.sales.groupBy("customer_id")
        .agg(F.count_distinct("product_id").alias("distinct_products"), revenue_of().alias("revenue"))
        .join(chosen, "customer_id")
    )
    out = chosen.join(stats, "customer_id", "left").select(
        "customer_id",
        F.coalesce("distinct_products", F.lit(0)).cast("bigint").alias("distinct_products"),
        F.coalesce("revenue", F.lit(0)).cast(AMOUNT).alias("revenue"),
    )
    return numbered(out, [F.col("distinct_products").desc(), F.col("customer_id")], kind="int").select(
        "row_number", "customer_id", "distinct_products", "revenue"
    ).orderBy("row_number")


@table_operator
def top_multi_seller_customers(m: Tables, year: int = 2012, n: int = 10, more_than: int = 3) -> DataFrame:
    """The ``n`` customers with most revenue in ``year`` among those served by more
    than ``more_than`` sellers, with invoices, products and first-half units."""
    yi = m.invoices.filter(in_year("invoice_date", year))
    eligible = (
        yi.groupBy("customer_id")
        .agg(F.count_distinct("seller_id").alias("_sellers"), F.count(F.lit(1)).alias("invoices"))
        .filter(F.col("_sellers") > more_than)
    )
    ys = m.sales.filter(in_year("invoice_date", year))
    half = F.month("invoice_date") <= 6
    stats = ys.groupBy("customer_id").agg(
        revenue_of().alias("revenue"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.sum(F.when(half, F.col("qty")).otherwise(0)).cast(UNITS).alias("first_half_units"),
    )
    ranked = eligible.join(stats, "customer_id", "left").select(
        "customer_id",
        F.coalesce("revenue", F.lit(0)).cast(AMOUNT).alias("revenue"),
        F.col("invoices").cast("bigint").alias("invoices"),
        F.coalesce("distinct_products", F.lit(0)).cast("bigint").alias("distinct_products"),
        F.coalesce("first_half_units", F.lit(0)).cast(UNITS).alias("first_half_units"),
    )
    return top_n(ranked, n, [F.col("revenue").desc(), F.col("customer_id")]).orderBy(
        F.col("invoices").desc(), "customer_id"
    )


def _even_year_only(m: Tables) -> DataFrame:
    """Customers with invoices, all dated in even years."""
    return (
        m.invoices.groupBy("customer_id")
        .agg(F.max(F.year("invoice_date") % 2).alias("_odd"))
        .filter(F.col("_odd") == 0)
        .select("customer_id")
    )


@table_operator
def even_year_customers(m: Tables) -> DataFrame:
    """Customers who only ever bought in even years, with total units, their
    most bought product and their units in the data's last year."""
    chosen = _even_year_only(m)
    last = m.last_year()
    bought = (
        m.sales.groupBy("customer_id", "product_id")
        .agg(
            F.sum("qty").alias("units"),
            F.sum(F.when(in_year("invoice_date", last), F.col("qty")).otherwise(0)).alias("last_units"),
        )
        .join(chosen, "customer_id")
    )
    per = bought.groupBy("customer_id").agg(
        F.sum("units").alias("total_units"),
        F.sum("last_units").alias("last_year_units"),
        F.min_by("product_id", F.struct(-F.col("units"), F.col("product_id"))).alias("_top"),
    )
    names = m.products.select(F.col("product_id").alias("_top"), trimmed("product_name").alias("top_product_name"))
    out = (
        chosen.join(per, "customer_id", "left")
        .join(names, "_top", "left")
        .select(
            "customer_id",
            F.coalesce("total_units", F.lit(0)).cast(UNITS).alias("total_units"),
            "top_product_name",
            F.coalesce("last_year_units", F.lit(0)).cast(UNITS).alias("last_year_units"),
        )
    )
    return numbered(out, [F.col("total_units").desc(), F.col("customer_id")], kind="int").select(
        "row_number", "customer_id", "total_units", "top_product_name", "last_year_units"
    ).orderBy("row_number")


@table_operator
def all_category_customers(m: Tables, year: int = 2012, band: tuple[float, float] = (0.2, 0.3)) -> DataFrame:
    """Customers whose purchases in ``year`` cover every category, with their top
    product, distinct products and bundles, and whether their share of the
    year's billing lies within ``band``."""
    cats = m.fixed("categories").select("category_id")
    needed = cats.select(F.count(F.lit(1))).scalar()
    ys = m.sales.filter(in_year("invoice_date", year))
    bought = ys.groupBy("customer_id", "product_id").agg(F.sum("qty").alias("units"))
    typed = (
        bought.join(m.products.select("product_id", "category_id"), "product_id", "left")
        .join(m.bundles.withColumn("_bundle", F.lit(True)), "product_id", "left")
    )
    per = typed.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("distinct_products"),
        F.count("_bundle").alias("distinct_bundles"),
        F.min_by("product_id", F.struct(-F.col("units"), F.col("product_id"))).alias("top_product_id"),
    )
    covered = (
        typed.join(cats, "category_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.count_distinct("category_id").alias("_cats"))
        .filter(F.col("_cats") == needed)
        .select("customer_id")
    )
    yi = m.invoices.filter(in_year("invoice_date", year))
    all_billed = yi.select(F.sum("total")).scalar()
    billed = yi.groupBy("customer_id").agg(F.sum("total").alias("_billed"))
    share = F.try_divide(F.col("_billed").cast("decimal(38,6)"), all_billed)
    lo, hi = band
    return (
        covered.join(per, "customer_id")
        .join(billed, "customer_id", "left")
        .join(m.customers.select("customer_id", "customer_name"), "customer_id", "left")
        .select(
            "customer_id",
            "customer_name",
            "top_product_id",
            F.col("distinct_products").cast("bigint").alias("distinct_products"),
            F.col("distinct_bundles").cast("bigint").alias("distinct_bundles"),
            F.coalesce(share.between(F.lit(lo), F.lit(hi)), F.lit(False)).alias("in_band"),
        )
        .orderBy("customer_name", "customer_id")
    )


@table_operator
def diverse_even_year_customers(m: Tables, year: int = 2012, more_than: int = 3) -> DataFrame:
    """Customers buying more than ``more_than`` categories in ``year`` and never in
    an odd year, with all-time units and their top family that year."""
    odd = m.invoices.filter(F.year("invoice_date") % 2 == 1).select("customer_id").distinct()
    cat = m.products.select("product_id", "category_id", "family_id")
    year_lines = (
        m.sales.filter(in_year("invoice_date", year))
        .groupBy("customer_id", "product_id")
        .agg(F.sum("qty").alias("units"))
        .join(cat, "product_id")
    )
    diverse = (
        year_lines.groupBy("customer_id")
        .agg(F.count_distinct("category_id").alias("_cats"))
        .filter(F.col("_cats") > more_than)
        .join(odd, "customer_id", "left_anti")
        .select("customer_id")
    )
    fam = winner(
        year_lines.join(diverse, "customer_id", "left_semi")
        .groupBy("customer_id", "family_id")
        .agg(F.sum("units").alias("units")),
        ["customer_id"],
        "family_id",
        "units",
        name="top_family_id",
    )
    total = (
        m.sales.groupBy("customer_id").agg(units_of().alias("total_units")).join(diverse, "customer_id")
    )
    out = diverse.join(total, "customer_id", "left").join(fam, "customer_id", "left").select(
        "customer_id",
        F.coalesce("total_units", F.lit(0)).cast(UNITS).alias("total_units"),
        "top_family_id",
    )
    return numbered(out, [F.col("total_units").desc(), F.col("customer_id")], kind="int").select(
        "row_number", "customer_id", "total_units", "top_family_id"
    ).orderBy("row_number")


@table_operator
def monthly_credit_usage(m: Tables) -> DataFrame:
    """Per customer and calendar month with invoices: billed, the credit limit
    (0 for a customer missing from customers) and billed as a share of it
    (null when the limit is 0)."""
    billed = (
        m.invoices.groupBy("customer_id", (F.year("invoice_date") * 100 + F.month("invoice_date")).cast("int").alias("month"))
        .agg(F.sum("total").cast(BILLED).alias("billed"))
    )
    limits = m.customers.select("customer_id", "credit_limit")
    return billed.join(limits, "customer_id", "left").select(
        "customer_id",
        "month",
        "billed",
        F.coalesce("credit_limit", F.lit(0)).cast("decimal(12,2)").alias("credit_limit"),
        F.try_divide(F.col("billed").cast("double"), F.col("credit_limit").cast("double")).alias("usage"),
    )
