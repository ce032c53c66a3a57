"""Product and category sales reports.

Sales are distinct line rows whose invoice exists (``Tables.sales``).
Revenue is ``sum(qty * unit_price)`` with a null price adding 0; units are
``sum(qty)``.  Reports aggregate lines to the product first and only then
join the catalogue, so the hottest product is reduced by map-side partial
aggregation before any join sees it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import AMOUNT, UNITS, in_year, in_years, mean_of, period, trimmed, units_of
from shopfloor.functions import ratio as safe_ratio
from shopfloor.operators.baskets import frequent_pairs
from shopfloor.operators.ranking import rank_within, top_n, winner, winner_expr
from shopfloor.session import store_rows
from shopfloor.sources import INVOICE_KEY, Tables, revenue_of, table_operator


def _product_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy("product_id").agg(
        units_of().alias("units"), revenue_of().alias("revenue")
    )


@table_operator
def category_leaders(m: Tables, days: int = 30) -> DataFrame:
    """Per category: all-time revenue, the two best-selling products by units,
    the top buyer (by units) over the data's last ``days`` days, and the number
    of distinct products sold."""
    products = m.products.select("product_id", "category_id")
    per_product = _product_totals(m.sales).join(products, "product_id")
    per_category = per_product.groupBy("category_id").agg(
        F.sum("revenue").cast(AMOUNT).alias("revenue"),
        F.count(F.lit(1)).alias("distinct_products"),
    )
    leaders = (
        rank_within(per_product, ["category_id"], [F.col("units").desc(), F.col("product_id")], 2)
        .groupBy("category_id")
        .agg(
            F.max(F.when(F.col("rank") == 1, F.col("product_id"))).alias("first_product_id"),
            F.max(F.when(F.col("rank") == 2, F.col("product_id"))).alias("second_product_id"),
        )
    )
    last_day = m.last_date()
    recent = (
        m.sales.filter(F.col("invoice_date") > F.date_sub(last_day, days))
        .groupBy("customer_id", "product_id")
        .agg(F.sum("qty").alias("units"))
        .join(products, "product_id")
        .groupBy("category_id", "customer_id")
        .agg(F.sum("units").alias("units"))
    )
    buyers = winner(recent, ["category_id"], "customer_id", "units", name="top_customer_id")
    return (
        m.fixed("categories")
        .select("category_id")
        .join(per_category, "category_id", "left")
        .join(leaders, "category_id", "left")
        .join(buyers, "category_id", "left")
        .select(
            "category_id",
            F.coalesce("revenue", F.lit(0)).cast(AMOUNT).alias("revenue"),
            "first_product_id",
            "second_product_id",
            "top_customer_id",
            F.coalesce("distinct_products", F.lit(0)).cast("bigint").alias("distinct_products"),
        )
        .orderBy(F.col("distinct_products").desc(), "category_id")
    )


@table_operator
def products_sold_in_year(m: Tables, year: int = 2012) -> DataFrame:
    """Products sold in ``year`` with their units, most sold first."""
    sold = m.sales.filter(in_year("invoice_date", year)).groupBy("product_id").agg(units_of().alias("units"))
    names = m.products.select("product_id", trimmed("product_name").alias("product_name"))
    return (
        sold.join(names, "product_id", "left")
        .select("product_id", "product_name", "units")
        .orderBy(F.col("units").desc(), "product_id")
    )


@table_operator
def products_growing_yoy(m: Tables, year: int = 2012) -> DataFrame:
    """Products selling more units in ``year`` than in the year before."""
    s = m.sales.filter(in_years("invoice_date", year - 1, year))
    this = in_year("invoice_date", year)
    return (
        s.groupBy("product_id")
        .agg(
            F.sum(F.when(this, F.col("qty")).otherwise(0)).cast(UNITS).alias("units_year"),
            F.sum(F.when(~this, F.col("qty")).otherwise(0)).cast(UNITS).alias("units_prior"),
        )
        .filter(F.col("units_year") > F.col("units_prior"))
    )


@table_operator
def product_price_spread(m: Tables) -> DataFrame:
    """Highest and lowest sale price, and their percentage spread, for products in stock."""
    in_stock = m.stock_rows.filter(F.col("qty") > 0).select("product_id").distinct()
    return (
        m.sales.filter(F.col("unit_price").isNotNull())
        .groupBy("product_id")
        .agg(F.max("unit_price").alias("max_price"), F.min("unit_price").alias("min_price"))
        .join(in_stock, "product_id")
        .withColumn(
            "spread_pct",
            safe_ratio(F.col("max_price") - F.col("min_price"), "min_price") * 100.0,
        )
    )


@table_operator
def extreme_products_top_buyer(m: Tables, n: int = 10) -> DataFrame:
    """The ``n`` most and ``n`` least sold products by units, each with its top buyer."""
    totals = m.sales.groupBy("product_id").agg(units_of().alias("units"))
    most = top_n(totals, n, [F.col("units").desc(), F.col("product_id")]).withColumn("kind", F.lit("most"))
    least = top_n(totals, n, [F.col("units").asc(), F.col("product_id")]).withColumn("kind", F.lit("least"))
    chosen = most.unionByName(least)
    per_buyer = (
        m.sales.join(chosen.select("product_id").distinct(), "product_id", "left_semi")
        .groupBy("product_id", "customer_id")
        .agg(F.sum("qty").alias("units"))
    )
    buyers = winner(per_buyer, ["product_id"], "customer_id", "units", name="top_customer_id")
    names = m.products.select("product_id", trimmed("product_name").alias("product_name"))
    return (
        chosen.join(names, "product_id", "left")
        .join(buyers, "product_id", "left")
        .select("kind", "product_id", "product_name", "units", "top_customer_id")
    )


@table_operator
def family_sales(m: Tables, year: int = 2012, min_revenue: float = 20000) -> DataFrame:
    """Families whose revenue in ``year`` exceeds ``min_revenue``, with all-time distinct products sold."""
    this = in_year("invoice_date", year)
    per_product = m.sales.groupBy("product_id").agg(
        revenue_of(F.when(this, F.col("amount"))).alias("revenue")
    )
    return (
        per_product.join(m.products.select("product_id", "family_id"), "product_id")
        .groupBy("family_id")
        .agg(
            F.count(F.lit(1)).alias("distinct_products"),
            F.sum("revenue").cast(AMOUNT).alias("revenue"),
        )
        .filter(F.col("revenue") > F.lit(min_revenue))
        .orderBy(F.col("distinct_products").desc(), "family_id")
    )


@table_operator
def product_buyers_and_stock(m: Tables, year: int = 2012) -> DataFrame:
    """For products sold in ``year``: revenue that year, all-time buyers, mean sale price,
    warehouses holding it and total stock."""
    this = in_year("invoice_date", year)
    per_product = (
        m.sales.groupBy("product_id")
        .agg(
            F.max(this).alias("_sold"),
            revenue_of(F.when(this, F.col("amount"))).alias("revenue"),
            F.count_distinct("customer_id").alias("buyers"),
            mean_of("unit_price").alias("avg_price"),
        )
        .filter(F.col("_sold"))
    )
    stock = m.stock_rows.groupBy("product_id").agg(
        F.count(F.when(F.col("qty") > 0, 1)).alias("warehouses"),
        F.sum("qty").alias("total_stock"),
    )
    return (
        per_product.join(stock, "product_id", "left")
        .select(
            "product_id",
            "revenue",
            "buyers",
            "avg_price",
            F.coalesce("warehouses", F.lit(0)).cast("bigint").alias("warehouses"),
            F.coalesce("total_stock", F.lit(0)).cast(UNITS).alias("total_stock"),
        )
        .orderBy(F.col("revenue").desc(), "product_id")
    )


@table_operator
def product_pairs(m: Tables, more_than: int = 500) -> DataFrame:
    """Unordered product pairs bought together on more than ``more_than`` invoices."""
    pairs = frequent_pairs(m.sales, INVOICE_KEY, "product_id", more_than)
    names = m.products.select("product_id", trimmed("product_name").alias("name"))
    return (
        pairs.join(names.toDF("item_a", "name_a"), "item_a", "left")
        .join(names.toDF("item_b", "name_b"), "item_b", "left")
        .select(
            F.col("item_a").alias("product_a"),
            "name_a",
            F.col("item_b").alias("product_b"),
            "name_b",
            F.col("baskets").alias("invoices"),
        )
        .orderBy(F.col("invoices").desc(), "product_a", "product_b")
    )


@table_operator
def monthly_product_yoy(m: Tables) -> DataFrame:
    """Monthly units per product next to the same month a year earlier, with invoice counts."""
    monthly = (
        m.sales.withColumn("period", period("invoice_date"))
        .groupBy("period", "product_id")
        .agg(units_of().alias("units"), F.count_distinct(*INVOICE_KEY).alias("invoices"))
    )
    year_before = Window.partitionBy("product_id").orderBy("period").rangeBetween(-100, -100)
    known = F.col("product_id").isNotNull() & F.col("period").isNotNull()
    return (
        monthly.withColumn("prior_units", F.when(known, F.sum("units").over(year_before)))
        .select(
            F.col("period").cast("int").alias("period"),
            "product_id",
            "units",
            F.coalesce("prior_units", F.lit(0)).cast(UNITS).alias("prior_units"),
            "invoices",
        )
        .orderBy("period", "product_id")
    )


@table_operator
def category_quarter_stats(m: Tables, more_than: int = 100) -> DataFrame:
    """Per category and calendar quarter (all years pooled), invoices and distinct products, bundles excluded."""
    simple = m.products.select("product_id", "category_id").join(m.bundles, "product_id", "left_anti")
    lines = m.sales.join(simple, "product_id").withColumn("quarter", F.quarter("invoice_date"))
    return (
        lines.groupBy("category_id", "quarter")
        .agg(
            F.count_distinct(*INVOICE_KEY).alias("invoices"),
            F.count_distinct("product_id").alias("distinct_products"),
        )
        .filter(F.col("invoices") > more_than)
        .join(m.fixed("categories"), "category_id", "left")
        .select(
            "category_id",
            "category_name",
            F.col("quarter").cast("int").alias("quarter"),
            "invoices",
            "distinct_products",
        )
        .orderBy("category_name", F.col("invoices").desc())
    )


@table_operator
def top_bundle_by_year(m: Tables) -> DataFrame:
    """Each year's best-selling bundle: components, invoices, top buyer and share of the year's revenue."""
    s = m.sales.withColumn("year", F.year("invoice_date"))
    year_rev = s.groupBy("year").agg(revenue_of().alias("year_revenue"))
    per = s.groupBy("year", "product_id").agg(
        units_of().alias("units"),
        revenue_of().alias("revenue"),
        F.count_distinct(*INVOICE_KEY).alias("invoices"),
    ).join(m.bundles, "product_id")
    best = winner(per, ["year"], "product_id", "units")
    chosen = best.join(per, ["year", "product_id"])
    buyers = winner(
        s.groupBy("year", "product_id", "customer_id").agg(F.sum("qty").alias("units")).join(best, ["year", "product_id"]),
        ["year", "product_id"],
        "customer_id",
        "units",
        name="top_customer_id",
    )
    comps = m.bom_rows.groupBy(F.col("parent_id").alias("product_id")).agg(
        F.count_distinct("component_id").alias("component_count")
    )
    return (
        chosen.join(comps, "product_id", "left")
        .join(buyers, ["year", "product_id"], "left")
        .join(year_rev, "year")
        .select(
            F.col("year").cast("int").alias("year"),
            "product_id",
            F.coalesce("component_count", F.lit(0)).alias("component_count"),
            "invoices",
            "top_customer_id",
            safe_ratio("revenue", "year_revenue").alias("share"),
            "year_revenue",
        )
        .orderBy(F.col("year_revenue").desc())
        .drop("year_revenue")
    )


@table_operator
def top_family_by_year(m: Tables) -> DataFrame:
    """Each year's top family by revenue with its categories, leading product,
    invoices, top buyer and share of the year's revenue."""
    s = m.sales.withColumn("year", F.year("invoice_date"))
    fam = m.products.select("product_id", "family_id")
    per_prod = s.groupBy("year", "product_id").agg(revenue_of().alias("revenue")).join(fam, "product_id")
    per_fam = per_prod.groupBy("year", "family_id").agg(F.sum("revenue").alias("revenue"))
    # Lines of products missing from the catalogue are left out, of the year's total too.
    year_rev = per_fam.groupBy("year").agg(F.sum("revenue").alias("year_revenue"))
    best = winner(per_fam, ["year"], "family_id", "revenue").join(per_fam, ["year", "family_id"])
    top_prod = winner(
        per_prod.join(best.select("year", "family_id"), ["year", "family_id"], "left_semi"),
        ["year", "family_id"],
        "product_id",
        "revenue",
        name="top_product_id",
    )
    fam_lines = s.join(fam, "product_id").join(best.select("year", "family_id"), ["year", "family_id"], "left_semi")
    inv = fam_lines.groupBy("year").agg(F.count_distinct(*INVOICE_KEY).alias("invoices"))
    buyers = winner(
        fam_lines.groupBy("year", "customer_id").agg(revenue_of().alias("revenue")),
        ["year"],
        "customer_id",
        "revenue",
        name="top_customer_id",
    )
    cats = m.products.groupBy("family_id").agg(F.count_distinct("category_id").alias("categories"))
    comps = m.bom_rows.groupBy(F.col("parent_id").alias("top_product_id")).agg(
        F.count_distinct("component_id").alias("top_product_components")
    )
    return (
        best.join(cats, "family_id", "left")
        .join(top_prod.drop("family_id"), "year", "left")
        .join(comps, "top_product_id", "left")
        .join(inv, "year", "left")
        .join(buyers, "year", "left")
        .join(year_rev, "year")
        .select(
            F.col("year").cast("int").alias("year"),
            "family_id",
            F.coalesce("categories", F.lit(0)).alias("categories"),
            "top_product_id",
            F.coalesce("top_product_components", F.lit(0)).alias("top_product_components"),
            "invoices",
            "top_customer_id",
            safe_ratio("revenue", "year_revenue").alias("share"),
            "revenue",
        )
        .orderBy(F.col("revenue").desc())
        .drop("revenue")
    )


@table_operator
def packaging_year_stats(m: Tables) -> DataFrame:
    """Per year and packaging: catalogue size, products sold, top product, revenue and share of the year."""
    s = m.sales.withColumn("year", F.year("invoice_date"))
    per_prod = s.groupBy("year", "product_id").agg(units_of().alias("units"), revenue_of().alias("revenue"))
    year_rev = per_prod.groupBy("year").agg(F.sum("revenue").alias("year_revenue"))
    pk = m.products.filter(F.col("packaging_id").isNotNull()).select("product_id", "packaging_id")
    grouped = per_prod.join(pk, "product_id")
    per_pk = grouped.groupBy("year", "packaging_id").agg(
        F.count(F.lit(1)).alias("products_sold"),
        F.sum("revenue").cast(AMOUNT).alias("revenue"),
        winner_expr("product_id", "units").alias("top_product_id"),
    )
    catalogue = pk.groupBy("packaging_id").agg(F.count(F.lit(1)).alias("catalogue_products"))
    return (
        per_pk.join(catalogue, "packaging_id", "left")
        .join(year_rev, "year")
        .select(
            F.col("year").cast("int").alias("year"),
            "packaging_id",
            F.coalesce("catalogue_products", F.lit(0)).alias("catalogue_products"),
            "products_sold",
            "top_product_id",
            "revenue",
            safe_ratio("revenue", "year_revenue").alias("share"),
        )
        .orderBy("year", F.col("revenue").desc())
    )


@table_operator
def large_family_product_sales(m: Tables, year: int = 2011, more_than: int = 20) -> DataFrame:
    """Units, invoices and revenue in ``year`` for products of families with more than ``more_than`` products."""
    big = m.products.groupBy("family_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > more_than)
    members = m.products.select("product_id", "family_id").join(big.select("family_id"), "family_id", "left_semi")
    return (
        m.sales.filter(in_year("invoice_date", year))
        .groupBy("product_id")
        .agg(
            units_of().alias("units"),
            F.count_distinct(*INVOICE_KEY).alias("invoices"),
            revenue_of().alias("revenue"),
        )
        .join(members, "product_id")
        .select("product_id", "family_id", "units", "invoices", "revenue")
        .orderBy(F.col("units").desc(), "product_id")
    )


@table_operator
def family_pairs(m: Tables, more_than: int = 10) -> DataFrame:
    """Pairs of different families sharing more than ``more_than`` invoices,
    with each family's revenue on those shared invoices."""
    fam = m.products.select("product_id", "family_id")
    inv_fam = (
        m.sales.join(fam, "product_id")
        .groupBy(*INVOICE_KEY, "family_id")
        .agg(revenue_of().alias("revenue"))
    )
    frequent = inv_fam.groupBy("family_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > more_than)
    kept = inv_fam.join(frequent, "family_id", "left_semi")
    a = kept.select(*INVOICE_KEY, F.col("family_id").alias("family_a"), F.col("revenue").alias("ra"))
    b = kept.select(*INVOICE_KEY, F.col("family_id").alias("family_b"), F.col("revenue").alias("rb"))
    return (
        a.join(b, INVOICE_KEY)
        .filter(F.col("family_a") < F.col("family_b"))
        .groupBy("family_a", "family_b")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.sum("ra").cast(AMOUNT).alias("revenue_a"),
            F.sum("rb").cast(AMOUNT).alias("revenue_b"),
        )
        .filter(F.col("invoices") > more_than)
        .orderBy((F.col("revenue_a") + F.col("revenue_b")).desc(), "family_a", "family_b")
    )


@table_operator
def top_product_components(m: Tables, year: int = 2012, bundles_only: bool = False) -> DataFrame:
    """Sales in ``year`` of each direct component of that year's top product by units."""
    ys = m.sales.filter(in_year("invoice_date", year))
    per = ys.groupBy("product_id").agg(units_of().alias("units"))
    if bundles_only:
        per = per.join(m.bundles, "product_id", "left_semi")
    top = per.select(winner_expr("product_id", "units")).scalar()
    comps = m.bom_rows.filter(F.col("parent_id") == top).select(
        F.col("parent_id").alias("top_product_id"), "component_id"
    )
    comp_sales = (
        ys.join(comps.select(F.col("component_id").alias("product_id")), "product_id", "left_semi")
        .groupBy(F.col("product_id").alias("component_id"))
        .agg(
            units_of().alias("units"),
            F.count_distinct(*INVOICE_KEY).alias("invoices"),
            mean_of("unit_price").alias("avg_price"),
            revenue_of().alias("revenue"),
        )
    )
    return (
        comps.join(comp_sales, "component_id", "left")
        .select(
            "top_product_id",
            "component_id",
            F.coalesce("units", F.lit(0)).cast(UNITS).alias("units"),
            F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
            "avg_price",
            F.coalesce("revenue", F.lit(0)).cast(AMOUNT).alias("revenue"),
        )
        .orderBy(F.col("revenue").desc(), "component_id")
    )


@table_operator
def mixed_category_invoices(m: Tables, year: int = 2011) -> DataFrame:
    """For every category and month of ``year``, invoices holding that category and another one."""
    cat = m.products.select("product_id", "category_id")
    inv_cat = (
        m.sales.filter(in_year("invoice_date", year))
        .join(cat, "product_id")
        .select(*INVOICE_KEY, F.month("invoice_date").alias("month"), "category_id")
        .distinct()
    )
    mixed = inv_cat.groupBy(*INVOICE_KEY).agg(F.count(F.lit(1)).alias("_cats")).filter(F.col("_cats") > 1)
    counts = (
        inv_cat.join(mixed, INVOICE_KEY, "left_semi")
        .groupBy("category_id", "month")
        .agg(F.count(F.lit(1)).alias("invoices"))
    )
    grid = m.fixed("categories").select("category_id").withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    return grid.join(counts, ["category_id", "month"], "left").select(
        "category_id",
        F.col("month").cast("int").alias("month"),
        F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
    )


@table_operator
def product_year_stats(m: Tables) -> DataFrame:
    """Per year and product: units, invoices, distinct sellers and buyers,
    bundles using it and share of the year's revenue."""
    # One row per invoice and product, so that invoices need no distinct count of their own.
    sold = m.sales.groupBy(F.year("invoice_date").alias("year"), "product_id", *INVOICE_KEY, "seller_id", "customer_id").agg(
        F.sum("qty").alias("qty"), F.sum(F.coalesce("amount", F.lit(0))).alias("amount")
    )
    per = store_rows(
        sold.groupBy("year", "product_id").agg(
            units_of().alias("units"),
            F.count(F.lit(1)).alias("invoices"),
            F.count_distinct("seller_id").alias("sellers"),
            F.count_distinct("customer_id").alias("buyers"),
            revenue_of().alias("revenue"),
        )
    )
    year_rev = per.groupBy("year").agg(F.sum("revenue").alias("year_revenue"))
    using = m.bom_rows.groupBy(F.col("component_id").alias("product_id")).agg(
        F.count_distinct("parent_id").alias("bundles_using")
    )
    return (
        per.join(using, "product_id", "left")
        .join(year_rev, "year")
        .select(
            F.col("year").cast("int").alias("year"),
            "product_id",
            "units",
            "invoices",
            "sellers",
            "buyers",
            F.coalesce("bundles_using", F.lit(0)).alias("bundles_using"),
            safe_ratio("revenue", "year_revenue").alias("share"),
        )
        .orderBy("year", F.col("units").desc(), "product_id")
    )


@table_operator
def popular_products(m: Tables, year: int = 2012, ratio: float = 0.15, popular_over: int = 100) -> DataFrame:
    """Products whose revenue in ``year`` beats ``ratio`` times the mean product-year
    revenue of the two prior years, labelled by popularity, with their top buyer."""
    prior = (
        m.sales.filter(in_years("invoice_date", year - 2, year - 1))
        .groupBy(F.year("invoice_date").alias("y"), "product_id")
        .agg(revenue_of().alias("revenue"))
    )
    threshold = prior.select(F.avg("revenue")).scalar()
    ys = m.sales.filter(in_year("invoice_date", year))
    per = ys.groupBy("product_id").agg(
        revenue_of().alias("revenue"), F.count_distinct(*INVOICE_KEY).alias("invoices")
    )
    chosen = per.filter(F.col("revenue") > F.lit(ratio) * threshold)
    buyers = winner(
        ys.groupBy("product_id", "customer_id").agg(F.sum("qty").alias("units")).join(chosen.select("product_id"), "product_id"),
        ["product_id"],
        "customer_id",
        "units",
        name="top_customer_id",
    )
    return chosen.join(buyers, "product_id", "left").select(
        "product_id",
        "revenue",
        "invoices",
        F.when(F.col("invoices") > popular_over, "popular").otherwise("not popular").alias("label"),
        "top_customer_id",
    )


@table_operator
def bundles_by_shape(m: Tables, year: int = 2012, components: int = 3, categories: int = 2) -> DataFrame:
    """Bundles with exactly ``components`` direct components spread over exactly
    ``categories`` categories: component sales in ``year`` and all-time bundle revenue."""
    edges = m.bom_rows.join(
        m.products.select(F.col("product_id").alias("component_id"), "category_id"), "component_id", "left"
    )
    shaped = (
        edges.groupBy("parent_id")
        .agg(F.count_distinct("component_id").alias("_c"), F.count_distinct("category_id").alias("_k"))
        .filter((F.col("_c") == components) & (F.col("_k") == categories))
        .select(F.col("parent_id").alias("product_id"))
    )
    comp_of = m.bom_rows.join(shaped.withColumnRenamed("product_id", "parent_id"), "parent_id", "left_semi").select(
        F.col("parent_id").alias("product_id"), F.col("component_id")
    )
    comp_lines = (
        m.sales.filter(in_year("invoice_date", year))
        .select(*INVOICE_KEY, F.col("product_id").alias("component_id"), "qty")
        .join(comp_of, "component_id")
    )
    comp_stats = comp_lines.groupBy("product_id").agg(
        units_of().alias("component_units"), F.count_distinct(*INVOICE_KEY).alias("component_invoices")
    )
    rev = m.sales.groupBy("product_id").agg(revenue_of().alias("revenue")).join(shaped, "product_id")
    return (
        shaped.join(comp_stats, "product_id", "left")
        .join(rev, "product_id", "left")
        .select(
            "product_id",
            F.coalesce("component_units", F.lit(0)).cast(UNITS).alias("component_units"),
            F.coalesce("component_invoices", F.lit(0)).cast("bigint").alias("component_invoices"),
            F.coalesce("revenue", F.lit(0)).cast(AMOUNT).alias("revenue"),
        )
        .orderBy(F.col("component_invoices").desc(), "product_id")
    )


@table_operator
def large_category_profile(m: Tables, year: int = 2011, more_than: int = 100) -> DataFrame:
    """Categories with more than ``more_than`` products: products ever sold and sold in
    ``year``, invoices and line count that year, and the year's top product."""
    big = m.products.groupBy("category_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > more_than)
    cat = m.products.select("product_id", "category_id").join(big.select("category_id"), "category_id", "left_semi")
    this = in_year("invoice_date", year)
    per_prod = m.sales.groupBy("product_id").agg(
        F.max(this).alias("_in_year"), F.sum(F.when(this, F.col("qty"))).alias("units")
    ).join(cat, "product_id")
    prof = per_prod.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("ever_sold"),
        F.count(F.when(F.col("_in_year"), 1)).alias("sold_in_year"),
        F.min_by(
            F.when(F.col("_in_year"), F.col("product_id")),
            F.struct(F.when(F.col("_in_year"), F.lit(0)).otherwise(F.lit(1)), -F.coalesce("units", F.lit(0)), F.col("product_id")),
        ).alias("top_product_id"),
    )
    year_lines = m.sales.filter(this).join(cat, "product_id").groupBy("category_id").agg(
        F.count_distinct(*INVOICE_KEY).alias("invoices"), F.count(F.lit(1)).alias("lines")
    )
    return (
        big.select("category_id")
        .join(prof, "category_id", "left")
        .join(year_lines, "category_id", "left")
        .select(
            "category_id",
            F.coalesce("ever_sold", F.lit(0)).cast("bigint").alias("ever_sold"),
            F.coalesce("sold_in_year", F.lit(0)).cast("bigint").alias("sold_in_year"),
            F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
            "top_product_id",
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        )
        .orderBy(F.col("lines").desc(), "category_id")
    )


@table_operator
def product_composition_labels(m: Tables) -> DataFrame:
    """For every product: bundle or simple, its direct component count and its distinct buyers."""
    comps = m.bom_rows.groupBy(F.col("parent_id").alias("product_id")).agg(
        F.count_distinct("component_id").alias("component_count")
    )
    buyers = m.sales.groupBy("product_id").agg(F.count_distinct("customer_id").alias("buyers"))
    return (
        m.products.select("product_id")
        .join(comps, "product_id", "left")
        .join(buyers, "product_id", "left")
        .select(
            "product_id",
            F.when(F.col("component_count").isNotNull(), "bundle").otherwise("simple").alias("label"),
            F.coalesce("component_count", F.lit(0)).cast("bigint").alias("component_count"),
            F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        )
    )


@table_operator
def extreme_products_yoy(m: Tables, year: int = 2012, n: int = 5) -> DataFrame:
    """The ``n`` most and least sold products of ``year`` (unsold included), labelled
    against the prior year, with their packaging."""
    this = in_year("invoice_date", year)
    per = (
        m.sales.filter(in_years("invoice_date", year - 1, year))
        .groupBy("product_id")
        .agg(
            F.sum(F.when(this, F.col("qty")).otherwise(0)).alias("units"),
            F.sum(F.when(~this, F.col("qty")).otherwise(0)).alias("prior_units"),
        )
    )
    every = m.products.select(
        "product_id", trimmed("product_name").alias("product_name"), "packaging_id"
    ).join(per, "product_id", "left").select(
        "product_id",
        "product_name",
        "packaging_id",
        F.coalesce("units", F.lit(0)).cast(UNITS).alias("units"),
        F.coalesce("prior_units", F.lit(0)).cast(UNITS).alias("prior_units"),
    )
    most = top_n(every, n, [F.col("units").desc(), F.col("product_name"), F.col("product_id")]).withColumn("kind", F.lit("most"))
    least = top_n(every, n, [F.col("units").asc(), F.col("product_name"), F.col("product_id")]).withColumn("kind", F.lit("least"))
    trend = (
        F.when(F.col("units") > F.col("prior_units"), "more")
        .when(F.col("units") < F.col("prior_units"), "less")
        .otherwise("same")
    )
    return most.unionByName(least).select(
        "kind", "product_id", "product_name", "units", "prior_units", trend.alias("trend"), "packaging_id"
    )


@table_operator
def suggest_product_family(m: Tables, prefix: int = 5) -> DataFrame:
    """Products whose family differs from the commonest family among products sharing
    the first ``prefix`` characters of their name."""
    keyed = m.products.withColumn("_key", F.substring("product_name", 1, prefix))
    counts = keyed.groupBy("_key", "family_id").agg(F.count(F.lit(1)).alias("_n"))
    suggestion = counts.groupBy("_key").agg(
        F.min_by("family_id", F.struct(-F.col("_n"), F.col("family_id"))).alias("suggested_family_id")
    )
    return (
        keyed.join(suggestion, "_key")
        .filter(F.col("family_id") != F.col("suggested_family_id"))
        .select("product_id", trimmed("product_name").alias("product_name"), "family_id", "suggested_family_id")
        .orderBy("product_name", "product_id")
    )


@table_operator
def bundle_price_vs_components(m: Tables, more_than: int = 2) -> DataFrame:
    """Bundles with more than ``more_than`` direct components: list price against
    the priced sum of those components."""
    prices = m.products.select(F.col("product_id").alias("component_id"), F.col("price").alias("_cp"))
    per = (
        m.bom_rows.join(prices, "component_id", "left")
        .groupBy(F.col("parent_id").alias("product_id"))
        .agg(
            F.count_distinct("component_id").alias("component_count"),
            F.sum(F.coalesce(F.col("qty") * F.col("_cp"), F.lit(0))).cast(AMOUNT).alias("components_price"),
        )
        .filter(F.col("component_count") > more_than)
    )
    return (
        m.products.join(per, "product_id")
        .select("product_id", trimmed("product_name").alias("product_name"), "price", "component_count", "components_price")
        .orderBy(F.col("component_count").desc(), "product_id")
    )


@table_operator
def sales_cube(m: Tables) -> DataFrame:
    """Sales by year, branch and category with every subtotal, for dashboards.

    "all" in a column means that the row covers all its values; the category of
    products missing from the catalogue is "unknown".  Invoices and customers
    count once in each row.  Lines are summed per customer, year, branch and
    category before they are multiplied by the eight groupings.
    """
    category = F.coalesce(F.col("category_id"), F.lit("unknown")).alias("category_id")
    keys = ["year", "branch", "category_id"]
    per_invoice = (
        m.sales.join(m.products.select("product_id", "category_id"), "product_id", "left")
        .groupBy(F.year("invoice_date").cast("string").alias("year"), *INVOICE_KEY, "customer_id", category)
        .agg(F.sum("qty").alias("qty"), F.sum(F.coalesce("amount", F.lit(0))).alias("amount"))
    )
    # An invoice has one year and branch, but any number of categories: rows that cover
    # all categories count it where its first one is.
    first = F.min("category_id").over(Window.partitionBy(*INVOICE_KEY)) == F.col("category_id")
    base = (
        per_invoice.withColumn("_first", first)
        .groupBy(*keys, "customer_id")
        .agg(F.sum("qty").alias("qty"), F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("_n"), F.count_if("_first").alias("_firsts"))
    )
    cube = base.cube(*keys).agg(
        F.sum("qty").cast(UNITS).alias("units"),
        F.sum("amount").cast("decimal(38,4)").alias("revenue"),
        F.when(F.grouping("category_id") == 1, F.sum("_firsts")).otherwise(F.sum("_n")).alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
    )
    # No key is null in the data, so null stands for a subtotal.
    return cube.select(*[F.coalesce(k, F.lit("all")).alias(k) for k in keys], "units", "revenue", "invoices", "customers")
