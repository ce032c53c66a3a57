"""Staff and seller reports.

An employee's sales are the invoices with ``seller_id = employee_id``.
Employees are few compared with invoices; every measure is aggregated to the
seller (or seller and customer, seller and product) before it meets the
employees table, so the joins here are between reduced frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import AMOUNT, BILLED, UNITS, in_year, mean_of, month_index, ratio, units_of
from shopfloor.operators.ranking import numbered, top_n, winner, winner_expr
from shopfloor.sources import INVOICE_KEY, Tables, revenue_of, table_operator


def _direct_reports(m: Tables) -> DataFrame:
    """(employee_id, reports): number of employees whose boss_id is the employee."""
    return (
        m.employees.filter(F.col("boss_id").isNotNull())
        .groupBy(F.col("boss_id").alias("employee_id"))
        .agg(F.count(F.lit(1)).alias("reports"))
    )


@table_operator
def boss_employee_warehouses(m: Tables) -> DataFrame:
    """For each employee with a boss, the warehouses managed by the employee or that boss.

    The disjunctive match (manager is the employee OR the boss) becomes an
    equi-join by exploding the two candidate ids, so no nested-loop join is needed.
    """
    emps = m.employees.filter(F.col("boss_id").isNotNull()).select(
        "boss_id", "employee_id", "first_name", "last_name"
    )
    managed = m.fixed("warehouses").filter(F.col("manager_id").isNotNull()).select("warehouse_id", "manager_id")
    hits = (
        emps.select("employee_id", F.explode(F.array_distinct(F.array("employee_id", "boss_id"))).alias("manager_id"))
        .join(managed, "manager_id")
        .groupBy("employee_id")
        .agg(F.count_distinct("warehouse_id").alias("warehouses"))
    )
    return emps.join(hits, "employee_id", "left").select(
        "boss_id",
        "employee_id",
        "first_name",
        "last_name",
        F.coalesce("warehouses", F.lit(0)).cast("bigint").alias("warehouses"),
    )


def _scores(m: Tables, year: int, min_invoices: int, min_total: float) -> DataFrame:
    """(employee_id, score) for ``year``: own invoices over ``min_total`` when the
    employee issued at least ``min_invoices``, else half the direct reports' invoices."""
    yi = m.invoices.filter(in_year("invoice_date", year) & F.col("seller_id").isNotNull())
    own = yi.groupBy(F.col("seller_id").alias("employee_id")).agg(
        F.count(F.lit(1)).alias("_own"),
        F.count(F.when(F.col("total") > F.lit(min_total), 1)).alias("_big"),
    )
    team = (
        own.join(m.employees.select("employee_id", "boss_id"), "employee_id")
        .filter(F.col("boss_id").isNotNull())
        .groupBy(F.col("boss_id").alias("employee_id"))
        .agg(F.sum("_own").alias("_team"))
    )
    # Half the team's invoices, truncated (counts are never negative).
    score = F.when(F.col("_own") >= min_invoices, F.col("_big")).otherwise(
        (F.coalesce(F.col("_team"), F.lit(0)) / 2).cast("bigint")
    )
    return (
        m.employees.select("employee_id")
        .join(own, "employee_id", "left")
        .join(team, "employee_id", "left")
        .withColumn("_own", F.coalesce("_own", F.lit(0)))
        .withColumn("_big", F.coalesce("_big", F.lit(0)))
        .select("employee_id", score.cast("bigint").alias("score"))
    )


@table_operator
def employee_scores(
    m: Tables, year: int = 2012, min_invoices: int = 50, min_total: float = 100, n: int = 3
) -> DataFrame:
    """The ``n`` employees with the highest score in ``year``, with hire year and
    the previous year's score."""
    now = _scores(m, year, min_invoices, min_total)
    before = _scores(m, year - 1, min_invoices, min_total).withColumnRenamed("score", "prior_score")
    best = top_n(now, n, [F.col("score").desc(), F.col("employee_id")])
    return (
        best.join(before, "employee_id", "left")
        .join(m.employees.select("employee_id", "first_name", "last_name", "hire_date"), "employee_id")
        .select(
            "employee_id",
            "first_name",
            "last_name",
            F.year("hire_date").cast("int").alias("hire_year"),
            "score",
            F.coalesce("prior_score", F.lit(0)).cast("bigint").alias("prior_score"),
        )
        .orderBy(F.col("score").desc(), "employee_id")
    )


@table_operator
def boss_team_sales(m: Tables, year: int = 2012, more_than: int = 10) -> DataFrame:
    """Per boss whose direct reports issued more than ``more_than`` invoices in
    ``year``: reports, team billing and invoices, and the best-billing report."""
    team = m.employees.filter(F.col("boss_id").isNotNull()).select(
        F.col("employee_id").alias("seller_id"), "boss_id"
    )
    per_seller = (
        m.invoices.filter(in_year("invoice_date", year) & F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.sum("total").alias("billed"), F.count(F.lit(1)).alias("invoices"))
        .join(team, "seller_id")
    )
    per_boss = per_seller.groupBy("boss_id").agg(
        F.sum("billed").cast(BILLED).alias("billed"),
        F.sum("invoices").cast("bigint").alias("invoices"),
        winner_expr("seller_id", "billed").alias("best_report_id"),
    )
    reports = _direct_reports(m).withColumnRenamed("employee_id", "boss_id")
    return (
        per_boss.filter(F.col("invoices") > more_than)
        .join(reports, "boss_id", "left")
        .select(
            "boss_id",
            F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"),
            "billed",
            "invoices",
            "best_report_id",
        )
        .orderBy(F.col("billed").desc(), "boss_id")
    )


@table_operator
def employee_ranking(m: Tables) -> DataFrame:
    """Per employee, in the data's last year: warehouses managed, billing, top
    customer, top product and share of the year's billing."""
    last = m.last_year()
    yi = m.invoices.filter(in_year("invoice_date", last))
    all_billed = yi.select(F.sum("total")).scalar()
    mine = yi.filter(F.col("seller_id").isNotNull())
    per_customer = mine.groupBy("seller_id", "customer_id").agg(F.sum("total").alias("billed"))
    per_seller = per_customer.groupBy(F.col("seller_id").alias("employee_id")).agg(
        F.sum("billed").alias("billed"),
        winner_expr("customer_id", "billed").alias("top_customer_id"),
    )
    products = winner(
        m.sales.filter(in_year("invoice_date", last) & F.col("seller_id").isNotNull())
        .groupBy(F.col("seller_id").alias("employee_id"), "product_id")
        .agg(F.sum("qty").alias("units")),
        ["employee_id"],
        "product_id",
        "units",
        name="top_product_id",
    )
    managed = (
        m.fixed("warehouses")
        .filter(F.col("manager_id").isNotNull())
        .groupBy(F.col("manager_id").alias("employee_id"))
        .agg(F.count(F.lit(1)).alias("warehouses"))
    )
    billed = F.coalesce("billed", F.lit(0)).cast(BILLED)
    return (
        m.employees.select("employee_id")
        .join(managed, "employee_id", "left")
        .join(per_seller, "employee_id", "left")
        .join(products, "employee_id", "left")
        .select(
            "employee_id",
            F.coalesce("warehouses", F.lit(0)).cast("bigint").alias("warehouses"),
            billed.alias("billed"),
            "top_customer_id",
            "top_product_id",
            ratio(billed, all_billed).alias("share"),
        )
        .orderBy(F.col("billed").desc(), "employee_id")
    )


@table_operator
def seller_year_stats(m: Tables) -> DataFrame:
    """Per year and seller: invoices, customers, distinct bundles and simple
    products sold, and revenue."""
    inv = m.invoices.filter(F.col("seller_id").isNotNull()).withColumn("year", F.year("invoice_date"))
    head = inv.groupBy("year", "seller_id").agg(
        F.count(F.lit(1)).alias("invoices"), F.count_distinct("customer_id").alias("customers")
    )
    sold = (
        m.sales.filter(F.col("seller_id").isNotNull())
        .withColumn("year", F.year("invoice_date"))
        .groupBy("year", "seller_id", "product_id")
        .agg(revenue_of().alias("revenue"))
        .join(m.bundles.withColumn("_bundle", F.lit(1)), "product_id", "left")
        .groupBy("year", "seller_id")
        .agg(
            F.count("_bundle").alias("bundles_sold"),
            F.count(F.when(F.col("_bundle").isNull(), 1)).alias("simple_sold"),
            F.sum("revenue").alias("revenue"),
        )
    )
    names = m.employees.select(F.col("employee_id").alias("seller_id"), "first_name", "last_name")
    return (
        head.join(sold, ["year", "seller_id"], "left")
        .join(names, "seller_id", "left")
        .select(
            F.col("year").cast("int").alias("year"),
            "seller_id",
            "first_name",
            "last_name",
            F.col("invoices").cast("bigint").alias("invoices"),
            F.col("customers").cast("bigint").alias("customers"),
            F.coalesce("bundles_sold", F.lit(0)).cast("bigint").alias("bundles_sold"),
            F.coalesce("simple_sold", F.lit(0)).cast("bigint").alias("simple_sold"),
            F.coalesce("revenue", F.lit(0)).cast(AMOUNT).alias("revenue"),
        )
        .orderBy("year", (F.col("bundles_sold") + F.col("simple_sold")).desc(), "seller_id")
    )


@table_operator
def employees_of_the_year(m: Tables) -> DataFrame:
    """Two labelled rows for the data's last year: the seller with most billed and
    the seller with most invoices."""
    last = m.last_year()
    per = (
        m.invoices.filter(in_year("invoice_date", last) & F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.sum("total").alias("billed"), F.count(F.lit(1)).alias("invoices"))
    )
    billed = per.groupBy().agg(
        F.lit("most_billed").alias("label"),
        winner_expr("seller_id", "billed").alias("employee_id"),
        F.max("billed").cast(BILLED).alias("value"),
    )
    count = per.groupBy().agg(
        F.lit("most_invoices").alias("label"),
        winner_expr("seller_id", "invoices").alias("employee_id"),
        F.max("invoices").cast(BILLED).alias("value"),
    )
    return billed.unionByName(count).filter(F.col("employee_id").isNotNull())


@table_operator
def declining_sellers(m: Tables) -> DataFrame:
    """Sellers billing less in the data's last two months than in the same two
    months a year earlier, numbered by recent billing."""
    last = m.raw("invoices").select(F.max(month_index("invoice_date"))).scalar()
    mi = month_index("invoice_date")
    recent = (mi == last) | (mi == last - 1)
    earlier = (mi == last - 12) | (mi == last - 13)
    inv = m.invoices.filter(F.col("seller_id").isNotNull())
    per = inv.groupBy(F.col("seller_id").alias("employee_id")).agg(
        F.sum(F.when(recent, F.col("total")).otherwise(0)).alias("recent"),
        F.sum(F.when(earlier, F.col("total")).otherwise(0)).alias("earlier"),
        F.count_distinct("customer_id").alias("customers"),
    )
    out = (
        m.employees.select("employee_id", "first_name", "last_name")
        .join(per, "employee_id", "left")
        .withColumn("recent", F.coalesce("recent", F.lit(0)))
        .withColumn("earlier", F.coalesce("earlier", F.lit(0)))
        .filter(F.col("recent") < F.col("earlier"))
        .join(_direct_reports(m), "employee_id", "left")
        .select(
            "employee_id",
            "first_name",
            "last_name",
            F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"),
            F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
            "recent",
        )
    )
    return numbered(out, [F.col("recent").desc(), F.col("employee_id")], kind="int").select(
        "row_number",
        "employee_id",
        "first_name",
        "last_name",
        "reports",
        "customers",
    ).orderBy("row_number")


@table_operator
def sellers_with_fewest_customers(m: Tables, n: int = 5, more_than_lines: int = 2) -> DataFrame:
    """The ``n`` sellers with fewest assigned customers (ties to higher revenue),
    with units, mean invoice and revenue over their last-year invoices that have
    more than ``more_than_lines`` lines."""
    assigned = (
        m.customers.filter(F.col("seller_id").isNotNull())
        .groupBy(F.col("seller_id").alias("employee_id"))
        .agg(F.count(F.lit(1)).alias("assigned"))
    )
    revenue = (
        m.sales.filter(F.col("seller_id").isNotNull())
        .groupBy(F.col("seller_id").alias("employee_id"))
        .agg(revenue_of().alias("_rev"))
    )
    pool = (
        m.employees.select("employee_id")
        .join(assigned, "employee_id", "left")
        .join(revenue, "employee_id", "left")
        .select(
            "employee_id",
            F.coalesce("assigned", F.lit(0)).cast("bigint").alias("assigned"),
            F.coalesce("_rev", F.lit(0)).alias("_rev"),
        )
    )
    chosen = top_n(pool, n, [F.col("assigned"), F.col("_rev").desc(), F.col("employee_id")]).select(
        "employee_id", "assigned"
    )
    last = m.last_year()
    per_invoice = (
        m.sales.filter(in_year("invoice_date", last))
        .join(chosen.select(F.col("employee_id").alias("seller_id")), "seller_id", "left_semi")
        .groupBy(*INVOICE_KEY, "seller_id")
        .agg(F.count(F.lit(1)).alias("_lines"), units_of().alias("units"), revenue_of().alias("revenue"))
        .filter(F.col("_lines") > more_than_lines)
        .join(m.invoices.select(*INVOICE_KEY, "total"), INVOICE_KEY)
    )
    stats = per_invoice.groupBy(F.col("seller_id").alias("employee_id")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("units").alias("units"),
        mean_of("total").alias("avg_total"),
        F.sum("revenue").alias("revenue"),
    )
    return (
        chosen.join(stats, "employee_id", "left")
        .select(
            "employee_id",
            "assigned",
            F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
            F.coalesce("units", F.lit(0)).cast(UNITS).alias("units"),
            "avg_total",
            F.coalesce("revenue", F.lit(0)).cast(AMOUNT).alias("revenue"),
        )
        .orderBy(F.col("invoices").desc(), "employee_id")
    )


@table_operator
def seller_top_family(m: Tables, more_than_customers: int = 100) -> DataFrame:
    """For sellers with more than ``more_than_customers`` assigned customers:
    their top family by revenue, its packagings sold, units and buyers."""
    big = (
        m.customers.filter(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > more_than_customers)
        .select("seller_id")
    )
    prods = m.products.select("product_id", "family_id", "packaging_id")
    lines = (
        m.sales.join(big, "seller_id", "left_semi")
        .groupBy("seller_id", "customer_id", "product_id")
        .agg(F.sum("qty").alias("units"), revenue_of().alias("revenue"))
        .join(prods, "product_id")
    )
    fam = winner(
        lines.groupBy("seller_id", "family_id").agg(F.sum("revenue").alias("revenue")),
        ["seller_id"],
        "family_id",
        "revenue",
    )
    return (
        lines.join(fam, ["seller_id", "family_id"], "left_semi")
        .groupBy("seller_id", "family_id")
        .agg(
            F.count_distinct("packaging_id").alias("packagings"),
            F.sum("units").cast(UNITS).alias("units"),
            F.count_distinct("customer_id").alias("buyers"),
        )
        .select("seller_id", "family_id", "packagings", "units", "buyers")
        .orderBy(F.col("buyers").desc(), "seller_id")
    )


@table_operator
def top_commission_seller_bundles(m: Tables, sellers: int = 2, min_invoices: int = 5) -> DataFrame:
    """Bundles on at least ``min_invoices`` invoices of the ``sellers`` employees
    with the highest commission, by units."""
    chosen = top_n(
        m.employees.select("employee_id", F.coalesce("commission", F.lit(0)).alias("_c")),
        sellers,
        [F.col("_c").desc(), F.col("employee_id")],
    ).select(F.col("employee_id").alias("seller_id"))
    return (
        m.sales.join(chosen, "seller_id", "left_semi")
        .groupBy("product_id")
        .agg(units_of().alias("units"), F.count_distinct(*INVOICE_KEY).alias("invoices"))
        .join(m.bundles, "product_id")
        .filter(F.col("invoices") >= min_invoices)
        .orderBy(F.col("units").desc(), "product_id")
    )
