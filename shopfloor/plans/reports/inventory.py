"""Stock and warehouse reports.

Stock rows are de-duplicated on (product, warehouse) first.  Warehouses,
zones and departments are fixed-size tables and are broadcast; products,
stock and sales grow with the business and are left to Spark's size-based
join choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import UNITS, in_year, mean_of, trimmed, units_of
from shopfloor.operators.ranking import winner
from shopfloor.sources import Tables, table_operator


def _stock_totals(m: Tables) -> DataFrame:
    """(product_id, total_stock): sum of non-null qty over a product's stock rows."""
    return m.stock_rows.groupBy("product_id").agg(F.sum("qty").cast(UNITS).alias("total_stock"))


@table_operator
def product_stock_totals(m: Tables) -> DataFrame:
    """Total stock over all warehouses for every product, zero when it has none."""
    return (
        m.products.select("product_id", trimmed("product_name").alias("product_name"))
        .join(_stock_totals(m), "product_id", "left")
        .select(
            "product_id",
            "product_name",
            F.coalesce("total_stock", F.lit(0)).cast(UNITS).alias("total_stock"),
        )
        .orderBy("product_name", "product_id")
    )


@table_operator
def well_stocked_products(m: Tables, min_avg: float = 100) -> DataFrame:
    """Products whose mean stock per warehouse exceeds ``min_avg``, with their
    number of direct components."""
    avg = (
        m.stock_rows.groupBy("product_id")
        .agg(mean_of("qty").alias("avg_stock"))
        .filter(F.col("avg_stock") > F.lit(float(min_avg)))
    )
    comps = m.bom_rows.groupBy(F.col("parent_id").alias("product_id")).agg(
        F.count_distinct("component_id").alias("component_count")
    )
    return (
        m.products.select("product_id", trimmed("product_name").alias("product_name"))
        .join(avg, "product_id")
        .join(comps, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "avg_stock",
            F.coalesce("component_count", F.lit(0)).cast("bigint").alias("component_count"),
        )
    )


@table_operator
def category_stock_above_reference(
    m: Tables, product: str = "00000001", warehouse: str = "01"
) -> DataFrame:
    """For every category, the number and total stock of products whose total
    stock exceeds the qty of one reference stock row (0 if it is missing)."""
    reference = (
        m.stock_rows.filter((F.col("product_id") == product) & (F.col("warehouse_id") == warehouse))
        .select(F.coalesce(F.max("qty"), F.lit(0)).alias("ref"))
        .scalar()
    )
    totals = (
        m.products.select("product_id", "category_id")
        .join(_stock_totals(m), "product_id", "left")
        .withColumn("total_stock", F.coalesce("total_stock", F.lit(0)))
        .filter(F.col("total_stock") > reference)
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("products"), F.sum("total_stock").alias("stock"))
    )
    return m.fixed("categories").join(totals, "category_id", "left").select(
        "category_id",
        "category_name",
        F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
        F.coalesce("stock", F.lit(0)).cast(UNITS).alias("stock"),
    )


@table_operator
def products_in_all_warehouses(m: Tables) -> DataFrame:
    """Products holding positive stock in every warehouse (relational division),
    with their largest holding."""
    universe = m.fixed("warehouses").select("warehouse_id")
    needed = universe.select(F.count(F.lit(1))).scalar()
    covered = (
        m.stock_rows.filter(F.col("qty") > 0)
        .join(universe, "warehouse_id", "left_semi")
        .groupBy("product_id")
        .agg(F.count_distinct("warehouse_id").alias("_n"))
        .filter(F.col("_n") == needed)
    )
    largest = m.stock_rows.groupBy("product_id").agg(F.max("qty").alias("max_qty"))
    return (
        m.products.select("product_id", trimmed("product_name").alias("product_name"))
        .join(covered, "product_id", "left_semi")
        .join(largest, "product_id")
        .select("product_id", "product_name", "max_qty")
    )


@table_operator
def stockouts_with_surplus(m: Tables) -> DataFrame:
    """Empty stock rows (qty 0 or null) of products that other warehouses hold
    above their reorder point, with the number of such warehouses.

    The count of surplus rows is taken once per product and the row's own
    contribution subtracted, so no stock row is ever paired with another.
    """
    surplus = F.coalesce(F.col("qty") > F.col("reorder_point"), F.lit(False))
    rows = m.stock_rows.withColumn("_self", surplus.cast("bigint"))
    per_product = rows.groupBy("product_id").agg(F.sum("_self").alias("_surplus"))
    empty = rows.filter(F.coalesce(F.col("qty") == 0, F.lit(True)))
    return (
        empty.join(per_product, "product_id")
        .withColumn("others", (F.col("_surplus") - F.col("_self")).cast("bigint"))
        .filter(F.col("others") > 0)
        .join(m.fixed("warehouses").select("warehouse_id", "address"), "warehouse_id", "left")
        .select("product_id", "warehouse_id", "address", "others")
        .orderBy("product_id", "warehouse_id")
    )


def _zone_warehouses(m: Tables, min_warehouses: int) -> tuple[DataFrame, DataFrame]:
    wh = m.fixed("warehouses").select("warehouse_id", "zone_id")
    zones = (
        wh.groupBy("zone_id")
        .agg(F.count(F.lit(1)).alias("warehouses"))
        .filter(F.col("warehouses") >= min_warehouses)
    )
    return wh, zones


def _zone_stocked(m: Tables, wh: DataFrame) -> DataFrame:
    """(zone_id, product_id) for products with positive stock in one of the zone's warehouses."""
    return (
        m.stock_rows.filter(F.col("qty") > 0)
        .join(wh, "warehouse_id")
        .select("zone_id", "product_id")
        .distinct()
    )


def _zone_headcount(m: Tables) -> DataFrame:
    depts = m.fixed("departments").select("department_id", "zone_id")
    return m.employees.select("employee_id", "department_id").join(depts, "department_id")


@table_operator
def zone_coverage(m: Tables, min_warehouses: int = 2) -> DataFrame:
    """Per zone with at least ``min_warehouses`` warehouses: warehouses, products
    stocked there, how many of them ever sold, and the zone's headcount."""
    wh, zones = _zone_warehouses(m, min_warehouses)
    sold = m.sales.select("product_id").distinct().withColumn("_sold", F.lit(1))
    stocked = (
        _zone_stocked(m, wh)
        .join(sold, "product_id", "left")
        .groupBy("zone_id")
        .agg(
            F.count(F.lit(1)).alias("products_stocked"),
            F.count("_sold").alias("products_sold"),
        )
    )
    heads = _zone_headcount(m).groupBy("zone_id").agg(F.count(F.lit(1)).alias("headcount"))
    return (
        m.fixed("zones")
        .join(zones, "zone_id")
        .join(stocked, "zone_id", "left")
        .join(heads, "zone_id", "left")
        .select(
            "zone_id",
            "zone_name",
            F.col("warehouses").cast("bigint").alias("warehouses"),
            F.coalesce("products_stocked", F.lit(0)).cast("bigint").alias("products_stocked"),
            F.coalesce("products_sold", F.lit(0)).cast("bigint").alias("products_sold"),
            F.coalesce("headcount", F.lit(0)).cast("bigint").alias("headcount"),
        )
        .orderBy(F.col("headcount").desc(), "zone_id")
    )


@table_operator
def zone_leaders(m: Tables, year: int = 2012, min_warehouses: int = 3) -> DataFrame:
    """Per zone with at least ``min_warehouses`` warehouses: bundles stocked there,
    the stocked product selling most units in ``year``, and the zone's employee
    with the highest all-time billing as seller."""
    wh, zones = _zone_warehouses(m, min_warehouses)
    stocked = _zone_stocked(m, wh).join(zones.select("zone_id"), "zone_id", "left_semi")
    units = (
        m.sales.filter(in_year("invoice_date", year))
        .groupBy("product_id")
        .agg(units_of().alias("units"))
    )
    bundles = (
        stocked.join(m.bundles, "product_id", "left_semi")
        .groupBy("zone_id")
        .agg(F.count(F.lit(1)).alias("bundles_stocked"))
    )
    top = winner(
        stocked.join(units, "product_id", "left"), ["zone_id"], "product_id", "units", name="top_product_id"
    )
    billed = (
        m.invoices.filter(F.col("seller_id").isNotNull())
        .groupBy(F.col("seller_id").alias("employee_id"))
        .agg(F.sum("total").alias("billed"))
    )
    staff = (
        _zone_headcount(m)
        .join(zones.select("zone_id"), "zone_id", "left_semi")
        .join(billed, "employee_id", "left")
        .withColumn("billed", F.coalesce("billed", F.lit(0)))
    )
    best = winner(staff, ["zone_id"], "employee_id", "billed", name="best_employee_id", keep_measure="best_billed")
    return (
        zones.join(bundles, "zone_id", "left")
        .join(top, "zone_id", "left")
        .join(best, "zone_id", "left")
        .select(
            "zone_id",
            F.col("warehouses").cast("bigint").alias("warehouses"),
            F.coalesce("bundles_stocked", F.lit(0)).cast("bigint").alias("bundles_stocked"),
            "top_product_id",
            "best_employee_id",
            F.col("best_billed").cast("decimal(38,2)").alias("best_billed"),
        )
        .orderBy(F.col("best_billed").desc_nulls_last(), "zone_id")
    )


@table_operator
def reorder_suggestions(m: Tables) -> DataFrame:
    """Stock rows below their reorder point, with the quantity to order: up to
    the warehouse maximum when it is known and above the reorder point,
    otherwise up to the reorder point.  A null qty counts as 0."""
    qty = F.coalesce(F.col("qty"), F.lit(0))
    target = F.when(F.col("max_qty") > F.col("reorder_point"), F.col("max_qty")).otherwise(F.col("reorder_point"))
    return (
        m.stock_rows.filter(F.col("reorder_point").isNotNull() & (qty < F.col("reorder_point")))
        .select(
            "product_id",
            "warehouse_id",
            qty.cast(UNITS).alias("qty"),
            "reorder_point",
            (target - qty).cast(UNITS).alias("order_qty"),
        )
        .orderBy("product_id", "warehouse_id")
    )
