"""Stock positions, sales streaks and the monthly new-product commission."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import UNITS, month_index, units_of
from shopfloor.sources import Tables, revenue_of, table_operator


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


@table_operator
def warehouse_occupancy(m: Tables) -> DataFrame:
    """Per stock row, occupancy as a percentage of the warehouse maximum, or 'full'
    when the maximum is missing, zero or reached."""
    qty = F.coalesce(F.col("qty"), F.lit(0))
    full = F.col("max_qty").isNull() | (F.col("max_qty") == 0) | (qty >= F.col("max_qty"))
    return m.stock_rows.select(
        "product_id",
        "warehouse_id",
        F.when(full, F.lit("full")).otherwise(F.lit("partial")).alias("status"),
        F.when(full, F.lit(None).cast("double"))
        .otherwise(qty.cast("double") / F.col("max_qty").cast("double") * 100.0)
        .alias("occupancy_pct"),
    )


@table_operator
def stock_as_of(m: Tables, date: str | dt.date = "2012-01-01") -> DataFrame:
    """Per product, stock at a past date: current stock plus the units sold on or
    after that date (receipts are not recorded, so they are not undone)."""
    since = _as_date(date)
    current = m.stock_rows.groupBy("product_id").agg(F.sum("qty").alias("_stock"))
    sold = (
        m.sales.filter(F.col("invoice_date") >= F.lit(since))
        .groupBy("product_id")
        .agg(units_of().alias("_sold"))
    )
    return (
        m.products.select("product_id")
        .join(current, "product_id", "left")
        .join(sold, "product_id", "left")
        .select(
            "product_id",
            (F.coalesce("_stock", F.lit(0)) + F.coalesce("_sold", F.lit(0))).cast(UNITS).alias("stock_as_of"),
        )
    )


@table_operator
def longest_sales_streak(m: Tables, from_date: str | dt.date = "2009-01-01") -> DataFrame:
    """Per product, the longest run of consecutive calendar days with a sale on or
    after ``from_date`` and the run's first day (the earliest run if tied).

    Sale days are reduced to distinct (product, day) first; a run is the set of
    days sharing ``day - row_number``, so each product's window holds at most
    one row per calendar day however many lines it sold.
    """
    since = _as_date(from_date)
    days = (
        m.sales.filter(F.col("invoice_date") >= F.lit(since))
        .select("product_id", F.col("invoice_date").alias("day"))
        .distinct()
    )
    w = Window.partitionBy("product_id").orderBy("day")
    runs = (
        days.withColumn("_run", F.date_sub(F.col("day"), F.row_number().over(w)))
        .groupBy("product_id", "_run")
        .agg(F.count(F.lit(1)).alias("_len"), F.min("day").alias("_start"))
    )
    best = runs.groupBy("product_id").agg(
        F.max("_len").alias("streak"),
        F.min_by("_start", F.struct(-F.col("_len"), F.col("_start"))).alias("streak_start"),
    )
    return m.products.select("product_id").join(best, "product_id", "left").select(
        "product_id",
        F.coalesce("streak", F.lit(0)).cast("int").alias("streak"),
        "streak_start",
    )


@table_operator
def new_product_commission(m: Tables, year: int = 2012, month: int = 12) -> DataFrame:
    """Monthly seller commission: 5% of the month's billing net of tax, or 8% for
    the seller with most revenue on products first sold in that month or the
    four months before (ties to the highest seller id)."""
    target = year * 12 + month - 1
    in_month = month_index("invoice_date") == target
    net = (
        m.invoices.filter(in_month & F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.sum(F.col("total") - F.col("tax")).cast("decimal(38,2)").alias("net"))
    )
    launched = (
        m.sales.groupBy("product_id")
        .agg(F.min("invoice_date").alias("_first"))
        .filter(month_index("_first").between(target - 4, target))
        .select("product_id")
    )
    new_sales = (
        m.sales.filter(in_month & F.col("seller_id").isNotNull())
        .join(launched, "product_id", "left_semi")
        .groupBy("seller_id")
        .agg(revenue_of().alias("_rev"))
    )
    bonus = new_sales.select(F.max_by("seller_id", F.struct("_rev", "seller_id")).alias("_bonus")).scalar()
    rate = F.when(F.col("seller_id") == bonus, F.lit(0.08)).otherwise(F.lit(0.05)).cast("decimal(3,2)")
    return net.select(
        "seller_id", "net", (F.col("net") * rate).cast("decimal(38,4)").alias("commission")
    ).orderBy("seller_id")
