"""Stock corrections: depletion by sales, bundle-change propagation and
deletion of unstocked products.

Demand is always reduced to one row per product before it meets the stock
rows, so a product sold on a tenth of all lines costs one row here, and the
per-product windows only span that product's warehouses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import UNITS
from shopfloor.operators.allocation import deplete, match_ranges
from shopfloor.operators.replay import deplete_in_order
from shopfloor.sources import INVOICE_KEY, Tables, table_operator


def product_demand(m: Tables) -> DataFrame:
    """(product_id, demand): units over all sale lines of each product."""
    return m.sales.groupBy("product_id").agg(F.sum("qty").cast(UNITS).alias("demand"))


@table_operator
def deplete_stock(m: Tables) -> DataFrame:
    """Take every product's sold units out of its stock, fullest warehouse first;
    the last warehouse in that order takes whatever remains and may go negative.

    Returns one row per stock row of a product with demand: (product_id,
    warehouse_id, qty after depletion).  Bundles are not split.  The summed
    demand is taken at once; ``deplete_stock_sequential`` goes line by line.
    """
    taken = deplete(m.stock_rows.select("product_id", "warehouse_id", "qty"), product_demand(m))
    return taken.select("product_id", "warehouse_id", F.col("qty").cast(UNITS).alias("qty"))


@table_operator
def deplete_stock_sequential(m: Tables) -> DataFrame:
    """Take each sale line out of stock, one after the other in the order in which
    invoices were loaded, always from the warehouse that is fullest at that moment.

    What a line still needs when a warehouse is empty comes from the next one;
    the last one in order also gives what remains and may go negative.  Lines
    with a qty of 0 or less are ignored, and a null stock qty starts as 0.
    Returns one row per stock row of a product with such a line: (product_id,
    warehouse_id, qty after the last line).  ``unmet_demand`` reports the
    products that have no stock row.
    """
    sold = m.lines.filter(F.col("qty") > 0).join(m.invoices_with("loaded_at"), INVOICE_KEY)
    return deplete_in_order(sold, m.stock_rows)


@table_operator
def stock_transfer_plan(m: Tables) -> DataFrame:
    """Quantities to move between warehouses so that rows below their reorder point
    are refilled from what other warehouses hold above theirs.

    Per product, the row that lacks most is served first, from the row that can
    spare most; ties go to the lowest warehouse_id.  Rows without reorder point
    take no part, and a null qty counts as 0.  Returns (product_id,
    from_warehouse_id, to_warehouse_id, qty).
    """
    rows = m.stock_rows.filter(F.col("reorder_point").isNotNull())
    spare = rows.select("product_id", "warehouse_id", (F.coalesce("qty", F.lit(0)) - F.col("reorder_point")).alias("amount"))
    givers = spare.filter(F.col("amount") > 0).withColumnRenamed("warehouse_id", "from_warehouse_id")
    takers = spare.filter(F.col("amount") < 0).select("product_id", F.col("warehouse_id").alias("to_warehouse_id"), (-F.col("amount")).alias("amount"))
    moved = match_ranges(
        takers, givers, "product_id", [F.desc("amount"), F.col("to_warehouse_id")], [F.desc("amount"), F.col("from_warehouse_id")]
    )
    return moved.select("product_id", "from_warehouse_id", "to_warehouse_id", F.col("amount").cast(UNITS).alias("qty"))


@table_operator
def unmet_demand(m: Tables) -> DataFrame:
    """Demand of products that have no stock row at all."""
    return product_demand(m).join(m.stock_rows.select("product_id"), "product_id", "left_anti")


def propagate_bundle_changes(m: Tables, changes: DataFrame) -> DataFrame:
    """Move component stock to follow changes in bundle stock.

    ``changes`` holds (product_id, warehouse_id, old_qty, new_qty) rows of
    bundle stock.  Each change of ``new_qty - old_qty`` bundles needs that many
    times the bill-of-materials qty of every direct component.  A component's
    total need is taken from its fullest warehouse (highest non-null qty, ties
    to the lowest warehouse id), chosen once for the whole batch; the result may
    go negative.  Components without a non-null stock row are skipped.
    Returns (product_id, warehouse_id, qty) for each changed component row.
    """
    delta = changes.select(
        F.col("product_id").alias("parent_id"),
        (F.coalesce("new_qty", F.lit(0)) - F.coalesce("old_qty", F.lit(0))).alias("_delta"),
    )
    need = (
        delta.join(m.bom_rows.select("parent_id", "component_id", "qty"), "parent_id")
        .groupBy(F.col("component_id").alias("product_id"))
        .agg(F.sum(F.col("_delta") * F.col("qty")).alias("_need"))
    )
    fullest = (
        m.stock_rows.filter(F.col("qty").isNotNull())
        .groupBy("product_id")
        .agg(F.min_by(F.struct("warehouse_id", "qty"), F.struct(-F.col("qty"), F.col("warehouse_id"))).alias("_w"))
    )
    return need.join(fullest, "product_id").select(
        "product_id",
        F.col("_w.warehouse_id").alias("warehouse_id"),
        (F.col("_w.qty") - F.col("_need")).cast(UNITS).alias("qty"),
    )


def delete_unstocked_products(m: Tables, requested: DataFrame) -> DataFrame:
    """Outcome of deleting the ``requested`` products (a frame of product_id):
    'refused' when some stock row of the product holds qty > 0, else 'deleted'."""
    stocked = m.stock_rows.filter(F.col("qty") > 0).select("product_id").distinct().withColumn("_held", F.lit(True))
    return (
        requested.select("product_id")
        .distinct()
        .join(stocked, "product_id", "left")
        .select(
            "product_id",
            F.when(F.col("_held"), F.lit("refused")).otherwise(F.lit("deleted")).alias("outcome"),
        )
    )


def snapshots_after_deletion(m: Tables, outcomes: DataFrame) -> dict[str, DataFrame]:
    """New products, stock and bom snapshots without the deleted products
    (their stock rows and the bom rows where they are the parent go too)."""
    gone = outcomes.filter(F.col("outcome") == "deleted").select("product_id")
    return {
        "products": m.products.join(gone, "product_id", "left_anti"),
        "stock": m.stock.join(gone, "product_id", "left_anti"),
        "bom": m.bom.join(gone.withColumnRenamed("product_id", "parent_id"), "parent_id", "left_anti"),
    }
