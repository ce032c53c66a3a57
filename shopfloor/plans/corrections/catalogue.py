"""Category capacity corrections: rebalancing full categories and placing
arriving products.

Both are greedy "next item to the emptiest category" assignments.  They are
computed without loops: every category offers numbered free slots, items are
numbered in their handling order, and the k-th item takes the k-th slot.
Numbering uses range partitioning, so a large batch of products is never
sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.allocation import least_loaded_overall
from shopfloor.operators.ranking import numbered_within
from shopfloor.sources import Tables, table_operator

REASSIGNED_PREFIX = "reassigned-"


@table_operator
def rebalance_categories(m: Tables, cap: int = 20) -> DataFrame:
    """Cap the products per category at ``cap``.

    In each category the products with the highest ids beyond the cap are the
    excess.  Excess products, in (category, product) order, fill the free
    slots of categories below the cap (fewest products first, ties to the
    lowest category id); what still does not fit goes to new categories
    ``reassigned-<family>-<n>`` per family, ``cap`` products each.
    Returns (product_id, previous_category_id, category_id, moved).
    """
    prods = m.products.select("product_id", "category_id", "family_id")
    counts = prods.groupBy("category_id").agg(F.count(F.lit(1)).alias("_n"))
    # Rank inside each category by id descending: the rank counts how many
    # products at or above this id the category holds.
    ranked = numbered_within(prods, ["category_id"], [F.col("product_id").desc()], "_from_top").join(
        counts, "category_id"
    )
    excess = ranked.filter(F.col("_from_top") <= F.col("_n") - cap).select("product_id", "category_id", "family_id")
    staying = prods.join(excess.select("product_id"), "product_id", "left_anti")
    room = (
        m.fixed("categories")
        .select("category_id")
        .join(counts, "category_id", "left")
        .select(F.col("category_id").alias("_target"), F.coalesce("_n", F.lit(0)).alias("_load"))
        .filter(F.col("_load") < cap)
    )
    placed = least_loaded_overall(
        excess, room, [F.col("category_id"), F.col("product_id")], "_target", "_load", cap
    )
    fitted = placed.filter(F.col("_target").isNotNull())
    spill = placed.filter(F.col("_target").isNull()).drop("_target")
    spill = numbered_within(spill, ["family_id"], [F.col("product_id")], "_k")
    spilled = spill.select(
        "product_id",
        "category_id",
        F.concat(
            F.lit(REASSIGNED_PREFIX),
            F.col("family_id"),
            F.lit("-"),
            (F.floor((F.col("_k") - 1) / cap) + 1).cast("string"),
        ).alias("_target"),
    )
    moved = fitted.select("product_id", "category_id", "_target").unionByName(spilled)
    return staying.select(
        "product_id",
        F.col("category_id").alias("previous_category_id"),
        "category_id",
        F.lit(False).alias("moved"),
    ).unionByName(
        moved.select(
            "product_id",
            F.col("category_id").alias("previous_category_id"),
            F.col("_target").alias("category_id"),
            F.lit(True).alias("moved"),
        )
    )


def place_new_products(m: Tables, arrivals: DataFrame, cap: int = 20) -> DataFrame:
    """Place arriving products (product_id, category_id) into categories.

    Arrivals are handled in product id order.  Each category first takes its
    own arrivals while it has fewer than ``cap`` products (counting the
    catalogue in ``m`` minus the arriving ids); the others overflow, in product
    id order, to the category with the fewest products at that moment (ties
    to the lowest category id), with a notice.  Once every category is full, the
    rest stays without a category, with a notice too.  Returns (product_id,
    requested_category_id, category_id, notice).
    """
    arriving = arrivals.select("product_id", F.col("category_id").alias("requested_category_id")).dropDuplicates(
        ["product_id"]
    )
    present = m.products.join(arriving.select("product_id"), "product_id", "left_anti")
    loads = (
        m.fixed("categories")
        .select("category_id")
        .join(present.groupBy("category_id").agg(F.count(F.lit(1)).alias("_n")), "category_id", "left")
        .select("category_id", F.coalesce("_n", F.lit(0)).alias("_load"))
    )
    own = numbered_within(arriving, ["requested_category_id"], [F.col("product_id")], "_pos").join(
        loads.withColumnRenamed("category_id", "requested_category_id"), "requested_category_id", "left"
    ).withColumn("_fits", F.coalesce(F.col("_load") + F.col("_pos") <= cap, F.lit(False)))
    kept = own.filter(F.col("_fits"))
    after = (
        loads.join(
            kept.groupBy(F.col("requested_category_id").alias("category_id")).agg(F.count(F.lit(1)).alias("_k")),
            "category_id",
            "left",
        )
        .select(F.col("category_id").alias("_target"), (F.col("_load") + F.coalesce("_k", F.lit(0))).alias("_load"))
    )
    overflow = least_loaded_overall(
        own.filter(~F.col("_fits")).select("product_id", "requested_category_id"),
        after,
        [F.col("product_id")],
        "_target",
        "_load",
        capacity=cap,
    )
    return kept.select(
        "product_id",
        "requested_category_id",
        F.col("requested_category_id").alias("category_id"),
        F.lit(None).cast("string").alias("notice"),
    ).unionByName(
        overflow.select(
            "product_id",
            "requested_category_id",
            F.col("_target").alias("category_id"),
            F.concat(
                F.lit("category "),
                F.coalesce(F.col("requested_category_id"), F.lit("?")),
                F.lit(" is full; "),
                F.coalesce(F.concat(F.lit("placed in "), F.col("_target")), F.lit("no category has room")),
            ).alias("notice"),
        )
    )
