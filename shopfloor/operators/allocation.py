"""Stock depletion and least-loaded assignment, both without row loops.

``deplete`` spreads a product's demand over its warehouses fullest first
with one window per product.  ``least_loaded`` reproduces the greedy "give the
next item to whoever has the fewest" by handing every candidate numbered
slots ``load + 1, load + 2, ...`` and pairing the k-th item with the k-th
smallest slot, which is exactly the greedy result without iterating.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.operators.ranking import numbered

STOCK = T.DecimalType(22, 2)


def deplete(stock: DataFrame, demand: DataFrame) -> DataFrame:
    """Take ``demand`` (product_id, demand) out of ``stock`` rows, fullest warehouse first.

    Rows are ordered by available qty descending (null and negative count as
    0), then warehouse_id.  Each row gives the least of its available qty and
    the demand still open; the last row also takes whatever remains and may go
    negative.  Returns every stock row of a product with demand:
    (product_id, warehouse_id, qty, taken) where a null qty counts as 0.
    The window is per product over its warehouse rows, which is bounded by the
    number of warehouses however hot the product is.
    """
    avail = F.greatest(F.coalesce(F.col("qty"), F.lit(0)), F.lit(0))
    rows = stock.join(demand, "product_id", "inner").withColumn("_avail", avail.cast(STOCK))
    order = [F.col("_avail").desc(), F.col("warehouse_id").asc()]
    w = Window.partitionBy("product_id").orderBy(*order)
    before = F.coalesce(
        F.sum("_avail").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    is_last = F.row_number().over(w) == F.count(F.lit(1)).over(Window.partitionBy("product_id"))
    open_demand = F.greatest(F.col("demand") - F.col("_before"), F.lit(0))
    taken = F.when(F.col("_last"), open_demand).otherwise(F.least(F.col("_avail"), open_demand))
    return (
        rows.withColumn("_before", before)
        .withColumn("_last", is_last)
        .withColumn("taken", taken.cast(STOCK))
        .select(
            "product_id",
            "warehouse_id",
            (F.coalesce(F.col("qty"), F.lit(0)) - F.col("taken")).cast(STOCK).alias("qty"),
            "taken",
        )
    )


def match_ranges(takers: DataFrame, givers: DataFrame, by: str, taker_order: Sequence[Column], giver_order: Sequence[Column]) -> DataFrame:
    """Serve ``takers`` from ``givers`` of the same ``by`` one after the other, each emptying one giver before the next.

    Both have ``by``, an id column and ``amount`` above 0.  Laid end to end in
    their order, the amounts of either side cover ranges of one running total,
    and where a taker's range overlaps a giver's, the overlap is what passes
    between them.  Returns ``by``, both ids and ``amount``.
    """

    def ranges(rows: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
        ahead = Window.partitionBy(by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        start = F.coalesce(F.sum("amount").over(ahead), F.lit(0))
        return rows.withColumn(f"_{name}_start", start).withColumn(f"_{name}_end", start + F.col("amount")).drop("amount")

    pairs = ranges(takers, taker_order, "taker").join(ranges(givers, giver_order, "giver"), by)
    overlap = F.least("_taker_end", "_giver_end") - F.greatest("_taker_start", "_giver_start")
    return pairs.withColumn("amount", overlap).filter(F.col("amount") > 0).drop("_taker_start", "_taker_end", "_giver_start", "_giver_end")


def least_loaded(
    items: DataFrame,
    candidates: DataFrame,
    group: str,
    item_order: Sequence[Column],
    candidate_id: str,
    load: str,
    capacity: int | None = None,
) -> DataFrame:
    """Assign items to candidates of the same ``group``, least loaded first.

    ``items`` has ``group`` plus its own columns and is handled in
    ``item_order``; ``candidates`` has (group, candidate_id, load).  Each item
    goes to the candidate whose current load (initial load plus items already
    given) is smallest, ties to the lowest candidate id.  With ``capacity`` a
    candidate never goes above it and items left over get no candidate.
    Returns ``items`` with ``candidate_id`` added (null when the group has no
    candidate with room).

    The k-th item takes the k-th smallest (level, candidate) slot, where a
    candidate offers levels load + 1, load + 2, ...  Levels above
    max(load) + ceil(items / candidates) are never needed, so the slots
    generated stay linear in the number of items.
    """
    ranked = items.withColumn("_k", F.row_number().over(Window.partitionBy(group).orderBy(*item_order)))
    need = ranked.groupBy(group).agg(F.max("_k").alias("_need"))
    shape = candidates.groupBy(group).agg(
        F.count(F.lit(1)).alias("_cands"), F.max(load).alias("_top")
    )
    top = F.col("_top") + F.ceil(F.col("_need") / F.col("_cands"))
    if capacity is not None:
        top = F.least(top, F.lit(capacity))
    slots = (
        candidates.join(need, group, "inner")
        .join(shape, group, "inner")
        .withColumn("_hi", top.cast("int"))
        .filter(F.col("_hi") > F.col(load))
        .withColumn("_slot", F.explode(F.sequence((F.col(load) + 1).cast("int"), F.col("_hi"))))
        .withColumn(
            "_k",
            F.row_number().over(Window.partitionBy(group).orderBy(F.col("_slot"), F.col(candidate_id))),
        )
        .filter(F.col("_k") <= F.col("_need"))
        .select(group, "_k", candidate_id)
    )
    return ranked.join(slots, [group, "_k"], "left").drop("_k")


def least_loaded_overall(
    items: DataFrame,
    candidates: DataFrame,
    item_order: Sequence[Column],
    candidate_id: str,
    load: str,
    capacity: int | None = None,
    size: int = 1,
) -> DataFrame:
    """``least_loaded`` with one pool of candidates shared by all items.

    Items and slots are numbered with range partitioning instead of a single
    window, so a large batch of items is never sorted in one task.  Each item
    adds ``size`` to the load of its candidate.
    """
    n_items = items.select(F.count(F.lit(1))).scalar()
    n_cands = candidates.select(F.count(F.lit(1))).scalar()
    top_load = candidates.select(F.max(load)).scalar()
    top = top_load + F.ceil(n_items / n_cands) * size
    if capacity is not None:
        top = F.least(top, F.lit(capacity))
    ranked = numbered(items, item_order, "_k")
    slots = (
        candidates.withColumn("_hi", top.cast("int"))
        .filter(F.col("_hi") >= F.col(load) + size)
        .withColumn("_slot", F.explode(F.sequence((F.col(load) + size).cast("int"), F.col("_hi"), F.lit(size).cast("int"))))
        .select(candidate_id, "_slot")
    )
    slots = numbered(slots, [F.col("_slot"), F.col(candidate_id)], "_k").filter(F.col("_k") <= n_items)
    return ranked.join(slots.select("_k", candidate_id), "_k", "left").drop("_k")
