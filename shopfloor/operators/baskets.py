"""Items bought together.

Pairs are counted per basket, which is quadratic in basket size, so items
that cannot reach the threshold on their own are dropped first: a pair is on
at most as many baskets as either of its items (the Apriori bound).  Only the
surviving items are paired, and each pair is produced once as (a, b) with
a < b.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_pairs(
    basket_items: DataFrame, basket: Sequence[str], item: str, more_than: int
) -> DataFrame:
    """(item_a, item_b, baskets) for item pairs sharing more than ``more_than`` baskets.

    ``basket_items`` holds one row per (basket, item), duplicates allowed.
    """
    bi = basket_items.select(*basket, item).distinct()
    frequent = bi.groupBy(item).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > more_than)
    kept = bi.join(frequent.select(item), item, "left_semi")
    a = kept.select(*basket, F.col(item).alias("item_a"))
    b = kept.select(*basket, F.col(item).alias("item_b"))
    return (
        a.join(b, list(basket))
        .filter(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .filter(F.col("baskets") > more_than)
    )
