"""Sale lines taken out of stock one after the other.

Each line takes from the warehouse that is fullest at that moment, so order
matters and a product's lines form a sequence.  Rows are hash-partitioned by
product and sorted, and one pass walks each partition with only the current
product's warehouses in memory; lines are never gathered into one frame.

Once a product's stock is used up, order no longer matters: the warehouse with
the least gives everything.  So only the months up to then are walked, and the
rest of a product's lines is one sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.session import store_rows
from shopfloor.sources import INVOICE_KEY

QTY = T.DecimalType(22, 2)
MOVES = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("warehouse_id", T.StringType()),
        T.StructField("qty", QTY),
    ]
)


def take_line(warehouses: dict[str, Decimal | int | None], qty: Decimal | int) -> set[str]:
    """Take ``qty`` from ``warehouses`` (warehouse_id -> qty, None when unknown)
    fullest first by their current quantity, null as 0 (ties to the lowest id);
    the last one takes what remains and may go negative.  Null and negative
    quantities count as nothing available;
    a warehouse that gives something starts from 0 if it was null.  Updates
    ``warehouses`` in place and returns the ids that changed."""
    order = sorted(warehouses, key=lambda w: (-(warehouses[w] or 0), w))
    changed = set()
    remaining = qty
    for i, w in enumerate(order):
        give = remaining if i == len(order) - 1 else min(max(warehouses[w] or 0, 0), max(remaining, 0))
        if give != 0:
            warehouses[w] = (warehouses[w] or 0) - give
            changed.add(w)
        remaining -= give
    return changed


STOCK_ROWS = T.StructType(MOVES.fields[1:])
FOLDED = ["product_id", "seed_rank", "warehouse_id", "hundredths"]
FOLD_ORDER = ["product_id", "seed_rank", "loaded_at", *INVOICE_KEY, "qty_sort"]


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The per-partition fold: rows arrive sorted by FOLD_ORDER, with quantities in
    hundredths as text (null when unknown)."""
    columns = STOCK_ROWS.fieldNames()
    product, warehouses, changed = None, {}, set()
    out: list[tuple] = []

    def close() -> None:
        out.extend((product, w, Decimal(warehouses[w]).scaleb(-2)) for w in sorted(changed))

    for pdf in batches:
        for product_id, seed_rank, warehouse_id, qty in zip(*[pdf[c].tolist() for c in FOLDED]):
            if product_id != product:
                close()
                product, warehouses, changed = product_id, {}, set()
            if seed_rank == 0:
                warehouses[warehouse_id] = int(qty) if isinstance(qty, str) else None
            else:
                changed |= take_line(warehouses, int(qty))
        if len(out) > 10_000:
            yield pd.DataFrame(out, columns=columns)
            out = []
    close()
    yield pd.DataFrame(out, columns=columns)


def fold_partitions(spark: SparkSession) -> int:
    """Partitions for a Python fold: the session's shuffle partitions, fixed so
    that adaptive execution does not merge a CPU-bound stage into a few tasks
    just because its input is small in bytes."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _walk(lines: DataFrame, stock_before: DataFrame) -> DataFrame:
    """Changed stock rows after walking through ``lines`` one by one."""
    hundredths = (F.col("qty") * 100).cast("decimal(24,0)").cast("string").alias("hundredths")
    replay = lines.select(
        "product_id",
        F.lit(1).alias("seed_rank"),
        "loaded_at",
        *INVOICE_KEY,
        F.lit(None).cast("string").alias("warehouse_id"),
        hundredths,
        F.col("qty").cast(QTY).alias("qty_sort"),
    )
    seeds = stock_before.select(
        "product_id",
        F.lit(0).alias("seed_rank"),
        F.lit(None).cast("timestamp").alias("loaded_at"),
        *[F.lit(None).cast("string").alias(c) for c in INVOICE_KEY],
        "warehouse_id",
        hundredths,
        F.lit(None).cast(QTY).alias("qty_sort"),
    )
    return (
        replay.unionByName(seeds)
        .repartition(fold_partitions(lines.sparkSession), "product_id")
        .sortWithinPartitions(*FOLD_ORDER, "warehouse_id")
        .select(*FOLDED)
        .mapInPandas(_replay, STOCK_ROWS)
    )


def _month() -> Column:
    """The month of loading; lines without one come first."""
    return F.coalesce(F.trunc("loaded_at", "month"), F.lit("0001-01-01").cast("date"))


def product_totals(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Per product of ``lines``: whether it is ``_stocked``, the units ``_sold``, and the
    last month ``_until`` which its lines have to be walked one by one (null: none),
    with the units (``_rest``) and the number (``_later``) of the lines after it."""
    held = stock.groupBy("product_id").agg(F.sum(F.greatest("qty", F.lit(0))).alias("_held"))
    months = lines.groupBy("product_id", _month().alias("_month")).agg(
        F.sum("qty").alias("_units"),
        F.sum(F.least("qty", F.lit(0))).alias("_returned"),
        F.count_if(F.col("qty") != 0).alias("_n"),
    )
    product = Window.partitionBy("product_id")
    before = F.coalesce(F.sum("_units").over(product.orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Returned units could have come first in their month.
    open_month = F.when(F.col("_before") + F.col("_returned") < F.col("_held"), F.col("_month"))
    late = F.col("_until").isNull() | (F.col("_month") > F.col("_until"))
    return (
        months.withColumn("_before", before)
        .join(held, "product_id", "left")
        .withColumn("_until", F.max(open_month).over(product))
        .groupBy("product_id")
        .agg(
            F.max(F.col("_held").isNotNull()).alias("_stocked"),
            F.sum("_units").alias("_sold"),
            F.max("_until").alias("_until"),
            F.coalesce(F.sum(F.when(late, F.col("_units"))), F.lit(0)).alias("_rest"),
            F.coalesce(F.sum(F.when(late, F.col("_n"))), F.lit(0)).alias("_later"),
        )
    )


def _depleted(lines: DataFrame, stock: DataFrame, totals: DataFrame) -> DataFrame:
    """All stock rows of the products in ``totals`` after ``lines``, and whether they ``_changed``."""
    walked = totals.filter(F.col("_until").isNotNull()).select("product_id", "_until")
    early = lines.join(walked, "product_id").filter(_month() <= F.col("_until"))
    moves = _walk(early, stock.join(walked, "product_id", "left_semi")).select("product_id", "warehouse_id", F.col("qty").alias("_left"))
    after = stock.join(totals.select("product_id", "_rest", "_later"), "product_id").join(moves, ["product_id", "warehouse_id"], "left")
    after = after.withColumn("_now", F.coalesce("_left", "qty"))
    emptiest = Window.partitionBy("product_id").orderBy(F.coalesce("_now", F.lit(0)), F.desc("warehouse_id"))
    gives = (F.row_number().over(emptiest) == 1) & (F.col("_later") > 0)
    return after.withColumn("_gives", gives).select(
        "product_id",
        "warehouse_id",
        F.when(F.col("_gives"), F.coalesce("_now", F.lit(0)) - F.col("_rest")).otherwise(F.col("_now")).cast(QTY).alias("qty"),
        (F.col("_gives") | F.col("_left").isNotNull()).alias("_changed"),
    )


def replay_lines(lines: DataFrame, stock_before: DataFrame) -> DataFrame:
    """Changed stock rows and unplaced demand after replaying ``lines``, which
    carry their invoice's loaded_at, against ``stock_before``."""
    totals = store_rows(product_totals(lines, stock_before))
    stock = _depleted(lines, stock_before, totals.filter("_stocked")).filter("_changed")
    unmet = totals.filter(~F.col("_stocked") & (F.col("_sold") != 0))
    return stock.select(F.lit("stock").alias("kind"), "product_id", "warehouse_id", "qty").unionByName(
        unmet.select(F.lit("unmet").alias("kind"), "product_id", F.lit(None).cast("string").alias("warehouse_id"), F.col("_sold").cast(QTY).alias("qty"))
    )


def deplete_in_order(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """The stock rows (product_id, warehouse_id, qty) of all products in ``lines``, after them.

    ``lines`` carry their invoice's loaded_at and have a qty above 0.
    """
    stock = stock.select("product_id", "warehouse_id", F.coalesce("qty", F.lit(0)).cast(QTY).alias("qty"))
    lines = store_rows(lines.select(*INVOICE_KEY, "loaded_at", "product_id", "qty"))  # summed first, then walked
    return _depleted(lines, stock, store_rows(product_totals(lines, stock))).drop("_changed")
