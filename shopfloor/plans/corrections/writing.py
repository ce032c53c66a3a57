"""Write corrected tables: whole, with every column, as new snapshot versions.

The jobs return only keys and corrected columns.  Here these meet the rest of
the table, so that a published table can take the place of the one it corrects.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import key_text
from shopfloor.plans.corrections import staff, stock
from shopfloor.sources import Tables, table_operator
from shopfloor.sources.snapshots import publish
from shopfloor.sources.tables import SCHEMAS

KEYS = {
    "employees": ["employee_id"],
    "warehouses": ["warehouse_id"],
    "customers": ["customer_id"],
    "products": ["product_id"],
    "stock": ["product_id", "warehouse_id"],
}

#: The table that each job corrects.
CORRECTED = {
    "repair_single_root": "employees",
    "annual_commission_update": "employees",
    "monthly_commission_update": "employees",
    "reassign_managers_by_zone": "warehouses",
    "spread_warehouse_managers": "warehouses",
    "reassign_customer_sellers": "customers",
    "deplete_stock": "stock",
    "propagate_bundle_changes": "stock",
    "rebalance_categories": "products",
}

#: What a job reports besides the corrected table, from the tables before it.
REPORTS = {
    "repair_single_root": ("bossless_before", staff.bossless_count),
    "deplete_stock": ("unmet_demand", stock.unmet_demand),
}


def corrected_table(m: Tables, table: str, changes: DataFrame) -> DataFrame:
    """The whole ``table``, repeated rows once, with the values of ``changes``.

    Rows whose key is in ``changes`` take all columns that both have from there,
    nulls included; other rows and columns stay, and columns that the table
    lacks are left out.
    """
    keys, fields = KEYS[table], SCHEMAS[table]
    new = [c for c in fields.names if c in changes.columns and c not in keys]
    values = changes.dropDuplicates(keys).select(*keys, *[F.col(c).alias(f"_{c}") for c in new], F.lit(True).alias("_changed"))
    rows = m.raw(table).distinct().join(values, keys, "left")
    return rows.select(
        *[
            F.when(F.col("_changed"), F.col(f"_{c}")).otherwise(F.col(c)).cast(fields[c].dataType).alias(c) if c in new else F.col(c)
            for c in fields.names
        ]
    )


def categories_after(m: Tables, products: DataFrame) -> DataFrame:
    """All categories, with a row for each one that only ``products`` name; its name is its id."""
    known = m.categories.distinct()
    named = products.filter(F.col("category_id").isNotNull()).select("category_id").distinct()
    new = named.join(known, "category_id", "left_anti")
    return known.unionByName(new.withColumn("category_name", F.col("category_id")))


def publish_tables(frames: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Publish every frame as a new version under ``root/<name>``; returns the paths."""
    return {name: publish(frame, os.path.join(root, name)) for name, frame in frames.items()}


def publish_correction(m: Tables, job: Callable[..., DataFrame], root: str, *args, **params) -> dict[str, str]:
    """Run ``job(m, ...)`` and publish the whole tables it corrects and its report, each under ``root/<name>``."""
    changes = job(m, *args, **params)
    table = CORRECTED[job.__name__]
    frames = {table: corrected_table(m, table, changes)}
    if table == "products":
        frames["categories"] = categories_after(m, changes.filter("moved"))
    if job.__name__ in REPORTS:
        name, report = REPORTS[job.__name__]
        frames[name] = report(m)
    return publish_tables(frames, root)


#: Corrections that are published together: the job, and the column whose values it sets.
TOGETHER = [
    (staff.repair_single_root, "boss_id"),
    (staff.annual_commission_update, "commission"),
    (staff.reassign_managers_by_zone, "manager_id"),
    (staff.reassign_customer_sellers, "seller_id"),
]


def changed_values(before: DataFrame, after: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Values of ``columns`` that differ between two versions of ``table``, for rows in both:
    ``table_name``, ``entity_key``, ``column_name``, ``old_value`` and ``new_value`` as text."""
    keys = KEYS[table]
    new = after.select(*keys, *[F.col(c).alias(f"_{c}") for c in columns])
    each = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("old_value"), F.col(f"_{c}").cast("string").alias("new_value")) for c in columns]
    values = before.join(new, keys).select(F.lit(table).alias("table_name"), key_text(*keys).alias("entity_key"), F.explode(F.array(*each)).alias("v"))
    return values.select("table_name", "entity_key", "v.*").filter(~F.equal_null("old_value", "new_value"))


def corrected_together(m: Tables) -> dict[str, DataFrame]:
    """The whole tables after all corrections of ``TOGETHER``, each made from the tables as given."""
    after: dict[str, DataFrame] = {}
    for job, column in TOGETHER:
        table = CORRECTED[job.__name__]
        base = m.with_table(table, after[table]) if table in after else m
        after[table] = corrected_table(base, table, job(m).select(*KEYS[table], column))
    return after


@table_operator
def corrected_values(m: Tables) -> DataFrame:
    """Every value that changes when bosses, commissions, warehouse managers and customers' sellers are corrected in one run."""
    after = corrected_together(m)
    columns = {table: [c for job, c in TOGETHER if CORRECTED[job.__name__] == table] for table in after}
    return reduce(DataFrame.unionByName, [changed_values(m.raw(table).distinct(), after[table], table, columns[table]) for table in after])


def publish_corrected_tables(m: Tables, root: str) -> dict[str, str]:
    """Publish the tables after all corrections, what changed, and how many employees had no boss.

    Each is a new version under ``root/<name>`` that takes the place of the last one.
    """
    frames = {"changed_values": corrected_values(m), "bossless_before": staff.bossless_count(m)}
    return publish_tables(corrected_together(m) | frames, root)


def publish_deletion(m: Tables, requested: DataFrame, root: str) -> dict[str, str]:
    """Delete the ``requested`` products that hold no stock: publish products, stock and bom without them,
    and the outcome for each product asked for."""
    outcomes = stock.delete_unstocked_products(m, requested)
    return publish_tables(stock.snapshots_after_deletion(m, outcomes) | {"outcomes": outcomes}, root)
