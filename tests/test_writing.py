"""Corrected tables are published whole, and logs grow by runs."""

from __future__ import annotations

import os
import tempfile

import pytest
from shopfloor.plans.corrections.writing import  publish_deletion
from shopfloor.sources import Tables
from shopfloor.sources.snapshots import publish, read_log


def test_deleted_products_leave_all_their_tables(spark, data_root):
    m = Tables(spark, os.path.join(data_root, "odd"))
    written = publish_deletion(m, m.products.select("product_id"), tempfile.mkdtemp(prefix="deleted-"))
    outcomes = {r["product_id"]: r["outcome"] for r in spark.read.parquet(written["outcomes"]).collect()}
    held = {r["product_id"] for r in m.stock.filter("qty > 0").collect()}
    assert {p for p, outcome in outcomes.items() if outcome == "refused"} == held & set(outcomes)
    gone = {p for p, outcome in outcomes.items() if outcome == "deleted"}
    for table, column in (("products", "product_id"), ("stock", "product_id"), ("bom", "parent_id")):
        left = [r[column] for r in spark.read.parquet(written[table]).collect()]
        assert len(left) == sum(r[column] not in gone for r in m.raw(table).collect())
        assert not gone & set(left)


def test_a_repeated_run_adds_nothing_to_a_log(spark):
    root = tempfile.mkdtemp(prefix="log-")
    for run, rows in [(1, 3), (2, 5), (2, 5)]:
        publish(spark.range(rows), root, version=run)
    assert read_log(spark, root).count() == 8
