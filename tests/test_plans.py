"""Physical plans: no cartesian products or nested-loop joins, no row-at-a-time
Python UDFs, and year filters pushed into the Parquet scan."""

from __future__ import annotations

import os
import re

import pytest
from pyspark import StorageLevel

from shopfloor.sources import Tables, tables
from shopfloor.plans.corrections import staff, stock
from shopfloor.plans.reports import customers, products
from shopfloor.plans.rules import checks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_the_invoice_scan(spark, data_root):
    df = products.products_sold_in_year(spark, os.path.join(data_root, "sf0.001"), year=2012)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(invoice_date,2012-01-01)" in text


def test_audit_reads_lines_once_for_all_rules(spark, data_root):
    """The lines were read before; what is left to run starts from the joined sales."""
    audit = checks.audit_business_rules(spark, os.path.join(data_root, "sf0.001"))
    assert not [f for f in audit.inputFiles() if "invoice" in f]


def test_sales_tasks_grow_with_the_stored_lines(spark, data_root, monkeypatch):
    path = os.path.join(data_root, "sf0.001")
    size = tables.stored_bytes(spark, os.path.join(path, "invoice_lines.parquet"))
    monkeypatch.setattr(tables, "SALES_TASK_BYTES", size // 40)
    few = Tables(spark, path).lines.rdd.getNumPartitions()
    monkeypatch.setattr(tables, "SALES_TASK_BYTES", size // 80)
    assert 40 <= few <= 41 and 80 <= Tables(spark, path).lines.rdd.getNumPartitions() <= 82


def test_audit_keeps_the_joined_sales_on_disk_without_checkpoints(spark, data_root):
    sales = Tables(spark, os.path.join(data_root, "sf0.001")).with_stored_sales().sales
    assert sales.storageLevel == StorageLevel.DISK_ONLY


def test_rules_on_an_invoices_products_use_as_many_tasks_as_the_sales(spark, data_root, monkeypatch):
    path = os.path.join(data_root, "sf0.001")
    size = tables.stored_bytes(spark, os.path.join(path, "invoice_lines.parquet"))
    monkeypatch.setattr(tables, "SALES_TASK_BYTES", size // 40)
    assert "REPARTITION_BY_NUM" in _plan(checks.rule_single_family(spark, path))


def test_sales_cube_multiplies_its_rows_once(spark, data_root):
    assert _plan(products.sales_cube(spark, os.path.join(data_root, "sf0.001"))).count("Expand") == 1


def test_monthly_sales_are_read_once_for_both_years(spark, data_root):
    plan = _plan(products.monthly_product_yoy(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("FileScan parquet") == 2  # lines and invoices


def test_product_years_are_summed_once_for_their_shares(spark, data_root):
    stats = products.product_year_stats(spark, os.path.join(data_root, "sf0.001"))
    assert not [f for f in stats.inputFiles() if "invoice" in f]


def test_sales_tasks_grow_with_the_number_of_lines(spark, data_root, monkeypatch):
    """However small the files are that hold them."""
    path = os.path.join(data_root, "sf0.001")
    monkeypatch.setattr(tables, "SALES_TASK_LINES", spark.read.parquet(os.path.join(path, "invoice_lines.parquet")).count() // 40)
    assert 40 <= Tables(spark, path).lines.rdd.getNumPartitions() <= 41


def test_sales_are_dealt_to_few_enough_tasks_to_be_written_directly(spark, data_root, monkeypatch):
    """With over 200 partitions, a scan task would gather all its rows in memory first."""
    path = os.path.join(data_root, "sf0.001")
    rows = spark.read.parquet(os.path.join(path, "invoice_lines.parquet")).count()
    monkeypatch.setattr(tables, "SALES_TASK_LINES", rows // 1000)
    assert Tables(spark, path).lines.rdd.getNumPartitions() == 200
    monkeypatch.setattr(tables, "SALES_TASK_LINES", 1)
    assert Tables(spark, path).lines.rdd.getNumPartitions() == -(-rows // tables.SALES_TASK_GROWTH)


@pytest.mark.parametrize("job", [staff.monthly_commission_update, products.large_family_product_sales, checks.rule_max_bundles, checks.rule_no_components, products.category_quarter_stats, checks.rule_bundle_price_floor, products.top_bundle_by_year, products.product_pairs, products.family_pairs, products.popular_products])
def test_jobs_on_sales_are_written_directly(spark, data_root, monkeypatch, job):
    """Those that read sales go through the partitions of the sales view, 200 at most for these rows."""
    path = os.path.join(data_root, "sf0.001")
    rows = spark.read.parquet(os.path.join(path, "invoice_lines.parquet")).count()
    monkeypatch.setattr(tables, "SALES_TASK_LINES", rows // 1000)
    assert set(re.findall(r", (\d+)\), REPARTITION_BY_NUM", _plan(job(spark, path)))) == {"200"}


def _line_reads(df) -> int:
    """How often the plan goes to the files of the invoice lines; stored rows do not count."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sources = [leaves.apply(i) for i in range(leaves.length())]
    return sum(s.nodeName().startswith("LogicalRelation") and "unit_price" in s.toString() for s in sources)


def test_sequential_depletion_reads_the_lines_once(spark, data_root):
    left = stock.deplete_stock_sequential(spark, os.path.join(data_root, "sf0.001"))
    assert not [f for f in left.inputFiles() if "invoice" in f]
