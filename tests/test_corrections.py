"""Corrections without a SQL statement of their result: checked against plain
replays, worked examples and the invariants they promise."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from shopfloor.plans.corrections import catalogue, staff, stock
from shopfloor.sources import Tables
from shopfloor.sources.tables import SCHEMAS
from tests import replays


def _folder(data_root: str, name: str) -> str:
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def _bundle(spark, **tables) -> Tables:
    frames = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in tables.items()}
    return Tables(spark, None, frames)


def _invoice(n: str):
    return ("A", "0001", n, __import__("datetime").date(2012, 5, 1), "00000001", 1, Decimal(0), Decimal(0), None)


def test_managers_by_zone_match_greedy(spark, data_root):
    path = _folder(data_root, "sf0.01")
    m = Tables(spark, path)
    got = {r.warehouse_id: r.manager_id for r in staff.reassign_managers_by_zone(m).collect()}
    zone_of = {r.department_id: r.zone_id for r in m.departments.collect()}
    emp_zone = {r.employee_id: zone_of.get(r.department_id) for r in m.employees.collect()}
    whs = sorted(m.warehouses.collect(), key=lambda r: r.warehouse_id)
    staffed = {z for z in emp_zone.values() if z is not None}
    moving = [w for w in whs if w.manager_id in emp_zone and emp_zone[w.manager_id] is not None
              and emp_zone[w.manager_id] != w.zone_id and w.zone_id in staffed]
    want = {w.warehouse_id: w.manager_id for w in whs}
    loads = {e: 0 for e in emp_zone}
    for w in whs:
        if w not in moving and w.manager_id in loads:
            loads[w.manager_id] += 1
    for w in moving:
        cands = [e for e, z in emp_zone.items() if z == w.zone_id]
        best = min(cands, key=lambda e: (loads[e], e))
        want[w.warehouse_id] = best
        loads[best] += 1
    assert got == want


def test_rebalance_caps_every_category_and_moves_only_the_excess(spark, data_root):
    path = _folder(data_root, "sf0.01")
    out = catalogue.rebalance_categories(spark, path, cap=5).cache()
    assert out.count() == spark.read.parquet(os.path.join(path, "products.parquet")).count()
    sizes = out.groupBy("category_id").count().collect()
    assert max(r["count"] for r in sizes) <= 5
    moved = out.filter("moved").groupBy("previous_category_id").agg(F.min("product_id").alias("lo"))
    stayed = out.filter(~F.col("moved")).groupBy("category_id").agg(F.max("product_id").alias("hi"))
    # Within a category the moved products are the highest ids.
    assert moved.join(stayed, moved.previous_category_id == stayed.category_id).filter("lo < hi").count() == 0


def test_place_new_products_fills_then_spreads(spark, data_root):
    path = _folder(data_root, "sf0.01")
    m = Tables(spark, path)
    out = catalogue.place_new_products(m, m.products.select("product_id", "category_id"), cap=5).cache()
    assert out.count() == m.products.count()
    kept = out.filter(F.col("notice").isNull())
    assert kept.filter(F.col("category_id") != F.col("requested_category_id")).count() == 0
    placed = out.filter(F.col("category_id").isNotNull())
    loads = [r["count"] for r in placed.groupBy("category_id").count().collect()]
    assert max(loads) <= 5
    assert placed.count() == min(out.count(), 5 * m.fixed("categories").count())
    assert {r[0].split("; ")[1] for r in out.filter("category_id is null").select("notice").collect()} <= {"no category has room"}


@pytest.mark.parametrize("cap", [3, 20])
def test_span_of_control_caps_all_reports_and_keeps_the_tree(spark, data_root, cap):
    path = _folder(data_root, "sf0.1")
    emps = spark.read.parquet(os.path.join(path, "employees.parquet")).select("employee_id", "boss_id")
    out = staff.limit_span_of_control(emps, emps.filter(F.col("boss_id").isNotNull()), cap=cap)
    boss = {r.employee_id: r.boss_id for r in out.collect()}
    assert len(boss) == emps.count() == out.count()
    root = min(e for e, b in boss.items() if b is None)
    below = dict.fromkeys(boss, 0)
    for employee in boss:
        above, steps = boss[employee], 0
        while above is not None:
            below[above] += 1
            above, steps = boss[above], steps + 1
            assert steps <= len(boss)
    assert max(n for e, n in below.items() if e != root) <= cap


def test_span_of_control_moves_teams_to_where_they_fit(spark):
    """Worked by hand, cap 3: boss 2 has 4 and 5; 6 arrives with 7 below, which makes 4 reports."""
    emps = [(1, None), (2, 1), (3, 1), (4, 2), (5, 2), (6, 1), (7, 6), (8, 3)]
    rows = spark.createDataFrame(emps, "employee_id long, boss_id long")
    moves = spark.createDataFrame([(6, 2)], "employee_id long, boss_id long")
    got = {r.employee_id: (r.boss_id, r.moved) for r in staff.limit_span_of_control(rows, moves, cap=3).collect()}
    assert got == {e: (b, False) for e, b in emps} | {6: (3, True)}
    got = {r.employee_id: (r.boss_id, r.moved) for r in staff.limit_span_of_control(rows, moves, cap=2).collect()}
    assert got[6] == (1, True)


def test_delete_unstocked_refuses_products_with_stock(spark):
    m = _bundle(
        spark,
        products=[("P1", "a", Decimal(1), "01", "001", 1), ("P2", "b", Decimal(1), "01", "001", 1)],
        stock=[("P1", "01", Decimal(3), None, None), ("P2", "01", Decimal(0), None, None)],
        bom=[("P2", "P1", Decimal(1))],
    )
    requested = spark.createDataFrame([("P1",), ("P2",)], "product_id string")
    outcomes = stock.delete_unstocked_products(m, requested)
    assert {tuple(r) for r in outcomes.collect()} == {("P1", "refused"), ("P2", "deleted")}
    after = stock.snapshots_after_deletion(m, outcomes)
    assert [r.product_id for r in after["products"].collect()] == ["P1"]
    assert after["bom"].count() == 0 and after["stock"].count() == 1


def test_repair_single_root_is_idempotent(spark, data_root):
    path = _folder(data_root, "odd")
    m = Tables(spark, path)
    once = staff.repair_single_root(m)
    emps = m.employees.drop("boss_id").join(once, "employee_id")
    twice = staff.repair_single_root(m.with_table("employees", emps))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.filter(F.col("boss_id").isNull()).count() == 1
