"""New invoices, monthly deliveries, customer versions and in-order depletion, on small rows and against plain loops."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopfloor.plans.corrections import deliveries, stock, writing
from shopfloor.plans.structures import history
from shopfloor.sources import SCHEMAS, Tables
from shopfloor.sources.commits import commit, committed_runs, read_committed
from tests import replays

UTC = dt.timezone.utc
EMPTY = {name: [] for name in ("products", "bom", "stock", "employees", "customers", "invoices", "invoice_lines", "customer_changes")}


def bundle(spark, **tables) -> Tables:
    return Tables(spark, None, {n: spark.createDataFrame(rows, SCHEMAS[n]) for n, rows in (EMPTY | tables).items()})


def invoice(number: str, day: dt.date, customer: str = "C1", seller: int | None = 1, total: int = 0, loaded: dt.datetime | None = None) -> tuple:
    return ("A", "1", number, day, customer, seller, Decimal(total), Decimal(0), loaded or dt.datetime.combine(day, dt.time(9), tzinfo=UTC))


def line(number: str, product: str, qty: int = 1, price: int | None = 10) -> tuple:
    return ("A", "1", number, product, Decimal(qty), price and Decimal(price))


def shop(spark) -> Tables:
    """Made-up sales: what November and early December leave decides about the invoices loaded since December 10."""
    old, new = dt.date(2012, 12, 1), dt.date(2012, 12, 20)
    customers = [(c, c, None, None, Decimal(limit), None) for c, limit in (("C1", 100), ("C2", 1000), ("C3", 1000), ("C4", 1000), ("C5", 1000))]
    products = [(p, p, Decimal(10), "0001", f, None) for p, f in (("P1", "F1"), ("P2", "F2"), ("B1", "F1"), ("B2", "F1"), ("B3", "F1"), ("K1", "F1"), ("K2", "F1"))]
    bom = [("B1", "K1", Decimal(2)), ("B2", "K1", Decimal(1)), ("B3", "K2", Decimal(1))]
    staff = [(i, "a", "b", None, Decimal(1), None, dt.date(2000, 1, 1), 1) for i in (1, 2)]
    invoices = [
        invoice("o1", old, "C1", total=60), invoice("o2", old, "C2", total=1), invoice("o3", dt.date(2012, 11, 5), "C3"),
        invoice("credit", new, "C1", total=50), invoice("units", new, "C2"), invoice("families", new, "C3"), invoice("bundles", new, "C3"),
        invoice("part", new, "C3"), invoice("parents", new, "C3"), invoice("drift", new, "C3"), invoice("seller", new, "C3", seller=2),
        invoice("unknown", new, "C4", seller=9), invoice("cheap", new, "C5"), invoice("good", new, "C4", seller=None), invoice("empty", new, "C5", seller=None),
        # It arrives late and belongs before the old one, which it takes over the limit; that one is no new invoice.
        invoice("late", dt.date(2012, 11, 30), "C5", loaded=dt.datetime(2012, 12, 15, tzinfo=UTC)),
    ]
    lines = [
        line("o2", "P1", 60, None), line("o3", "P2", price=10), line("units", "P1", 41, None), line("families", "P1", price=None), line("families", "P2", price=None),
        *[line("bundles", b, price=99) for b in ("B1", "B2", "B3")], line("part", "K2", price=None), line("parents", "K1", price=None),
        line("drift", "P2", price=20), line("cheap", "B1", price=15), line("good", "P2", price=10), line("late", "P2", price=None),
    ]
    return bundle(spark, customers=customers, products=products, bom=bom, employees=staff, invoices=invoices, invoice_lines=lines)


def test_deliveries_load_once_and_whole(spark, data_root):
    m = Tables(spark, os.path.join(data_root, "odd"))
    m = m.with_table("invoices", m.raw("invoices").filter((F.col("loaded_at") >= "2012-01-01") & (F.col("loaded_at") < "2012-04-01")))
    root = tempfile.mkdtemp(prefix="deliveries-")
    assert deliveries.load_deliveries(m, root) == [201201, 201202, 201203]
    assert deliveries.load_deliveries(m, root) == []
    assert read_committed(spark, root, "invoices").count() == m.invoices.count()
    assert read_committed(spark, root, "invoice_lines").count() == m.sales.count()
    assert read_committed(spark, root, "invoice_validation_log").count() == m.invoices.count()
    report = {r["delivery"]: r for r in deliveries.monthly_deliveries(m).collect()}
    log = read_committed(spark, root, "invoice_validation_log").filter("status = 'invalid'").count()
    assert sum(r["invalid"] for r in report.values()) == log


def test_a_run_that_fails_halfway_leaves_no_rows(spark):
    root = tempfile.mkdtemp(prefix="commit-")
    good, bad = spark.range(3), spark.range(3).select(F.raise_error(F.lit("lost")).alias("id"))
    with pytest.raises(Exception, match="lost"):
        commit({"a": good, "b": bad}, root, 1)
    assert committed_runs(spark, root) == {}
    with pytest.raises(FileNotFoundError):
        read_committed(spark, root, "a")
    assert [commit({"a": good, "b": good}, root, run) for run in (1, 1, 2)] == [True, False, True]
    assert read_committed(spark, root, "a").count() == read_committed(spark, root, "b").count() == 6


def test_corrected_tables_need_no_more_corrections(spark, data_root):
    m = Tables(spark, os.path.join(data_root, "odd"))
    written = writing.publish_corrected_tables(m, tempfile.mkdtemp(prefix="corrected-"))
    changed = {(r["table_name"], r["entity_key"], r["column_name"]): (r["old_value"], r["new_value"]) for r in spark.read.parquet(written["changed_values"]).collect()}
    after = m
    for table in ("employees", "warehouses", "customers"):
        new = spark.read.parquet(written[table])
        rows = {str(r[0]): r.asDict() for r in new.collect()}
        for old in m.raw(table).distinct().collect():
            for column, value in old.asDict().items():
                pair = changed.get((table, str(old[0]), column), (value, value))
                assert [None if v is None else str(v) for v in pair] == [None if v is None else str(v) for v in (value, rows[str(old[0])][column])]
        after = after.with_table(table, new)
    assert {column for _, _, column in changed} == {"boss_id", "commission", "manager_id", "seller_id"}
    assert writing.corrected_values(after).count() == 0


def test_customer_versions(spark):
    """Made-up customers: one changes twice at the same moment, one is deleted and returns, one shares a statement."""
    def state(name):
        return (name, None, None, Decimal(1), None)

    def at(day):
        return dt.datetime(2012, 1, day, tzinfo=UTC)

    changes = [
        (1, "update", at(5), "C1", state("a"), state("b")), (2, "update", at(5), "C1", state("b"), state("c")), (2, "update", at(5), "C1", state("b"), state("c")),
        (3, "insert", at(2), "C2", None, state("x")), (4, "delete", at(3), "C2", state("x"), None), (5, "insert", at(8), "C2", None, state("y")),
        (6, "update", at(9), "C3", state("q"), state("r")), (6, "update", at(9), "C4", state("q"), state("r")),
    ]
    m = bundle(spark, customer_changes=changes, customers=[(c, n, None, None, Decimal(1), None) for c, n in (("C1", "c"), ("C2", "y"), ("C3", "q"))])
    versions = history.customer_history(m)
    found = {(r["customer_id"], r["valid_from"] and r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["customer_name"]) for r in versions.collect()}
    assert found == {("C1", None, 5, "a"), ("C1", 5, None, "c"), ("C2", 2, 3, "x"), ("C2", 8, None, "y"), ("C3", None, None, "q")}
    days = spark.createDataFrame([(c, at(d)) for c in ("C1", "C2", "C3", "C5") for d in (1, 3, 5, 8)], "customer_id string, sold timestamp")
    names = {(r["customer_id"], r["sold"].day): r["customer"] and r["customer"]["customer_name"] for r in history.valid_at(days, versions, F.col("sold")).collect()}
    assert names == {
        **{("C1", d): "a" if d < 5 else "c" for d in (1, 3, 5, 8)}, **{("C2", d): "y" if d == 8 else None for d in (1, 3, 5, 8)},
        **{("C3", d): "q" for d in (1, 3, 5, 8)}, **{("C5", d): None for d in (1, 3, 5, 8)},
    }


def test_transfers_equal_a_plain_loop(spark):
    draw, rows = random.Random(4), [("P0", w, q, Decimal(10), None) for w, q in (("1", Decimal(5)), ("2", Decimal(7)), ("3", Decimal(16)), ("4", Decimal(11)))]
    for p in range(1, 60):
        rows += [(f"P{p}", f"{w:02d}", draw.choice([None, Decimal(draw.randrange(-5, 30))]), draw.choice([None, Decimal(10), Decimal(12)]), None) for w in range(draw.randrange(1, 9))]
    wanted = {}
    for p in {r[0] for r in rows}:
        own = [(w, (q or 0) - r) for x, w, q, r, _ in rows if x == p and r is not None]
        spare = {w: a for w, a in sorted(own, key=lambda r: (-r[1], r[0])) if a > 0}
        for w, lack in sorted(((w, -a) for w, a in own if a < 0), key=lambda r: (-r[1], r[0])):
            for giver in spare:
                moved = min(lack, spare[giver])
                if moved > 0:
                    wanted[p, giver, w] = moved
                    spare[giver] -= moved
                    lack -= moved
    found = {(r[0], r[1], r[2]): r[3] for r in stock.stock_transfer_plan(bundle(spark, stock=rows)).collect()}
    assert found == wanted
    assert {k[1:]: v for k, v in found.items() if k[0] == "P0"} == {("3", "1"): 5, ("3", "2"): 1, ("4", "2"): 1}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_depletion_in_order_equals_a_replay_of_every_line(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    m = Tables(spark, path)
    found = {(r[0], r[1]): r[2] for r in stock.deplete_stock_sequential(m).collect()}
    every = replays.stock_ledger(path)  # lines without quantity change nothing there
    sold = {r[0] for r in m.sales.filter("qty > 0").select("product_id").distinct().collect()}
    assert found == {k: q or 0 for k, q in every.items() if k[0] in sold}


def test_depletion_takes_from_the_fullest_each_time(spark):
    day = dt.date(2012, 1, 1)
    rows = [("P1", "1", Decimal(10)), ("P1", "2", Decimal(9)), ("P2", "1", None), ("P2", "2", Decimal(-3)), ("P3", "1", Decimal(3)), ("P3", "2", Decimal(3))]
    m = bundle(
        spark, stock=[(*r, None, None) for r in rows], invoices=[invoice(str(i), day, loaded=dt.datetime(2012, 1, 9 - i, tzinfo=UTC)) for i in range(5)],
        invoice_lines=[line("0", "P1", 2), line("1", "P1", 2), line("1", "P1", 0), line("2", "P2", 4), line("3", "P3", 5), line("4", "P3", 4), line("0", "P3", 7), line("x", "P3", 99)],
    )
    found = {(r[0], r[1]): int(r[2]) for r in stock.deplete_stock_sequential(m).collect()}
    assert found == {("P1", "1"): 8, ("P1", "2"): 7, ("P2", "1"): 0, ("P2", "2"): -7, ("P3", "1"): -10, ("P3", "2"): 0}
