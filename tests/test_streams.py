"""Stream jobs: order-dependent folds against plain replays, and results that
do not depend on how the input is split into batches or on restarts."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal
import tempfile

import pyarrow.parquet as pq
import pytest

from shopfloor.sources.snapshots import read_latest
from shopfloor.sources.tables import read_table
from shopfloor.operators.replay import product_totals, replay_lines, take_line
from shopfloor.streaming import audit, gate, ledger, limits, top_products
from shopfloor.streaming.common import run_until_drained, table_stream
from tests import replays


def _folder(data_root: str, name: str) -> str:
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_limits_match_replay(spark, data_root, folder):
    path = _folder(data_root, folder)
    got = {
        (r.invoice_type, r.branch, r.invoice_number): (r.status, r.reason)
        for r in limits.stream_monthly_limits(spark, path, work_dir=tempfile.mkdtemp(prefix="limits-")).collect()
    }
    want = replays.monthly_limits(path)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stock_ledger_matches_replay(spark, data_root, folder):
    path = _folder(data_root, folder)
    got = {
        (r.product_id, r.warehouse_id): r.qty
        for r in ledger.stream_stock_ledger(spark, path, work_dir=tempfile.mkdtemp(prefix="ledger-")).collect()
    }
    assert got == replays.stock_ledger(path)


def _split(path: str, table: str, parts: int, order: list[str] | None = None) -> str:
    """Copy a table into a folder of ``parts`` files, in row order or sorted by ``order``."""
    out = tempfile.mkdtemp(prefix=f"{table}-")
    t = pq.read_table(os.path.join(path, f"{table}.parquet"))
    if order:
        t = t.sort_by([(c, "ascending") for c in order])
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(out, f"part-{i:03d}.parquet"))
    return out


def _rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_top_products_same_for_any_batch_split_and_restart(spark, data_root):
    path = _folder(data_root, "sf0.01")
    whole = _rows(top_products.stream_top_products(spark, path, work_dir=tempfile.mkdtemp(prefix="top-")))
    lines_dir, inv_dir = _split(path, "invoice_lines", 6), _split(path, "invoices", 4)
    work = tempfile.mkdtemp(prefix="top-split-")
    q = top_products.start_top_products(
        spark,
        table_stream(spark, lines_dir, "invoice_lines", max_files_per_trigger=1),
        table_stream(spark, inv_dir, "invoices", max_files_per_trigger=1),
        work,
    )
    run_until_drained(q)
    assert _rows(top_products.current_top_products(spark, work)) == whole
    # A restart on the same checkpoint with nothing new changes nothing.
    q = top_products.start_top_products(
        spark, table_stream(spark, lines_dir, "invoice_lines"), table_stream(spark, inv_dir, "invoices"), work
    )
    run_until_drained(q)
    assert _rows(top_products.current_top_products(spark, work)) == whole


def test_gate_and_audit_same_for_any_batch_split(spark, data_root):
    path = _folder(data_root, "odd")
    whole_gate = _rows(gate.stream_rule_gate(spark, path, work_dir=tempfile.mkdtemp(prefix="gate-")))
    work = tempfile.mkdtemp(prefix="gate-split-")
    queries = gate.start_rule_gate(
        spark,
        table_stream(spark, _split(path, "invoices", 3), "invoices", max_files_per_trigger=1),
        table_stream(spark, _split(path, "invoice_lines", 5), "invoice_lines", max_files_per_trigger=1),
        read_table(spark, path, "products"),
        work,
    )
    for q in queries:
        run_until_drained(q)
    assert _rows(gate.gate_status(spark, work)) == whole_gate
    out = gate.publish_gate_outputs(
        spark, work, read_table(spark, path, "products"), read_table(spark, path, "customers"), os.path.join(work, "out")
    )
    accepted = {r[:3] for r in whole_gate if r[3] == "accepted"}
    assert {tuple(r)[:3] for r in spark.read.parquet(out["accepted_invoices"]).collect()} == accepted
    logged = {tuple(r)[:3] for r in spark.read.parquet(out["invoice_validation_log"]).collect()}
    assert logged == {r[:3] for r in whole_gate}
    assert {tuple(r)[:3] for r in spark.read.parquet(out["coupons"]).collect()} <= accepted

    whole_audit = _rows(audit.stream_customer_audit(spark, path, work_dir=tempfile.mkdtemp(prefix="audit-")))
    work = tempfile.mkdtemp(prefix="audit-split-")
    changes = _split(path, "customer_changes", 4)
    q = audit.start_customer_audit(spark, table_stream(spark, changes, "customer_changes", max_files_per_trigger=1), work)
    run_until_drained(q)
    assert _rows(audit.audit_rows(spark, work)) == whole_audit


def test_monthly_limits_same_for_any_batch_split_and_restart(spark, data_root):
    path = _folder(data_root, "sf0.01")
    want = replays.monthly_limits(path)
    # Invoices arrive in no order, and some lines batches after their invoice.
    inv_dir = _split(path, "invoices", 2, ["invoice_number"])
    lines_dir = _split(path, "invoice_lines", 3)
    work = tempfile.mkdtemp(prefix="limits-split-")
    customers = read_table(spark, path, "customers")

    def run(max_files):
        invoices = table_stream(spark, inv_dir, "invoices")
        lines = table_stream(spark, lines_dir, "invoice_lines", max_files_per_trigger=max_files)
        run_until_drained(limits.start_monthly_limits(spark, invoices, lines, customers, work))

    run(1)
    run(None)
    got = {tuple(r)[:3]: (r.status, r.reason) for r in limits.admission_decisions(spark, work).collect()}
    assert got == want


def test_stock_ledger_same_for_any_batch_split_and_restart(spark, data_root):
    path = _folder(data_root, "sf0.01")
    want = replays.stock_ledger(path)
    # Lines arrive in the order their invoices were loaded.
    inv = pq.read_table(os.path.join(path, "invoices.parquet")).to_pandas()
    loaded = inv.drop_duplicates(["invoice_type", "branch", "invoice_number"]).set_index(
        ["invoice_type", "branch", "invoice_number"]
    )["loaded_at"]
    lines_df = pq.read_table(os.path.join(path, "invoice_lines.parquet")).to_pandas()
    keys = list(zip(lines_df.invoice_type, lines_df.branch, lines_df.invoice_number))
    lines_df["_at"] = [loaded.get(k) for k in keys]
    lines_df = lines_df.sort_values(["_at", "invoice_type", "branch", "invoice_number", "product_id", "qty"], na_position="last")
    out = tempfile.mkdtemp(prefix="lines-")
    parts = 4
    step = -(-len(lines_df) // parts)
    for i in range(parts):
        chunk = lines_df.iloc[i * step:(i + 1) * step].drop(columns=["_at"])
        chunk.to_parquet(os.path.join(out, f"part-{i:03d}.parquet"), index=False)
    work = tempfile.mkdtemp(prefix="ledger-split-")
    stock_rows = read_table(spark, path, "stock")
    invoices = read_table(spark, path, "invoices")
    run_until_drained(ledger.start_stock_ledger(spark, table_stream(spark, out, "invoice_lines", max_files_per_trigger=1), invoices, stock_rows, work))
    run_until_drained(ledger.start_stock_ledger(spark, table_stream(spark, out, "invoice_lines"), invoices, stock_rows, work))
    got = {(r.product_id, r.warehouse_id): r.qty for r in read_latest(spark, os.path.join(work, "stock")).collect()}
    assert got == want


def test_used_up_stock_goes_to_the_lowest_warehouse():
    """Worked by hand: once nothing is left, the warehouse with the least takes every further line."""
    stock = {"01": Decimal(-50), "02": Decimal(3), "03": None}
    assert take_line(stock, Decimal(5)) == {"01", "02"}
    assert stock == {"01": Decimal(-52), "02": Decimal(0), "03": None}
    assert take_line(stock, Decimal(4)) == {"01"}
    assert stock == {"01": Decimal(-56), "02": Decimal(0), "03": None}


def test_replay_with_returns_equals_every_line_in_turn(spark):
    """Returned units, in any month, keep a product's lines apart for as long as they matter."""
    rng = random.Random(7)
    lines, stock, want, unmet = [], [], {}, {}
    for p in range(300):
        held = {f"0{w}": rng.choice([None, Decimal(-4), Decimal(0), Decimal(6), Decimal(15)]) for w in range(rng.randint(0, 3))}
        stock += [(f"p{p}", w, q) for w, q in held.items()]
        start, changed = dict(held), set()
        for n in range(rng.randint(1, 14)):
            qty = Decimal(rng.choice([-12, -3, 0, 2, 5, 9]))
            lines.append(("A", "1", f"{n:04}", dt.datetime(2020, 1 + n // 2, 1 + n), f"p{p}", qty))
            changed |= take_line(start, qty) if held else set()
            unmet[f"p{p}"] = unmet.get(f"p{p}", 0) + (0 if held else qty)
        want |= {(f"p{p}", w): start[w] for w in changed}
    want |= {(p, None): q for p, q in unmet.items() if q}
    sold = spark.createDataFrame(lines, "invoice_type string, branch string, invoice_number string, loaded_at timestamp, product_id string, qty decimal(12,2)")
    before = spark.createDataFrame(stock, "product_id string, warehouse_id string, qty decimal(22,2)")
    assert {(r.product_id, r.warehouse_id): r.qty for r in replay_lines(sold, before).collect()} == want


def test_lines_after_used_up_stock_are_one_sum(spark):
    lines = [("A", "1", f"{m:04}", dt.datetime(2020, m, 1), "p", Decimal(6)) for m in range(1, 13)]
    sold = spark.createDataFrame(lines, "invoice_type string, branch string, invoice_number string, loaded_at timestamp, product_id string, qty decimal(12,2)")
    totals = product_totals(sold, spark.createDataFrame([("p", "01", Decimal(10))], "product_id string, warehouse_id string, qty decimal(22,2)")).first()
    assert (totals["_until"], totals["_rest"], totals["_later"]) == (dt.date(2020, 2, 1), 60, 10)


@pytest.mark.parametrize("start", [ledger.start_stock_ledger, top_products.start_top_products, limits.start_monthly_limits])
def test_sales_streams_hold_no_state_for_every_row(spark, data_root, start):
    path = _folder(data_root, "sf0.001")
    frames = {
        "invoices": table_stream(spark, os.path.join(path, "invoices.parquet"), "invoices"),
        "lines": table_stream(spark, os.path.join(path, "invoice_lines.parquet"), "invoice_lines"),
    }
    if start is limits.start_monthly_limits:
        frames["customers"] = read_table(spark, path, "customers")
    if start is ledger.start_stock_ledger:
        frames |= {name: read_table(spark, path, name) for name in ("invoices", "stock")}
    query = start(spark, work_dir=tempfile.mkdtemp(prefix="stateless-"), **frames)
    run_until_drained(query)
    assert query.recentProgress and not any(p["stateOperators"] for p in query.recentProgress)


def test_gate_status_is_computed_once_for_all_outputs(spark, data_root, monkeypatch):
    path, work = _folder(data_root, "sf0.001"), tempfile.mkdtemp(prefix="gate-once-")
    gate.stream_rule_gate(spark, path, work_dir=work)
    outputs = {}
    monkeypatch.setattr(gate, "publish", lambda df, root: outputs.setdefault(os.path.basename(root), df))
    gate.publish_gate_outputs(spark, work, read_table(spark, path, "products"), read_table(spark, path, "customers"), work)
    assert not outputs["quarantined_invoices"].inputFiles()
    assert not [f for f in outputs["coupons"].inputFiles() if "facts" in f]
