"""Rules, logs and writers on small rows built here: passing and failing cases."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from shopfloor.plans.rules import checks, logs
from shopfloor.sources import Tables
from shopfloor.sources.snapshots import latest_version, publish, read_latest
from shopfloor.sources.tables import SCHEMAS
from shopfloor.streaming import limits

UTC = dt.timezone.utc


def _bundle(spark, **tables) -> Tables:
    return Tables(spark, None, {n: spark.createDataFrame(rows, SCHEMAS[n]) for n, rows in tables.items()})


def _inv(number, day, customer="C1", seller=1, total="0", tax="0", loaded=None):
    loaded = loaded or dt.datetime.combine(day, dt.time(12), tzinfo=UTC)
    return ("A", "0001", number, day, customer, seller, Decimal(total), Decimal(tax), loaded)


def test_admission_skips_rejected_invoices(spark):
    def event(number, amount, customer="C1", product=None, late=False):
        loaded = dt.datetime(2012, 3, 1, 10 + number, tzinfo=UTC)
        return ("A", "0001", f"0000000{number}", customer, 201203, loaded, late, product is not None, product, Decimal(amount))

    events = spark.createDataFrame(
        [
            # With a limit of 100, totals of 60, 60 and 30 admit the first and the third.
            event(1, 60), event(2, 60), event(3, 30), event(4, 1, late=True),
            # The rejected 70 units leave room for 60 after the first 40.
            event(5, 1, "C2"), event(5, 40, "C2", "P"), event(6, 1, "C2"), event(6, 30, "C2", "P"), event(6, 40, "C2", "P"),
            event(7, 1, "C2"), event(7, 60, "C2", "P"),
            # A customer without limit has 0.
            event(8, 0, "C3"), event(9, 1, "C3"),
        ],
        limits.EVENTS,
    )
    lim = spark.createDataFrame([("C1", Decimal(100)), ("C2", Decimal(100))], "customer_id string, credit_limit decimal(12,2)")
    got = {int(r.invoice_number): (r.status, r.reason) for r in limits.decide(events, lim).collect()}
    admitted = ("admitted", None)
    assert got == {
        1: admitted, 2: ("rejected", "credit"), 3: admitted, 4: ("late", None),
        5: admitted, 6: ("rejected", "units"), 7: admitted, 8: admitted, 9: ("rejected", "credit"),
    }


def test_monthly_credit_rule_flags_running_total_over_limit(spark):
    m = _bundle(
        spark,
        customers=[("C1", "x", None, None, Decimal(100), None)],
        invoices=[_inv("00000001", dt.date(2012, 3, 1), total="60"), _inv("00000002", dt.date(2012, 3, 2), total="60"),
                  _inv("00000002", dt.date(2012, 3, 2), total="60"), _inv("00000003", dt.date(2012, 4, 1), total="90"),
                  _inv("00000004", dt.date(2012, 4, 1), customer="C9", total="1")],
    )
    got = {r.entity_key: (r.observed, r.allowed) for r in checks.rule_monthly_credit(m).collect()}
    # The repeated invoice counts once; a missing customer has limit 0.
    assert got == {"A|0001|00000002": ("120.00", "100.00"), "A|0001|00000004": ("1.00", "0.00")}


def test_price_drift_example(spark):
    # Last month's mean 100: prices 99, 100, 105 and 106 give reject, pass, pass, reject.
    lines_rows = [("A", "0001", "00000001", "P", Decimal(1), Decimal(100))]
    invs = [_inv("00000001", dt.date(2012, 2, 10))]
    for i, p in enumerate([99, 100, 105, 106], start=2):
        invs.append(_inv(f"0000000{i}", dt.date(2012, 3, 10)))
        lines_rows.append(("A", "0001", f"0000000{i}", "P", Decimal(1), Decimal(p)))
    m = _bundle(spark, invoices=invs, invoice_lines=lines_rows)
    got = sorted(r.entity_key for r in checks.rule_price_drift(m).collect())
    # 99 and 106 fail against February; March's own mean only matters for April.
    assert got == ["A|0001|00000002|P", "A|0001|00000005|P"]


def test_bundle_price_floor_example(spark):
    # Rolled price 100 and prices 100, 50 and 49 give pass, warn and reject.
    m = _bundle(
        spark,
        products=[("B", "b", Decimal(100), "01", "001", 1), ("C", "c", Decimal(100), "01", "001", 1)],
        bom=[("B", "C", Decimal(1))],
        invoices=[_inv(f"0000000{i}", dt.date(2012, 3, 1)) for i in (1, 2, 3)],
        invoice_lines=[("A", "0001", f"0000000{i}", "B", Decimal(1), Decimal(p)) for i, p in [(1, 100), (2, 50), (3, 49)]],
    )
    got = {r.entity_key: r.severity for r in checks.rule_bundle_price_floor(m).collect()}
    assert got == {"A|0001|00000002|B": "warn", "A|0001|00000003|B": "reject"}


def test_validation_log_reasons_and_deleted_lines(spark):
    # Total 121 with tax 21 against revenue 99, 98 and 102; one backdated; one lost a line.
    invs = [_inv("00000001", dt.date(2012, 5, 1), total="121", tax="21"),
            _inv("00000002", dt.date(2012, 5, 1), total="121", tax="21"),
            _inv("00000003", dt.date(2011, 5, 1), total="100", tax="0"),
            _inv("00000004", dt.date(2012, 5, 1), total="100", tax="0")]
    lines_rows = [("A", "0001", "00000001", "P", Decimal(1), Decimal(99)), ("A", "0001", "00000002", "P", Decimal(1), Decimal(98)),
                  ("A", "0001", "00000003", "P", Decimal(1), Decimal(100)), ("A", "0001", "00000004", "P", Decimal(1), Decimal(100))]
    m = _bundle(spark, invoices=invs, invoice_lines=lines_rows)
    untaxed = {r.invoice_number: r.reason for r in logs.invoice_validation_log(m, include_tax=False).collect()}
    assert untaxed == {"00000001": "total_mismatch", "00000002": "total_mismatch", "00000003": "backdated", "00000004": None}
    deleted = spark.createDataFrame([("A", "0001", "00000004", "P")], "invoice_type string, branch string, invoice_number string, product_id string")
    with_change = {r.invoice_number: r.reason for r in logs.invoice_validation_log(m, deleted_lines=deleted).collect()}
    assert with_change["00000004"] == "line_deleted"


def test_seller_rule_refuses_deleting_a_seller(spark):
    m = _bundle(
        spark,
        employees=[(1, "a", "b", None, Decimal(1), None, dt.date(2000, 1, 1), 1)],
        invoices=[_inv("00000001", dt.date(2012, 1, 1), seller=1), _inv("00000002", dt.date(2012, 1, 1), seller=7),
                  _inv("00000003", dt.date(2012, 1, 1), seller=None)],
    )
    gone = spark.createDataFrame([(1,)], "employee_id bigint")
    got = {r.entity_key for r in checks.rule_seller_exists(m, deleted_employees=gone).collect()}
    assert got == {"A|0001|00000002", "1"}


def test_customer_changes_apply_only_single_customer_statements(spark):
    def state(name, limit):
        return (name, None, None, Decimal(limit), None)

    t = dt.datetime(2012, 1, 1, tzinfo=UTC)
    changes = spark.createDataFrame(
        [(1, "update", t, "C1", state("a", 1), state("a2", 2)),
         (2, "update", t, "C1", state("a2", 2), state("bulk", 9)),
         (2, "update", t, "C2", state("b", 1), state("bulk", 9)),
         (3, "delete", t, "C3", state("c", 1), None),
         (4, "insert", t, "C4", None, state("d", 4)),
         (4, "insert", t, "C4", None, state("d", 4))],
        SCHEMAS["customer_changes"],
    )
    audit_rows = logs.audit_changes(changes)
    status = {(r.statement_id, r.customer_id): r.status for r in audit_rows.collect()}
    assert status == {(1, "C1"): "applied", (2, "C1"): "rejected", (2, "C2"): "rejected", (3, "C3"): "applied", (4, "C4"): "applied"}
    customers = spark.createDataFrame(
        [(c, n, None, None, Decimal(1), None) for c, n in [("C1", "a"), ("C2", "b"), ("C3", "c")]], SCHEMAS["customers"]
    )
    after = {r.customer_id: r.customer_name for r in logs.apply_customer_changes(customers, changes, audit_rows).collect()}
    assert after == {"C1": "a2", "C2": "b", "C4": "d"}


def test_publish_keeps_versions_and_replays_nothing(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="snap-"), "table")
    first = publish(spark.range(3), root)
    second = publish(spark.range(5), root)
    assert latest_version(spark, root) == second and first != second
    assert read_latest(spark, root).count() == 5
    batch = publish(spark.range(2).withColumn("b", F.lit(1)), os.path.join(root, "batches"), version=7)
    again = publish(spark.range(9).withColumn("b", F.lit(2)), os.path.join(root, "batches"), version=7)
    assert again == batch and spark.read.parquet(batch).count() == 2


def test_every_rule_returns_the_violations_layout(spark, data_root):
    m = Tables(spark, os.path.join(data_root, "sf0.001"))
    for rule in checks.BATCH_RULES:
        assert [(f.name, f.dataType) for f in rule(m).schema.fields] == [(f.name, f.dataType) for f in checks.VIOLATIONS.fields]


def test_violations_rerun_replaces_the_same_snapshot_only(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="violations-"), "violations")
    rows = [("r", "k1", "reject", "1", "0")]
    first = spark.createDataFrame(rows, checks.VIOLATIONS)
    checks.publish_violations(first, root, "2012-12")
    checks.publish_violations(spark.createDataFrame(rows * 0 + [("r", "k2", "warn", "2", "0")], checks.VIOLATIONS), root, "2012-12")
    checks.publish_violations(first, root, "2013-01")
    latest_dec = read_latest(spark, os.path.join(root, "snapshot=2012-12"))
    assert [r.entity_key for r in latest_dec.collect()] == ["k2"]
    assert [r.entity_key for r in read_latest(spark, os.path.join(root, "snapshot=2013-01")).collect()] == ["k1"]
