"""Hierarchy, bill-of-materials, rule, log, correction and stream jobs against
their reference SQL, on the small scale and on the odd tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from shopfloor.plans.corrections import  stock
from shopfloor.streaming import audit, gate, top_products, unplaced
from shopfloor.streaming import reference_sql as stream_ref
from tests.reference import assert_same, duck

STREAMS = {
    "stream_rule_gate": (gate.stream_rule_gate, stream_ref.STREAM_RULE_GATE_SQL),
    "stream_top_products": (top_products.stream_top_products, stream_ref.STREAM_TOP_PRODUCTS_SQL),
    "stock_ledger_unmet_demand": (unplaced.stock_ledger_unmet_demand, stream_ref.STOCK_LEDGER_UNMET_DEMAND_SQL),
    "stream_customer_audit": (audit.stream_customer_audit, stream_ref.STREAM_CUSTOMER_AUDIT_SQL),
}


def _folder(data_root: str, folder: str) -> str:
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    return path


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_matches_reference(spark, data_root, folder, name):
    path = _folder(data_root, folder)
    job, sql = STREAMS[name]
    work = tempfile.mkdtemp(prefix="stream-")
    assert_same(job(spark, path, work_dir=work), duck(path), sql)
