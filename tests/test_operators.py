"""Operators on small rows built here, checked against plain Python versions."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.operators.allocation import deplete, least_loaded, least_loaded_overall
from shopfloor.operators.ranking import numbered, numbered_within
from shopfloor.operators.replay import take_line

D = T.DecimalType(12, 2)


def _edges(spark, pairs, qty=None):
    rows = [(a, b, Decimal(qty[(a, b)]) if qty else Decimal(1)) for a, b in pairs]
    schema = T.StructType([T.StructField("parent_id", T.StringType()), T.StructField("component_id", T.StringType()), T.StructField("qty", D)])
    return spark.createDataFrame(rows, schema)


def _closure(pairs):
    out = set(pairs)
    while True:
        more = {(a, d) for a, b in out for c, d in pairs if b == c} - out
        if not more:
            return out
        out |= more


def _greedy_deplete(rows, demand):
    avail = {w: max(q or Decimal(0), Decimal(0)) for w, q in rows.items()}
    order = sorted(rows, key=lambda w: (-avail[w], w))
    out, left = {}, demand
    for i, w in enumerate(order):
        take = left if i == len(order) - 1 else min(avail[w], max(left, Decimal(0)))
        out[w] = (rows[w] or Decimal(0)) - take
        left -= take
    return out


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.one_of(st.none(), st.integers(-5, 30)), min_size=1, max_size=6),
    st.integers(0, 80),
)
def test_deplete_matches_greedy_and_conserves_units(spark, stock, demand):
    rows = {f"{i:02d}": (Decimal(q) if q is not None else None) for i, q in enumerate(stock)}
    sdf = spark.createDataFrame([("P", w, q) for w, q in rows.items()], "product_id string, warehouse_id string, qty decimal(12,2)")
    ddf = spark.createDataFrame([("P", Decimal(demand))], "product_id string, demand decimal(22,2)")
    got = {r.warehouse_id: r.qty for r in deplete(sdf, ddf).collect()}
    assert got == _greedy_deplete(rows, Decimal(demand))
    before = sum((q or Decimal(0)) for q in rows.values())
    assert sum(got.values()) == before - demand


def test_deplete_example_from_definition(spark):
    sdf = spark.createDataFrame([("P", "01", Decimal(10)), ("P", "02", Decimal(4))], "product_id string, warehouse_id string, qty decimal(12,2)")
    ddf = spark.createDataFrame([("P", Decimal(17))], "product_id string, demand decimal(22,2)")
    assert {r.warehouse_id: r.qty for r in deplete(sdf, ddf).collect()} == {"01": Decimal(0), "02": Decimal(-3)}


def test_take_line_replays_one_line_at_a_time():
    # Stocks (10, 9) and two sales of 2: one at a time gives (8, 7).
    whs = {"01": Decimal(10), "02": Decimal(9)}
    take_line(whs, Decimal(2))
    take_line(whs, Decimal(2))
    assert whs == {"01": Decimal(8), "02": Decimal(7)}
    # A null warehouse that gives something starts from 0; nothing available goes negative on the last one.
    whs = {"01": None, "02": Decimal(0)}
    assert take_line(whs, Decimal(3)) == {"02"} and whs == {"01": None, "02": Decimal(-3)}


def _greedy_assign(items, loads, capacity=None):
    loads = dict(loads)
    out = {}
    for it in items:
        room = {c: l for c, l in loads.items() if capacity is None or l < capacity}
        if not room:
            out[it] = None
            continue
        best = min(room, key=lambda c: (room[c], c))
        out[it] = best
        loads[best] += 1
    return out


@pytest.mark.parametrize("capacity", [None, 4])
def test_least_loaded_equals_greedy(spark, capacity):
    rng = random.Random(capacity or 1)
    loads = {f"c{i}": rng.randint(0, 5) for i in range(5)}
    items = [f"i{j:03d}" for j in range(23)]
    cands = spark.createDataFrame([("g", c, l) for c, l in loads.items()], "grp string, cand string, load int")
    its = spark.createDataFrame([("g", i) for i in items], "grp string, item string")
    got = {r.item: r.cand for r in least_loaded(its, cands, "grp", [F.col("item")], "cand", "load", capacity).collect()}
    assert got == _greedy_assign(items, loads, capacity)
    overall = least_loaded_overall(its.drop("grp"), cands.drop("grp"), [F.col("item")], "cand", "load", capacity)
    assert {r.item: r.cand for r in overall.collect()} == got


def test_numbering_is_gapless_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("g"), (F.col("id") * 7919 % 5003).alias("k")).repartition(13)
    got = sorted((r.row_number, r.g, r.k) for r in numbered(df, [F.col("g"), F.col("k")]).collect())
    assert [n for n, *_ in got] == list(range(1, 5001))
    assert [(g, k) for _, g, k in got] == sorted((g, k) for _, g, k in got)
    within = numbered_within(df, ["g"], [F.col("k")], "n").collect()
    for g, rows in itertools.groupby(sorted((r.g, r.k, r.n) for r in within), key=lambda r: r[0]):
        assert [n for _, _, n in rows] == list(range(1, len([1 for r in within if r.g == g]) + 1))


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.integers(0, 6), min_size=1, max_size=5),
    st.integers(0, 25),
    st.one_of(st.none(), st.integers(1, 8)),
)
def test_least_loaded_property(spark, loads, n_items, capacity):
    loads_by = {f"c{i}": l for i, l in enumerate(loads)}
    items = [f"i{j:03d}" for j in range(n_items)]
    cands = spark.createDataFrame([("g", c, l) for c, l in loads_by.items()], "grp string, cand string, load int")
    its = spark.createDataFrame([("g", i) for i in items], "grp string, item string")
    got = {r.item: r.cand for r in least_loaded(its, cands, "grp", [F.col("item")], "cand", "load", capacity).collect()}
    assert got == _greedy_assign(items, loads_by, capacity)


def _rolled_python(prices, edges):
    parents = {a for a, _ in edges}
    children = {}
    for (a, b), q in edges.items():
        children.setdefault(a, []).append((b, q))
    reach = _closure(set(edges))
    cyclic = {a for a, d in reach if a == d}
    bad = cyclic | {a for a, d in reach if d in cyclic}

    def value(p):
        if p not in parents:
            return Decimal(prices.get(p, 0))
        return sum((q * value(c) for c, q in children[p]), Decimal(0))

    return {p: (None if p in bad else value(p)) for p in prices}
