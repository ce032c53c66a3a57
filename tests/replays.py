"""Plain Python replays of the order-dependent jobs, used as references."""

from __future__ import annotations

import calendar
import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq


def _rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _key(r: dict) -> tuple:
    return (r["invoice_type"].rstrip(), r["branch"].rstrip(), r["invoice_number"].rstrip())


def _distinct(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        k = tuple(sorted((k, str(v)) for k, v in r.items()))
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def monthly_limits(folder: str, cap: Decimal = Decimal(100), late: int = 7) -> dict[tuple, tuple]:
    """invoice key -> (status, reason), replaying invoices in loaded_at, key order."""
    invoices = {}
    for r in _rows(folder, "invoices"):
        invoices.setdefault(_key(r), r)
    units: dict[tuple, dict[str, Decimal]] = {}
    for r in _distinct(_rows(folder, "invoice_lines")):
        per = units.setdefault(_key(r), {})
        p = r["product_id"].rstrip()
        per[p] = per.get(p, Decimal(0)) + r["qty"]
    limits = {r["customer_id"].rstrip(): r["credit_limit"] for r in _rows(folder, "customers")}
    admitted_total: dict[tuple, Decimal] = {}
    admitted_units: dict[tuple, dict[str, Decimal]] = {}
    out = {}
    order = sorted(invoices, key=lambda k: (invoices[k]["loaded_at"], k))
    for k in order:
        inv = invoices[k]
        d = inv["invoice_date"]
        month_end = dt.date(d.year, d.month, calendar.monthrange(d.year, d.month)[1])
        deadline = dt.datetime.combine(month_end + dt.timedelta(days=late + 1), dt.time(), tzinfo=dt.timezone.utc)
        if inv["loaded_at"] >= deadline:
            out[k] = ("late", None)
            continue
        g = (inv["customer_id"].rstrip(), d.year * 100 + d.month)
        total = admitted_total.get(g, Decimal(0))
        have = admitted_units.setdefault(g, {})
        own = units.get(k, {})
        limit = limits.get(g[0]) or Decimal(0)
        if total + inv["total"] > limit:
            out[k] = ("rejected", "credit")
        elif any(have.get(p, Decimal(0)) + u > cap for p, u in own.items()):
            out[k] = ("rejected", "units")
        else:
            out[k] = ("admitted", None)
            admitted_total[g] = total + inv["total"]
            for p, u in own.items():
                have[p] = have.get(p, Decimal(0)) + u
    return out


def stock_ledger(folder: str) -> dict[tuple, Decimal | None]:
    """(product, warehouse) -> final qty after replaying every line one at a time."""
    invoices = {}
    for r in _rows(folder, "invoices"):
        invoices.setdefault(_key(r), r)
    stock: dict[str, dict[str, Decimal | None]] = {}
    for r in _rows(folder, "stock"):
        stock.setdefault(r["product_id"].rstrip(), {}).setdefault(r["warehouse_id"].rstrip(), r["qty"])
    lines = [r for r in _distinct(_rows(folder, "invoice_lines")) if _key(r) in invoices]
    lines.sort(key=lambda r: (invoices[_key(r)]["loaded_at"], _key(r), r["product_id"].rstrip(), r["qty"]))
    for r in lines:
        whs = stock.get(r["product_id"].rstrip())
        if not whs:
            continue
        remaining = r["qty"]

        def avail(w):
            q = whs[w]
            return max(q, Decimal(0)) if q is not None else Decimal(0)

        order = sorted(whs, key=lambda w: (-(whs[w] or Decimal(0)), w))
        for i, w in enumerate(order):
            give = remaining if i == len(order) - 1 else min(avail(w), max(remaining, Decimal(0)))
            if give != 0:
                whs[w] = (whs[w] or Decimal(0)) - give
            remaining -= give
    return {(p, w): q for p, whs in stock.items() for w, q in whs.items()}


def _round_cents(amount: Decimal, qty: Decimal) -> Decimal | None:
    if qty == 0:
        return None
    return (amount / qty).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")


def compose_lines(folder: str) -> dict[tuple, tuple]:
    """(invoice key, product) -> (qty, price) after composing bundles invoice by invoice."""
    invoices = {_key(r) for r in _rows(folder, "invoices")}
    prices = {r["product_id"].rstrip(): r["price"] for r in _rows(folder, "products")}
    bom: dict[str, dict[str, Decimal]] = {}
    for r in _rows(folder, "bom"):
        bom.setdefault(r["parent_id"].rstrip(), {}).setdefault(r["component_id"].rstrip(), r["qty"])
    pairs = {(p, c) for p, cs in bom.items() for c in cs}
    reach = set(pairs)
    while True:
        more = {(a, d) for a, b in reach for c, d in pairs if b == c} - reach
        if not more:
            break
        reach |= more
    grounded = {a for a, d in reach if d not in bom}
    bundles = {p: cs for p, cs in bom.items() if p in grounded and min(cs.values()) > 0}
    merged: dict[tuple, list] = {}
    for r in _distinct(_rows(folder, "invoice_lines")):
        k = _key(r)
        if k not in invoices:
            continue
        q, amt, priced = merged.setdefault((k, r["product_id"].rstrip()), [Decimal(0), Decimal(0), Decimal(0)])
        merged[(k, r["product_id"].rstrip())][0] = q + r["qty"]
        if r["unit_price"] is not None:
            merged[(k, r["product_id"].rstrip())][1] = amt + r["qty"] * r["unit_price"]
            merged[(k, r["product_id"].rstrip())][2] = priced + r["qty"]
    lines: dict[tuple, dict[str, list]] = {}
    for (k, p), (q, amt, priced) in merged.items():
        price = _round_cents(amt, priced) if priced else None
        lines.setdefault(k, {})[p] = [q, price]
    out = {}
    for k, items in lines.items():
        while True:
            feasible = [
                b for b, cs in sorted(bundles.items())
                if all(c in items and items[c][0] >= bq for c, bq in cs.items())
            ]
            if not feasible:
                break
            b = feasible[0]
            times = min(int(items[c][0] // bq) for c, bq in bundles[b].items())
            for c, bq in bundles[b].items():
                items[c][0] -= times * bq
            q0, p0 = items.get(b, [Decimal(0), None])
            listed = prices.get(b)
            if listed is None:
                items[b] = [q0 + times, p0]
            else:
                amount = (q0 * p0 if p0 is not None else Decimal(0)) + times * listed
                priced = (q0 if p0 is not None else Decimal(0)) + times
                items[b] = [q0 + times, _round_cents(amount, priced)]
        for p, (q, price) in items.items():
            if q != 0:
                out[(k, p)] = (q, price)
    return out
