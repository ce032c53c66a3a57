"""Helpers to compare a Spark job with its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "zones", "departments", "warehouses", "categories", "products", "bom", "stock",
    "employees", "customers", "invoices", "invoice_lines", "customer_changes",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        if name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, int, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return f
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple(
        (x is None, "" if x is None else str(type(x)), round(x, 1) if isinstance(x, float) else (x if x is not None else 0))
        for x in row
    )


EXACT = os.environ.get("REFERENCE_EXACT") == "1"


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and not EXACT:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def _same_row(r1, r2) -> bool:
    return len(r1) == len(r2) and all(_close(a, b) for a, b in zip(r1, r2))


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _groups(rows):
    """Rows grouped by their non-float values, each group sorted by its floats."""
    out: dict = {}
    for r in rows:
        exact = tuple(None if isinstance(x, float) else x for x in r)
        out.setdefault(repr(exact), []).append(r)
    for k in out:
        out[k].sort(key=lambda r: tuple(x for x in r if isinstance(x, float)))
    return out


def assert_same(spark_df, con, sql: str) -> int:
    """Same column names and the same multiset of rows (floats within 1e-9 relative)."""
    s_cols, s_rows = rows_of_spark(spark_df)
    d_cols, d_rows = rows_of_sql(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s_groups, d_groups = _groups(s_rows), _groups(d_rows)
    bad = [k for k in set(s_groups) | set(d_groups)
           if len(s_groups.get(k, [])) != len(d_groups.get(k, []))
           or not all(_same_row(a, b) for a, b in zip(s_groups.get(k, []), d_groups.get(k, [])))]
    if bad:
        sample = sorted(bad)[:3]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} reference rows; "
            + "; ".join(f"spark {s_groups.get(k, [])[:2]} vs reference {d_groups.get(k, [])[:2]}" for k in sample)
        )
    return len(s_rows)
