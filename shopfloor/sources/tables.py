"""Typed access to the sales database tables.

Every table is read with its declared schema (never inferred), and code
columns, which are fixed-width ``char(n)`` values in the source system, have
their trailing blanks removed so that keys compare exactly.  Descriptive text
such as product or customer names is left as stored; reports trim it where
they show it.

``Tables`` is the bundle every operator receives.  It reads each table lazily,
at most once per bundle, so a report only scans the files it uses and Catalyst
still sees plain ``parquet`` scans it can prune and push filters into.
"""

from __future__ import annotations

import functools
import inspect
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.session import store_rows

MONEY = T.DecimalType(12, 2)
QTY = T.DecimalType(12, 2)

INVOICE_KEY = ["invoice_type", "branch", "invoice_number"]

CUSTOMER_STATE = T.StructType(
    [
        T.StructField("customer_name", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("credit_limit", MONEY),
        T.StructField("seller_id", T.LongType()),
    ]
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


S, L, I = T.StringType(), T.LongType(), T.IntegerType()

SCHEMAS: dict[str, T.StructType] = {
    "zones": _schema(("zone_id", S), ("zone_name", S)),
    "departments": _schema(("department_id", I), ("department_name", S), ("zone_id", S)),
    "warehouses": _schema(("warehouse_id", S), ("address", S), ("manager_id", L), ("zone_id", S)),
    "categories": _schema(("category_id", S), ("category_name", S)),
    "products": _schema(
        ("product_id", S),
        ("product_name", S),
        ("price", MONEY),
        ("category_id", S),
        ("family_id", S),
        ("packaging_id", I),
    ),
    "bom": _schema(("parent_id", S), ("component_id", S), ("qty", QTY)),
    "stock": _schema(
        ("product_id", S),
        ("warehouse_id", S),
        ("qty", QTY),
        ("reorder_point", QTY),
        ("max_qty", QTY),
    ),
    "employees": _schema(
        ("employee_id", L),
        ("first_name", S),
        ("last_name", S),
        ("boss_id", L),
        ("salary", MONEY),
        ("commission", MONEY),
        ("hire_date", T.DateType()),
        ("department_id", I),
    ),
    "customers": _schema(
        ("customer_id", S),
        ("customer_name", S),
        ("phone", S),
        ("address", S),
        ("credit_limit", MONEY),
        ("seller_id", L),
    ),
    "invoices": _schema(
        ("invoice_type", S),
        ("branch", S),
        ("invoice_number", S),
        ("invoice_date", T.DateType()),
        ("customer_id", S),
        ("seller_id", L),
        ("total", MONEY),
        ("tax", MONEY),
        ("loaded_at", T.TimestampType()),
    ),
    "invoice_lines": _schema(
        ("invoice_type", S),
        ("branch", S),
        ("invoice_number", S),
        ("product_id", S),
        ("qty", QTY),
        ("unit_price", MONEY),
    ),
    "customer_changes": _schema(
        ("statement_id", L),
        ("op", S),
        ("changed_at", T.TimestampType()),
        ("customer_id", S),
        ("before", CUSTOMER_STATE),
        ("after", CUSTOMER_STATE),
    ),
}

# Fixed-width code columns: compared after removing trailing blanks.
CODE_COLUMNS = {
    "zone_id",
    "warehouse_id",
    "category_id",
    "family_id",
    "product_id",
    "parent_id",
    "component_id",
    "customer_id",
    "invoice_type",
    "branch",
    "invoice_number",
}

# Parquet bytes of the invoice lines that one task of the sales view takes: some
# 300,000 lines, whose sorting and de-duplication need about half a gigabyte.
SALES_TASK_BYTES = 2_000_000
# The most lines that one such task takes, however small the files that hold them.
SALES_TASK_LINES = 250_000
# How many times as much such a task may take before the scan's rows are dealt to more
# partitions than Spark writes directly (``Tables.by_invoice`` says why).
SALES_TASK_GROWTH = 10

# Tables whose row count does not grow with the business (a handful of
# zones, departments, warehouses and categories).  Only these are ever
# broadcast explicitly; everything else is left to Spark's size-based choice.
FIXED_TABLES = {"zones", "departments", "warehouses", "categories"}


def clean_codes(df: DataFrame) -> DataFrame:
    """Right-trim every code column present in ``df``."""
    return df.select(
        *[F.rtrim(F.col(c)).alias(c) if c in CODE_COLUMNS else F.col(c) for c in df.columns]
    )


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from ``root`` with its declared schema and clean codes."""
    path = os.path.join(root, f"{name}.parquet")
    return clean_codes(spark.read.schema(SCHEMAS[name]).parquet(path))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of the file or folder ``path``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p).getLength()


class Tables:
    """The table bundle: raw typed tables plus the de-duplicated sales frames.

    ``raw(name)`` is the table as stored (codes trimmed).  ``invoices`` holds
    one row per invoice key, ``lines`` one row per distinct line row, and
    ``sales`` the lines whose invoice exists, carrying the invoice's date,
    customer and seller plus ``amount = qty * unit_price``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, frames: dict | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._replaced = set(self._frames)  # tables that are not those under ``root``
        self._sales_tasks: int | None = None
        self._published_sales = False

    def raw(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name!r} was not supplied")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def with_table(self, name: str, df: DataFrame) -> Tables:
        """A copy of the bundle with one table replaced (used for what-if runs)."""
        frames = {k: v for k, v in self._frames.items() if not k.startswith("_")}
        frames[name] = clean_codes(df)
        out = Tables(self.spark, self.root, frames)
        out._replaced = self._replaced | {name}
        return out

    def with_published_sales(self, snapshot_root: str) -> Tables:
        """A copy of the bundle whose invoices, lines and sales come from a
        snapshot written by ``publish_sales_snapshot`` under ``snapshot_root``.

        The published tables are already typed, trimmed and free of repeats,
        so jobs skip the de-duplication shuffles; the other tables are still
        read from this bundle's folder.
        """
        from shopfloor.sources.snapshots import read_latest

        frames = {k: v for k, v in self._frames.items() if not k.startswith("_")}
        frames["_invoices"] = read_latest(self.spark, os.path.join(snapshot_root, "invoices"))
        frames["_lines"] = read_latest(self.spark, os.path.join(snapshot_root, "invoice_lines"))
        frames["_sales"] = read_latest(self.spark, os.path.join(snapshot_root, "sales"))
        out = Tables(self.spark, self.root, frames)
        out._replaced = self._replaced
        out._published_sales = True
        return out

    def with_stored_sales(self) -> Tables:
        """A copy of the bundle whose invoices and sales are computed once and kept, for
        jobs that go through them many times."""
        if self._published_sales:
            return self
        once = Tables(self.spark, self.root, self._frames)
        once._replaced = self._replaced
        once._frames["_invoices"] = store_rows(self.invoices)
        once._frames.pop("_sales", None)
        once._published_sales = True
        once._frames["_sales"] = store_rows(once.sales)
        return once

    def by_invoice(self, df: DataFrame) -> DataFrame:
        """``df`` hash-partitioned on the invoice key, into partitions whose number grows
        with the stored invoice lines.

        Lines compress so well that partitions sized by their shuffled bytes
        would hold millions of them, too many to sort in a task's memory.  Some
        files hold several times more lines per byte than others, so the lines
        are counted too, which reads no more than the files' footers.

        Up to ``spark.shuffle.sort.bypassMergeThreshold`` partitions, a scan task
        writes its rows straight to them.  With more it first gathers all its rows
        in memory, and a single row group can hold many millions.  So the number
        stays at that threshold until the partitions have grown tenfold.
        """
        if self.root is None or "invoice_lines" in self._replaced:
            return df.repartition(*INVOICE_KEY)
        if self._sales_tasks is None:
            path = os.path.join(self.root, "invoice_lines.parquet")
            size, rows = stored_bytes(self.spark, path), self.spark.read.schema(SCHEMAS["invoice_lines"]).parquet(path).count()
            tasks = max(-(-size // SALES_TASK_BYTES), -(-rows // SALES_TASK_LINES))
            direct = int(self.spark.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
            tasks = max(min(tasks, direct), -(-tasks // SALES_TASK_GROWTH))
            self._sales_tasks = max(self.spark.sparkContext.defaultParallelism, tasks)
        return df.repartition(self._sales_tasks, *INVOICE_KEY)

    def derived(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A frame derived from this bundle's tables, built once per bundle.

        Used for results that several jobs share, such as the reporting-tree
        and bill-of-materials closures, so that a combined audit resolves each
        graph once.
        """
        key = f"_derived:{name}"
        if key not in self._frames:
            self._frames[key] = build()
        return self._frames[key]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.raw(name)
        raise AttributeError(name)

    @property
    def invoices(self) -> DataFrame:
        """One row per invoice key.

        Rows sharing a key are identical repeats, so a whole-row ``distinct``
        is used rather than ``dropDuplicates`` on the key: filters on any
        column (such as a year range on invoice_date) can then be pushed below
        it into the Parquet scan.  Rows are hash-partitioned on the key first,
        which is also the partitioning the join to the lines needs.
        """
        if "_invoices" not in self._frames:
            self._frames["_invoices"] = self.by_invoice(self.raw("invoices")).distinct()
        return self._frames["_invoices"]

    def invoices_with(self, *columns: str) -> DataFrame:
        """One row per invoice key with only ``columns`` besides the key.

        Rows sharing a key are identical, so the distinct projection still has
        one row per key; reading only the needed columns keeps the scan narrow
        while filters on them still reach the Parquet reader.
        """
        if self._published_sales:
            return self.invoices.select(*INVOICE_KEY, *columns)
        return self.by_invoice(self.raw("invoices").select(*INVOICE_KEY, *columns)).distinct()

    @property
    def lines(self) -> DataFrame:
        """Distinct line rows.

        The rows are hash-partitioned on the invoice key before the
        de-duplication, so the same exchange serves both the distinct and the
        join to ``invoices`` that every sales report needs.
        """
        if "_lines" not in self._frames:
            self._frames["_lines"] = self.by_invoice(self.raw("invoice_lines")).distinct()
        return self._frames["_lines"]

    @property
    def sales(self) -> DataFrame:
        """Line-level sales: distinct lines whose invoice exists."""
        if "_sales" not in self._frames:
            inv = self.invoices_with("invoice_date", "customer_id", "seller_id")
            self._frames["_sales"] = self.lines.join(inv, INVOICE_KEY, "inner").select(
                *INVOICE_KEY,
                "invoice_date",
                "customer_id",
                "seller_id",
                "product_id",
                "qty",
                "unit_price",
                (F.col("qty") * F.col("unit_price")).alias("amount"),
            )
        return self._frames["_sales"]

    @property
    def billed_lines(self) -> DataFrame:
        """Distinct lines whose invoice exists, without anything of the invoice."""
        if self._published_sales:
            return self.sales.select(*self.raw("invoice_lines").columns)
        return self.lines.join(self.invoices_with(), INVOICE_KEY, "left_semi")

    def invoice_products(self, among: DataFrame | None = None) -> DataFrame:
        """The distinct products on each invoice; with ``among`` only its ``product_id``s,
        picked out before the lines are shuffled."""
        rows = (self.sales if self._published_sales else self.raw("invoice_lines")).select(*INVOICE_KEY, "product_id")
        if among is not None:
            rows = rows.join(among, "product_id", "left_semi").select(*INVOICE_KEY, "product_id")
        if self._published_sales:
            return rows.distinct()
        return self.by_invoice(rows).distinct().join(self.invoices_with(), INVOICE_KEY, "left_semi")

    @property
    def stock_rows(self) -> DataFrame:
        """One row per (product, warehouse); rows sharing that key are copies,
        so a whole-row ``distinct`` keeps filters pushable."""
        if "_stock" not in self._frames:
            self._frames["_stock"] = self.raw("stock").distinct()
        return self._frames["_stock"]

    @property
    def bom_rows(self) -> DataFrame:
        """One row per (parent, component) edge; rows sharing that key are copies,
        so a whole-row ``distinct`` keeps filters pushable."""
        if "_bom" not in self._frames:
            self._frames["_bom"] = self.raw("bom").distinct()
        return self._frames["_bom"]

    @property
    def bundles(self) -> DataFrame:
        """Products that appear as a parent in the bill of materials."""
        return self.bom_rows.select(F.col("parent_id").alias("product_id")).distinct()

    def last_date(self) -> Column:
        """The latest invoice date, as a scalar subquery."""
        return self.raw("invoices").select(F.max("invoice_date")).scalar()

    def last_year(self) -> Column:
        """The data's last year: the year of the latest invoice date."""
        return self.raw("invoices").select(F.year(F.max("invoice_date"))).scalar()

    def fixed(self, name: str) -> DataFrame:
        """A fixed-size dimension table, marked for broadcast."""
        if name not in FIXED_TABLES:
            raise ValueError(f"{name} grows with the data and is not broadcast")
        return F.broadcast(self.raw(name))


def load_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def table_operator(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an operator be called with a ``Tables`` bundle or with a session and a folder.

    ``op(tables, **params)`` and ``op(spark, "/path/to/tables", **params)`` are
    equivalent; the second form reads the Parquet tables under the folder.
    """
    sig = inspect.signature(fn)

    @functools.wraps(fn)
    def wrapper(first, *args, **kwargs):
        if isinstance(first, SparkSession):
            root, *rest = args
            return fn(Tables(first, root), *rest, **kwargs)
        return fn(first, *args, **kwargs)

    wrapper.__signature__ = sig
    return wrapper


def revenue_of(amount: Column | str = "amount") -> Column:
    """sum(qty * unit_price) with a null price adding 0, as decimal(38,4)."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.sum(F.coalesce(a, F.lit(0))).cast(T.DecimalType(38, 4))
