"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNITS = T.DecimalType(22, 2)
AMOUNT = T.DecimalType(38, 4)
BILLED = T.DecimalType(38, 2)


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_start(year: int | Column) -> Column:
    """January 1 of ``year`` (a Python int or a Column, such as a scalar subquery)."""
    if isinstance(year, Column):
        return F.make_date(year, F.lit(1), F.lit(1))
    return F.lit(dt.date(year, 1, 1))


def in_year(date_col: Column | str, year: int | Column) -> Column:
    """``year(date) = year`` written as a half-open range so Parquet can prune it."""
    d = col(date_col)
    return (d >= year_start(year)) & (d < year_start(year + 1))


def in_years(date_col: Column | str, first: int, last: int) -> Column:
    d = col(date_col)
    return (d >= F.lit(dt.date(first, 1, 1))) & (d < F.lit(dt.date(last + 1, 1, 1)))


def month_index(date_col: Column | str) -> Column:
    """Months since year 0: differences count calendar-month boundaries.

    January 31 to February 1 is one month apart, as in SQL Server's
    ``DATEDIFF(MONTH, a, b)``; Spark's ``timestampdiff`` would say zero.
    """
    d = col(date_col)
    return F.year(d) * 12 + F.month(d) - 1


def period(date_col: Column | str) -> Column:
    """``yyyymm`` as an integer."""
    d = col(date_col)
    return F.year(d) * 100 + F.month(d)


def key_text(*cols: Column | str) -> Column:
    """Entity key: the key columns joined with '|'."""
    return F.concat_ws("|", *[col(c).cast("string") for c in cols])


def units_of(qty: Column | str = "qty") -> Column:
    return F.sum(col(qty)).cast(UNITS)


def billed_of(total: Column | str = "total") -> Column:
    return F.sum(col(total)).cast(BILLED)


def zero_if_null(c: Column | str, dtype: T.DataType | None = None) -> Column:
    out = F.coalesce(col(c), F.lit(0))
    return out.cast(dtype) if dtype is not None else out


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, null when den is 0 or null (ANSI-safe)."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def trimmed(c: Column | str) -> Column:
    return F.rtrim(col(c))


def mean_of(c: Column | str) -> Column:
    """Mean of the non-null values as a double: the exact decimal sum converted
    once, divided by the count (null when there is none).  Every engine that
    converts the same exact sum gets the same double."""
    x = col(c)
    return F.try_divide(F.sum(x).cast("double"), F.count(x).cast("double"))
