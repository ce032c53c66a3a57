"""Column expressions: periods, keys, money types and safe ratios."""

from shopfloor.functions.columns import (
    AMOUNT,
    BILLED,
    UNITS,
    billed_of,
    in_year,
    in_years,
    key_text,
    mean_of,
    month_index,
    period,
    ratio,
    trimmed,
    units_of,
    zero_if_null,
)

__all__ = [
    "AMOUNT",
    "BILLED",
    "UNITS",
    "billed_of",
    "in_year",
    "in_years",
    "key_text",
    "mean_of",
    "month_index",
    "period",
    "ratio",
    "trimmed",
    "units_of",
    "zero_if_null",
]
