"""Reading the sales database tables with their declared schemas."""

from shopfloor.sources.tables import (
    CODE_COLUMNS,
    CUSTOMER_STATE,
    FIXED_TABLES,
    INVOICE_KEY,
    SCHEMAS,
    Tables,
    clean_codes,
    load_tables,
    read_table,
    revenue_of,
    table_operator,
)

__all__ = [
    "CODE_COLUMNS",
    "CUSTOMER_STATE",
    "FIXED_TABLES",
    "INVOICE_KEY",
    "SCHEMAS",
    "Tables",
    "clean_codes",
    "load_tables",
    "read_table",
    "revenue_of",
    "table_operator",
]
