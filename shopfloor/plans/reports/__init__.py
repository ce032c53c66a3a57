"""Sales, stock and staff reports."""
