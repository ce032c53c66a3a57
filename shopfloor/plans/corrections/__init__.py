"""Bulk corrections: jobs returning the new state of a table, never changing their input."""
