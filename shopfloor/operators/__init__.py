"""Reusable relational operators: winners, running totals, graphs, allocation, baskets."""
