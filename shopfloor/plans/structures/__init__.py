"""Hierarchy, bill-of-materials and stock-position jobs computed for every key in one plan."""
