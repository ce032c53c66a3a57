"""Structured Streaming jobs: the invoice gate, live top products, monthly
admission limits, the stock ledger and the customer change audit."""
