"""Business rules: batch checks returning violations, and logs of invoices and customer changes."""
