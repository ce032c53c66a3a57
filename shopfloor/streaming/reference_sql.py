"""Reference SQL for the streaming jobs whose final result SQL can state
(DuckDB dialect over the raw tables): the gate, the live top products and the
customer audit must end where the batch definitions end, whatever the batch
split.  The admission limits and the stock ledger are order-dependent folds
and are checked against plain Python replays instead."""

from shopfloor.plans.corrections.reference_sql import TOP_PRODUCTS_BY_YEAR_SQL
from shopfloor.plans.reference_views import SALES_VIEWS
from shopfloor.plans.rules.reference_sql import CUSTOMER_AUDIT_LOG_SQL

STREAM_RULE_GATE_SQL = SALES_VIEWS + """
, li AS (SELECT l.invoice_type, l.branch, l.invoice_number, count(*) AS n,
                count(*) FILTER (WHERE p.product_id IS NULL) AS unk, count(DISTINCT p.family_id) AS fams
         FROM lin l LEFT JOIN prod p USING (product_id) GROUP BY 1, 2, 3)
SELECT i.invoice_type, i.branch, i.invoice_number,
       CASE WHEN li.n IS NULL OR li.unk > 0 OR li.fams > 1 THEN 'quarantined' ELSE 'accepted' END AS status,
       CASE WHEN li.n IS NULL THEN 'no_lines' WHEN li.unk > 0 THEN 'unknown_product'
            WHEN li.fams > 1 THEN 'multiple_families' END AS reason
FROM inv i LEFT JOIN li ON li.invoice_type = i.invoice_type AND li.branch = i.branch AND li.invoice_number = i.invoice_number
"""

STREAM_TOP_PRODUCTS_SQL = TOP_PRODUCTS_BY_YEAR_SQL

STREAM_CUSTOMER_AUDIT_SQL = CUSTOMER_AUDIT_LOG_SQL

STOCK_LEDGER_UNMET_DEMAND_SQL = """
WITH inv AS (
  SELECT DISTINCT rtrim(invoice_type) AS t, rtrim(branch) AS b, rtrim(invoice_number) AS n, loaded_at FROM invoices
),
lines AS (
  SELECT DISTINCT rtrim(invoice_type) AS t, rtrim(branch) AS b, rtrim(invoice_number) AS n, rtrim(product_id) AS product_id, qty, unit_price
  FROM invoice_lines WHERE qty > 0
)
SELECT product_id, sum(qty)::DECIMAL(22,2) AS units, count(*) AS lines, min(loaded_at) AS first_loaded_at
FROM lines JOIN inv USING (t, b, n)
WHERE product_id NOT IN (SELECT rtrim(product_id) FROM stock)
GROUP BY product_id
"""
