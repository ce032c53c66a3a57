"""Reference SQL for the corrections whose result SQL can state (DuckDB
dialect over the raw tables), used by the tests.  Corrections that are
sequential by nature (greedy assignment, repeated composition) are checked
against plain Python replays instead."""

from shopfloor.plans.reference_views import ROLLED_VIEWS, SALES_VIEWS

BUILD_SALES_SNAPSHOT_SQL = SALES_VIEWS + """
SELECT invoice_type, branch, invoice_number, invoice_date, customer_id, seller_id, product_id, qty, unit_price,
       CAST(amount AS DECIMAL(25,4)) AS amount
FROM sales
"""

TOP_PRODUCTS_BY_YEAR_SQL = SALES_VIEWS + """
, pu AS (SELECT year(invoice_date) AS y, product_id, sum(qty) AS u FROM sales GROUP BY 1, 2),
rk AS (SELECT *, row_number() OVER (PARTITION BY y ORDER BY u DESC, product_id) AS rn FROM pu)
SELECT CAST(y AS INTEGER) AS year, CAST(rn AS INTEGER) AS rank, product_id, CAST(u AS DECIMAL(22,2)) AS units
FROM rk WHERE rn <= 10
"""

REPAIR_SINGLE_ROOT_SQL = """
WITH root AS (SELECT employee_id FROM employees WHERE boss_id IS NULL ORDER BY salary DESC, hire_date, employee_id LIMIT 1)
SELECT employee_id,
       CASE WHEN boss_id IS NULL AND employee_id <> (SELECT employee_id FROM root) THEN (SELECT employee_id FROM root)
            ELSE boss_id END AS boss_id
FROM employees
"""

ANNUAL_COMMISSION_UPDATE_SQL = SALES_VIEWS + """
, b AS (SELECT seller_id, sum(total) AS b FROM inv
        WHERE year(invoice_date) = (SELECT y FROM ly) AND seller_id IS NOT NULL GROUP BY 1),
e AS (SELECT e.employee_id, b.b FROM employees e LEFT JOIN b ON b.seller_id = e.employee_id),
top AS (SELECT employee_id FROM e WHERE b IS NOT NULL ORDER BY b DESC, employee_id LIMIT 1)
SELECT employee_id, CAST(coalesce(b, 0) AS DECIMAL(38,2)) AS commission,
       coalesce(employee_id IN (SELECT employee_id FROM top), false) AS is_top
FROM e
"""

MONTHLY_COMMISSION_UPDATE_SQL = SALES_VIEWS + """
, mi AS (SELECT seller_id, sum(total) AS b FROM inv
         WHERE year(invoice_date) = 2012 AND month(invoice_date) = 12 AND seller_id IS NOT NULL GROUP BY 1),
mp AS (SELECT seller_id, count(DISTINCT product_id) AS n FROM sales
       WHERE year(invoice_date) = 2012 AND month(invoice_date) = 12 GROUP BY 1)
SELECT e.employee_id,
       CAST(CASE WHEN mi.b IS NULL THEN e.commission WHEN coalesce(mp.n, 0) >= 50 THEN mi.b * 0.08 ELSE mi.b * 0.05 END
            AS DECIMAL(38,4)) AS commission
FROM employees e LEFT JOIN mi ON mi.seller_id = e.employee_id LEFT JOIN mp ON mp.seller_id = e.employee_id
"""

REASSIGN_CUSTOMER_SELLERS_SQL = SALES_VIEWS + """
, ci AS (SELECT customer_id, seller_id, count(*) AS n FROM inv WHERE seller_id IS NOT NULL GROUP BY 1, 2),
us AS (SELECT customer_id, seller_id FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, seller_id) AS rn FROM ci) WHERE rn = 1),
best AS (SELECT seller_id FROM inv WHERE seller_id IS NOT NULL GROUP BY 1 ORDER BY sum(total) DESC, seller_id LIMIT 1)
SELECT rtrim(c.customer_id) AS customer_id, coalesce(us.seller_id, (SELECT seller_id FROM best)) AS seller_id
FROM customers c LEFT JOIN us ON us.customer_id = rtrim(c.customer_id)
"""

SPREAD_WAREHOUSE_MANAGERS_SQL = """
WITH el AS (SELECT employee_id, row_number() OVER (ORDER BY employee_id) - 1 AS k FROM employees
            WHERE employee_id NOT IN (SELECT boss_id FROM employees WHERE boss_id IS NOT NULL)
              AND employee_id NOT IN (SELECT seller_id FROM customers WHERE seller_id IS NOT NULL)),
n AS (SELECT count(*) AS n FROM el),
w AS (SELECT rtrim(warehouse_id) AS warehouse_id, manager_id, row_number() OVER (ORDER BY rtrim(warehouse_id)) - 1 AS k FROM warehouses)
SELECT w.warehouse_id, coalesce(el.employee_id, w.manager_id) AS manager_id
FROM w CROSS JOIN n LEFT JOIN el ON n.n > 0 AND el.k = w.k % n.n
"""

DEPLETE_STOCK_SQL = SALES_VIEWS + """
, d AS (SELECT product_id, sum(qty) AS demand FROM sales GROUP BY 1),
r AS (SELECT s.product_id, s.warehouse_id, s.qty, greatest(coalesce(s.qty, 0), 0) AS av, d.demand
      FROM stk s JOIN d USING (product_id)),
o AS (SELECT *, coalesce(sum(av) OVER (PARTITION BY product_id ORDER BY av DESC, warehouse_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
             row_number() OVER (PARTITION BY product_id ORDER BY av DESC, warehouse_id) AS rn,
             count(*) OVER (PARTITION BY product_id) AS cnt
      FROM r)
SELECT product_id, warehouse_id,
       CAST(coalesce(qty, 0) - CASE WHEN rn = cnt THEN greatest(demand - before, 0)
                                    ELSE least(av, greatest(demand - before, 0)) END AS DECIMAL(22,2)) AS qty
FROM o
"""

# The merged price is qty-weighted and rounded half away from zero to cents;
# it is computed on integer cents so that no binary floating point is involved.
EXPLODE_BUNDLE_LINES_SQL = SALES_VIEWS + ROLLED_VIEWS + """
, fac AS (SELECT root, node, sum(f) AS f FROM paths WHERE node NOT IN (SELECT product_id FROM bundles) GROUP BY 1, 2),
kept AS (SELECT invoice_type, branch, invoice_number, product_id, qty, unit_price FROM sales
         WHERE product_id NOT IN (SELECT root FROM fac)),
ex AS (SELECT s.invoice_type, s.branch, s.invoice_number, fac.node AS product_id,
              CAST(s.qty * fac.f AS DECIMAL(22,2)) AS qty, p.price AS unit_price
       FROM sales s JOIN fac ON fac.root = s.product_id LEFT JOIN prod p ON p.product_id = fac.node),
al AS (SELECT * FROM kept UNION ALL SELECT * FROM ex),
g AS (SELECT invoice_type, branch, invoice_number, product_id, sum(qty) AS q,
             CAST(sum(qty * unit_price) * 10000 AS HUGEINT) AS a4,
             CAST(sum(CASE WHEN unit_price IS NOT NULL THEN qty END) * 100 AS HUGEINT) AS q2
      FROM al GROUP BY 1, 2, 3, 4)
SELECT invoice_type, branch, invoice_number, product_id, CAST(q AS DECIMAL(22,2)) AS qty,
       CASE WHEN q2 IS NULL OR q2 = 0 OR a4 IS NULL THEN NULL
            ELSE CAST(CAST(sign(a4) * sign(q2) * ((2 * abs(a4) + abs(q2)) // (2 * abs(q2))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2))
       END AS unit_price
FROM g
"""

UNMET_DEMAND_SQL = SALES_VIEWS + """
SELECT product_id, CAST(sum(qty) AS DECIMAL(22,2)) AS demand FROM sales
WHERE product_id NOT IN (SELECT product_id FROM stk) GROUP BY 1
"""

ORPHAN_INVOICE_LINES_SQL = SALES_VIEWS + """
SELECT * FROM lin l WHERE NOT EXISTS (
    SELECT 1 FROM inv i WHERE i.invoice_type = l.invoice_type AND i.branch = l.branch AND i.invoice_number = l.invoice_number)
"""

INVOICES_WITH_UNKNOWN_PARTIES_SQL = SALES_VIEWS + """
, c AS (SELECT DISTINCT rtrim(customer_id) AS customer_id FROM customers),
e AS (SELECT DISTINCT employee_id FROM employees)
SELECT i.invoice_type, i.branch, i.invoice_number, i.customer_id, i.seller_id,
       i.customer_id NOT IN (SELECT customer_id FROM c) AS unknown_customer,
       (i.seller_id IS NOT NULL AND i.seller_id NOT IN (SELECT employee_id FROM e)) AS unknown_seller
FROM inv i
WHERE i.customer_id NOT IN (SELECT customer_id FROM c) OR (i.seller_id IS NOT NULL AND i.seller_id NOT IN (SELECT employee_id FROM e))
"""

MONTHLY_DELIVERIES_SQL = """
WITH inv AS (
  SELECT DISTINCT rtrim(invoice_type) AS t, rtrim(branch) AS b, rtrim(invoice_number) AS n, invoice_date, total,
         year(timezone('UTC', loaded_at)) * 100 + month(timezone('UTC', loaded_at)) AS delivery
  FROM invoices
),
sold AS (
  SELECT t, b, n, count(*) AS lines, sum(coalesce(qty * unit_price, 0)) AS revenue
  FROM (SELECT DISTINCT rtrim(invoice_type) AS t, rtrim(branch) AS b, rtrim(invoice_number) AS n, rtrim(product_id), qty, unit_price FROM invoice_lines)
  GROUP BY ALL
)
SELECT delivery::INT AS delivery, count(*) AS invoices, coalesce(sum(lines), 0)::BIGINT AS lines, coalesce(sum(revenue), 0) AS revenue,
       count(*) FILTER (abs(total - coalesce(revenue, 0)) > 0.01 OR invoice_date < DATE '2012-01-01') AS invalid,
       min(year(invoice_date) * 100 + month(invoice_date))::INT AS restated_from
FROM inv LEFT JOIN sold USING (t, b, n)
GROUP BY delivery
"""
