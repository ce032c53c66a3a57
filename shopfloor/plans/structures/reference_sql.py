"""Reference SQL for the hierarchy, bill-of-materials and stock-position jobs
(DuckDB dialect over the raw tables), used by the tests."""

from shopfloor.plans.reference_views import REPORTING_VIEWS, ROLLED_VIEWS, SALES_VIEWS

WAREHOUSE_OCCUPANCY_SQL = SALES_VIEWS + """
SELECT product_id, warehouse_id,
       CASE WHEN max_qty IS NULL OR max_qty = 0 OR coalesce(qty, 0) >= max_qty THEN 'full' ELSE 'partial' END AS status,
       CASE WHEN max_qty IS NULL OR max_qty = 0 OR coalesce(qty, 0) >= max_qty THEN NULL
            ELSE CAST(coalesce(qty, 0) AS DOUBLE) / CAST(max_qty AS DOUBLE) * 100 END AS occupancy_pct
FROM stk
"""

STOCK_AS_OF_SQL = SALES_VIEWS + """
, st AS (SELECT product_id, sum(qty) AS q FROM stk GROUP BY 1),
so AS (SELECT product_id, sum(qty) AS q FROM sales WHERE invoice_date >= DATE '2012-01-01' GROUP BY 1)
SELECT p.product_id, CAST(coalesce(st.q, 0) + coalesce(so.q, 0) AS DECIMAL(22,2)) AS stock_as_of
FROM prod p LEFT JOIN st USING (product_id) LEFT JOIN so USING (product_id)
"""

LONGEST_SALES_STREAK_SQL = SALES_VIEWS + """
, days AS (SELECT DISTINCT product_id, invoice_date AS d FROM sales WHERE invoice_date >= DATE '2009-01-01'),
runs AS (SELECT product_id, d - CAST(row_number() OVER (PARTITION BY product_id ORDER BY d) AS INTEGER) AS grp, d FROM days),
lens AS (SELECT product_id, grp, count(*) AS n, min(d) AS start FROM runs GROUP BY 1, 2),
best AS (SELECT product_id, n, start FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY n DESC, start) AS rn FROM lens) WHERE rn = 1)
SELECT p.product_id, CAST(coalesce(best.n, 0) AS INTEGER) AS streak, best.start AS streak_start
FROM prod p LEFT JOIN best USING (product_id)
"""

NEW_PRODUCT_COMMISSION_SQL = SALES_VIEWS + """
, net AS (SELECT seller_id, sum(total - tax) AS net FROM inv
          WHERE year(invoice_date) = 2012 AND month(invoice_date) = 12 AND seller_id IS NOT NULL GROUP BY 1),
launch AS (SELECT product_id FROM sales GROUP BY 1
           HAVING year(min(invoice_date)) * 12 + month(min(invoice_date)) BETWEEN 2012 * 12 + 12 - 4 AND 2012 * 12 + 12),
nr AS (SELECT seller_id, sum(coalesce(amount, 0)) AS r FROM sales
       WHERE year(invoice_date) = 2012 AND month(invoice_date) = 12 AND seller_id IS NOT NULL
         AND product_id IN (SELECT product_id FROM launch) GROUP BY 1),
bonus AS (SELECT seller_id FROM nr ORDER BY r DESC, seller_id DESC LIMIT 1)
SELECT seller_id, CAST(net AS DECIMAL(38,2)) AS net,
       CAST(net * CASE WHEN seller_id IN (SELECT seller_id FROM bonus) THEN 0.08 ELSE 0.05 END AS DECIMAL(38,4)) AS commission
FROM net
"""

SUBORDINATE_COUNTS_SQL = SALES_VIEWS + REPORTING_VIEWS + """
, n AS (SELECT employee_id, count(*) AS n FROM subs GROUP BY 1)
SELECT emp.employee_id, CAST(coalesce(n.n, 0) AS BIGINT) AS subordinates FROM emp LEFT JOIN n USING (employee_id)
"""

SUBORDINATE_PAYROLL_SQL = SALES_VIEWS + REPORTING_VIEWS + """
, pay AS (SELECT subs.employee_id, sum(x.salary) AS s FROM subs JOIN emp x ON x.employee_id = subs.subordinate_id GROUP BY 1)
SELECT emp.employee_id, CAST(coalesce(pay.s, 0) AS DECIMAL(38,2)) AS payroll FROM emp LEFT JOIN pay USING (employee_id)
"""

BUNDLE_ROLLUP_PRICE_SQL = SALES_VIEWS + ROLLED_VIEWS + """
SELECT p.product_id, rolled.rolled_price FROM prod p JOIN rolled USING (product_id)
"""

BOM_CYCLES_SQL = SALES_VIEWS + ROLLED_VIEWS + """
SELECT n AS product_id FROM cyc
"""

BUNDLE_PRICE_DIFFERENCES_SQL = SALES_VIEWS + ROLLED_VIEWS + """
, cc AS (SELECT parent_id AS product_id, count(DISTINCT component_id) AS n FROM bm GROUP BY 1),
bp AS (SELECT DISTINCT product_id, unit_price FROM sales
       WHERE unit_price IS NOT NULL AND product_id IN (SELECT product_id FROM bundles))
SELECT bp.product_id, rtrim(p.product_name) AS product_name, CAST(coalesce(cc.n, 0) AS BIGINT) AS component_count,
       rolled.rolled_price, bp.unit_price AS billed_price
FROM bp JOIN rolled USING (product_id) LEFT JOIN prod p USING (product_id) LEFT JOIN cc USING (product_id)
WHERE rolled.rolled_price IS NOT NULL AND bp.unit_price <> rolled.rolled_price
"""

NESTED_BUNDLE_SUMMARY_SQL = SALES_VIEWS + """
, paths AS (SELECT DISTINCT a.parent_id, a.component_id AS child_id, b.component_id AS grandchild_id
            FROM bm a JOIN bm b ON b.parent_id = a.component_id),
cc AS (SELECT parent_id, count(DISTINCT component_id) AS n FROM bm GROUP BY 1),
gp AS (SELECT component_id, count(DISTINCT parent_id) AS n FROM bm GROUP BY 1),
pu AS (SELECT product_id, sum(qty) AS u FROM sales GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY paths.parent_id, child_id, grandchild_id) AS INTEGER) AS row_number,
       paths.parent_id, child_id, grandchild_id, rtrim(p.product_name) AS parent_name,
       CAST(cc.n AS BIGINT) AS parent_components, CAST(gp.n AS BIGINT) AS grandchild_parents,
       CAST(coalesce(pu.u, 0) AS DECIMAL(22,2)) AS parent_units
FROM paths LEFT JOIN prod p ON p.product_id = paths.parent_id LEFT JOIN cc ON cc.parent_id = paths.parent_id
LEFT JOIN gp ON gp.component_id = paths.grandchild_id LEFT JOIN pu ON pu.product_id = paths.parent_id
"""

CUSTOMER_HISTORY_SQL = """
WITH changes AS (
  SELECT DISTINCT statement_id, op, changed_at, rtrim(customer_id) AS customer_id, before, after FROM customer_changes
),
applied AS (
  SELECT * FROM changes
  WHERE statement_id IN (SELECT statement_id FROM changes GROUP BY 1 HAVING count(DISTINCT customer_id) = 1)
),
ordered AS (
  SELECT *, lead(changed_at) OVER w AS next, row_number() OVER w AS number
  FROM applied WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at, statement_id)
),
versions AS (
  SELECT customer_id, NULL AS valid_from, changed_at AS valid_to, before AS state FROM ordered WHERE number = 1 AND before IS NOT NULL
  UNION ALL
  SELECT customer_id, changed_at, next, after FROM ordered WHERE op <> 'delete' AND (next IS NULL OR next > changed_at)
)
SELECT customer_id, valid_from, valid_to, state.customer_name, state.phone, state.address, state.credit_limit, state.seller_id FROM versions
UNION ALL
SELECT DISTINCT rtrim(customer_id), NULL, NULL, customer_name, phone, address, credit_limit, seller_id
FROM customers WHERE rtrim(customer_id) NOT IN (SELECT customer_id FROM applied)
"""
