"""SQL views over the raw tables, shared by the reference queries.

Each reference query is an independent restatement of a job in plain SQL
(DuckDB dialect) over the raw tables registered under their own names; tests
run both and compare.  These views state the shared definitions once: codes
without trailing blanks, invoices and lines without exact repeats, sales as
the lines whose invoice exists, and ``ik`` as the invoice key in one column.
"""

SALES_VIEWS = """
WITH RECURSIVE
inv AS (
    SELECT DISTINCT rtrim(invoice_type) AS invoice_type, rtrim(branch) AS branch,
           rtrim(invoice_number) AS invoice_number, invoice_date, rtrim(customer_id) AS customer_id,
           seller_id, total, tax, loaded_at,
           rtrim(invoice_type) || '|' || rtrim(branch) || '|' || rtrim(invoice_number) AS ik
    FROM invoices
),
lin AS (
    SELECT DISTINCT rtrim(invoice_type) AS invoice_type, rtrim(branch) AS branch,
           rtrim(invoice_number) AS invoice_number, rtrim(product_id) AS product_id, qty, unit_price
    FROM invoice_lines
),
sales AS (
    SELECT l.invoice_type, l.branch, l.invoice_number, i.ik, i.invoice_date, i.customer_id, i.seller_id,
           l.product_id, l.qty, l.unit_price, l.qty * l.unit_price AS amount
    FROM lin l JOIN inv i ON i.invoice_type = l.invoice_type AND i.branch = l.branch
                          AND i.invoice_number = l.invoice_number
),
prod AS (
    SELECT rtrim(product_id) AS product_id, product_name, price, rtrim(category_id) AS category_id,
           rtrim(family_id) AS family_id, packaging_id
    FROM products
),
stk AS (
    SELECT DISTINCT ON (rtrim(product_id), rtrim(warehouse_id))
           rtrim(product_id) AS product_id, rtrim(warehouse_id) AS warehouse_id, qty, reorder_point, max_qty
    FROM stock
),
bm AS (
    SELECT DISTINCT ON (rtrim(parent_id), rtrim(component_id))
           rtrim(parent_id) AS parent_id, rtrim(component_id) AS component_id, qty
    FROM bom
),
bundles AS (SELECT DISTINCT parent_id AS product_id FROM bm),
ly AS (SELECT max(year(invoice_date)) AS y FROM inv)
"""

# Continues SALES_VIEWS: bill-of-materials reachability, the products on or
# above a cycle, every path from a bundle down to a simple product with the
# quantities multiplied along it, and the rolled-up price of every product.
ROLLED_VIEWS = """
, reach(a, d) AS (SELECT parent_id, component_id FROM bm
                  UNION SELECT reach.a, bm.component_id FROM reach JOIN bm ON bm.parent_id = reach.d),
cyc AS (SELECT DISTINCT a AS n FROM reach WHERE a = d),
bad AS (SELECT n FROM cyc UNION SELECT a FROM reach WHERE d IN (SELECT n FROM cyc)),
ok AS (SELECT * FROM bm WHERE parent_id NOT IN (SELECT n FROM bad)),
paths(root, node, f) AS (SELECT parent_id, component_id, CAST(qty AS DECIMAL(38,6)) FROM ok
                         UNION ALL
                         SELECT paths.root, ok.component_id, CAST(paths.f * ok.qty AS DECIMAL(38,6))
                         FROM paths JOIN ok ON ok.parent_id = paths.node),
leafsum AS (SELECT root, sum(paths.f * coalesce(pr.price, 0)) AS v FROM paths LEFT JOIN prod pr ON pr.product_id = paths.node
            WHERE paths.node NOT IN (SELECT product_id FROM bundles) GROUP BY root),
nodes AS (SELECT product_id FROM prod UNION SELECT product_id FROM bundles),
rolled AS (SELECT n.product_id,
                  CAST(CASE WHEN n.product_id IN (SELECT n FROM bad) THEN NULL
                            WHEN n.product_id IN (SELECT product_id FROM bundles) THEN (SELECT v FROM leafsum WHERE root = n.product_id)
                            ELSE p.price END AS DECIMAL(38,4)) AS rolled_price
           FROM nodes n LEFT JOIN prod p ON p.product_id = n.product_id)
"""

# Continues SALES_VIEWS: the reporting tree as (ancestor, descendant) pairs at any depth.
REPORTING_VIEWS = """
, emp AS (SELECT employee_id, boss_id, salary, hire_date FROM employees),
edges AS (SELECT boss_id AS a, employee_id AS d FROM emp WHERE boss_id IN (SELECT employee_id FROM emp)),
below(a, d) AS (SELECT a, d FROM edges UNION SELECT below.a, edges.d FROM below JOIN edges ON edges.a = below.d),
subs AS (SELECT DISTINCT a AS employee_id, d AS subordinate_id FROM below WHERE a <> d)
"""
