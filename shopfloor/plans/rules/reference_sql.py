"""Reference SQL for the business rules and logs (DuckDB dialect over the
raw tables), used by the tests.  Observed and allowed values are rendered the
same way as the Spark rules render them."""

from shopfloor.plans.reference_views import REPORTING_VIEWS, ROLLED_VIEWS, SALES_VIEWS

RULE_ACYCLIC_BOM_SQL = SALES_VIEWS + ROLLED_VIEWS + """
SELECT 'rule_acyclic_bom' AS rule, b.parent_id || '|' || b.component_id AS entity_key, 'reject' AS severity,
       'component reaches parent' AS observed, 'no cycle' AS allowed
FROM bm b WHERE b.parent_id = b.component_id
   OR EXISTS (SELECT 1 FROM reach r WHERE r.a = b.component_id AND r.d = b.parent_id)
"""

RULE_BOSS_SALARY_SQL = SALES_VIEWS + REPORTING_VIEWS + """
, pay AS (SELECT subs.employee_id, sum(x.salary) AS p FROM subs JOIN emp x ON x.employee_id = subs.subordinate_id GROUP BY 1)
SELECT 'rule_boss_salary' AS rule, CAST(e.employee_id AS VARCHAR) AS entity_key, 'reject' AS severity,
       CAST(e.salary AS VARCHAR) AS observed,
       CAST(CAST(pay.p * CAST(0.2 AS DECIMAL(10,4)) AS DECIMAL(38,2)) AS VARCHAR) AS allowed
FROM emp e JOIN pay USING (employee_id)
WHERE e.employee_id IN (SELECT a FROM edges) AND e.salary > pay.p * CAST(0.2 AS DECIMAL(10,4))
"""

RULE_BOSS_TENURE_AND_SPAN_SQL = SALES_VIEWS + REPORTING_VIEWS + """
, n AS (SELECT employee_id, count(*) AS n FROM subs GROUP BY 1),
staff AS (SELECT count(*) AS s FROM emp),
b AS (SELECT e.employee_id, 2013 - year(e.hire_date) AS tenure, coalesce(n.n, 0) AS subs
      FROM emp e LEFT JOIN n USING (employee_id)
      WHERE e.boss_id IS NOT NULL AND e.employee_id IN (SELECT a FROM edges))
SELECT 'rule_boss_tenure_and_span' AS rule, CAST(employee_id AS VARCHAR) AS entity_key, 'reject' AS severity,
       'tenure=' || CAST(tenure AS VARCHAR) || ' subordinates=' || CAST(subs AS VARCHAR) AS observed,
       'tenure>=5 subordinates<=' || CAST(CAST(CAST(0.5 AS DECIMAL(10,4)) * staff.s AS DECIMAL(20,2)) AS VARCHAR) AS allowed
FROM b CROSS JOIN staff WHERE tenure < 5 OR subs > 0.5 * staff.s
"""

RULE_BUNDLE_PRICE_FLOOR_SQL = SALES_VIEWS + ROLLED_VIEWS + """
, lo AS (SELECT invoice_type, branch, invoice_number, product_id, min(unit_price) AS p FROM sales
         WHERE unit_price IS NOT NULL AND product_id IN (SELECT product_id FROM bundles) GROUP BY 1, 2, 3, 4)
SELECT 'rule_bundle_price_floor' AS rule,
       lo.invoice_type || '|' || lo.branch || '|' || lo.invoice_number || '|' || lo.product_id AS entity_key,
       CASE WHEN lo.p < rolled.rolled_price * CAST(0.5 AS DECIMAL(10,4)) THEN 'reject' ELSE 'warn' END AS severity,
       CAST(lo.p AS VARCHAR) AS observed, CAST(rolled.rolled_price AS VARCHAR) AS allowed
FROM lo JOIN rolled USING (product_id) WHERE rolled.rolled_price IS NOT NULL AND lo.p < rolled.rolled_price
"""

RULE_STOCK_BOUNDS_SQL = SALES_VIEWS + """
SELECT 'rule_stock_bounds' AS rule, product_id || '|' || warehouse_id AS entity_key, 'reject' AS severity,
       CAST(qty AS VARCHAR) AS observed,
       coalesce(CAST(reorder_point AS VARCHAR), '') || '..' || coalesce(CAST(max_qty AS VARCHAR), '') AS allowed
FROM stk WHERE qty IS NOT NULL AND (coalesce(qty < reorder_point, false) OR coalesce(qty > max_qty, false))
"""

RULE_MONTHLY_CREDIT_SQL = SALES_VIEWS + """
, run AS (SELECT ik, customer_id,
                 sum(total) OVER (PARTITION BY customer_id, year(invoice_date), month(invoice_date)
                                  ORDER BY invoice_date, invoice_type, branch, invoice_number
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS billed
          FROM inv),
lim AS (SELECT rtrim(customer_id) AS customer_id, credit_limit FROM customers)
SELECT 'rule_monthly_credit' AS rule, run.ik AS entity_key, 'reject' AS severity, CAST(run.billed AS VARCHAR) AS observed,
       CAST(CAST(coalesce(lim.credit_limit, 0) AS DECIMAL(12,2)) AS VARCHAR) AS allowed
FROM run LEFT JOIN lim USING (customer_id) WHERE run.billed > coalesce(lim.credit_limit, 0)
"""

RULE_MONTHLY_UNITS_SQL = SALES_VIEWS + """
, ip AS (SELECT ik, invoice_type, branch, invoice_number, invoice_date, customer_id, product_id, sum(qty) AS q
         FROM sales GROUP BY 1, 2, 3, 4, 5, 6, 7),
run AS (SELECT ik, sum(q) OVER (PARTITION BY customer_id, product_id, year(invoice_date), month(invoice_date)
                                ORDER BY invoice_date, invoice_type, branch, invoice_number
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS u FROM ip)
SELECT 'rule_monthly_units' AS rule, ik AS entity_key, 'reject' AS severity, CAST(max(u) AS VARCHAR) AS observed,
       '100' AS allowed
FROM run WHERE u > 100 GROUP BY ik
"""

RULE_SINGLE_FAMILY_SQL = SALES_VIEWS + """
SELECT 'rule_single_family' AS rule, s.ik AS entity_key, 'reject' AS severity,
       CAST(count(DISTINCT p.family_id) AS VARCHAR) AS observed, '1' AS allowed
FROM sales s JOIN prod p USING (product_id) GROUP BY s.ik HAVING count(DISTINCT p.family_id) > 1
"""

RULE_MAX_BUNDLES_SQL = SALES_VIEWS + """
SELECT 'rule_max_bundles' AS rule, ik AS entity_key, 'reject' AS severity,
       CAST(count(DISTINCT product_id) AS VARCHAR) AS observed, '2' AS allowed
FROM sales WHERE product_id IN (SELECT product_id FROM bundles) GROUP BY ik HAVING count(DISTINCT product_id) > 2
"""

RULE_NO_COMPONENTS_SQL = SALES_VIEWS + """
SELECT 'rule_no_components' AS rule, ik AS entity_key, 'reject' AS severity,
       CAST(count(DISTINCT product_id) AS VARCHAR) AS observed, '0' AS allowed
FROM sales WHERE product_id IN (SELECT component_id FROM bm) GROUP BY ik
"""

RULE_SINGLE_PARENT_COMPONENTS_SQL = SALES_VIEWS + """
SELECT 'rule_single_parent_components' AS rule, s.ik AS entity_key, 'reject' AS severity,
       CAST(count(DISTINCT b.parent_id) AS VARCHAR) AS observed, '1' AS allowed
FROM sales s JOIN bm b ON b.component_id = s.product_id GROUP BY s.ik HAVING count(DISTINCT b.parent_id) > 1
"""

RULE_PRICE_DRIFT_SQL = SALES_VIEWS + """
, pr AS (SELECT *, year(invoice_date) * 12 + month(invoice_date) AS mi FROM sales WHERE unit_price IS NOT NULL),
mm AS (SELECT product_id, mi, sum(unit_price) AS s, count(*) AS n FROM pr GROUP BY 1, 2),
chk AS (SELECT pr.*, m1.s AS s1, m1.n AS n1, m12.s AS s12, m12.n AS n12 FROM pr
        LEFT JOIN mm m1 ON m1.product_id = pr.product_id AND m1.mi = pr.mi - 1
        LEFT JOIN mm m12 ON m12.product_id = pr.product_id AND m12.mi = pr.mi - 12)
SELECT 'rule_price_drift' AS rule, ik || '|' || product_id AS entity_key, 'reject' AS severity,
       CAST(min(unit_price) AS VARCHAR) AS observed,
       '0 to 0.05 above last month''s mean, at most 0.5 above the mean 12 months back' AS allowed
FROM chk
WHERE coalesce(unit_price * n1 < s1 OR unit_price * n1 > s1 * 1.05, false) OR coalesce(unit_price * n12 > s12 * 1.5, false)
GROUP BY ik, product_id
"""

RULE_BUNDLE_SAME_CATEGORY_SQL = SALES_VIEWS + """
SELECT 'rule_bundle_same_category' AS rule, b.parent_id || '|' || b.component_id AS entity_key, 'reject' AS severity,
       pc.category_id AS observed, pp.category_id AS allowed
FROM bm b JOIN prod pp ON pp.product_id = b.parent_id JOIN prod pc ON pc.product_id = b.component_id
WHERE pp.category_id <> pc.category_id
"""

RULE_USUAL_SELLER_SQL = SALES_VIEWS + """
, cs AS (SELECT customer_id, seller_id, count(*) AS n FROM inv WHERE seller_id IS NOT NULL GROUP BY 1, 2),
us AS (SELECT customer_id, seller_id AS usual FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, seller_id) AS rn FROM cs) WHERE rn = 1)
SELECT 'rule_usual_seller' AS rule, i.ik AS entity_key, 'reject' AS severity, CAST(i.seller_id AS VARCHAR) AS observed,
       CAST(us.usual AS VARCHAR) AS allowed
FROM inv i JOIN us USING (customer_id) WHERE i.seller_id IS NOT NULL AND i.seller_id <> us.usual
"""

RULE_SELLER_EXISTS_SQL = SALES_VIEWS + """
SELECT 'rule_seller_exists' AS rule, ik AS entity_key, 'reject' AS severity, CAST(seller_id AS VARCHAR) AS observed,
       'known employee' AS allowed
FROM inv WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT employee_id FROM employees)
"""

BATCH_RULE_SQL = [
    RULE_ACYCLIC_BOM_SQL,
    RULE_BOSS_SALARY_SQL,
    RULE_BOSS_TENURE_AND_SPAN_SQL,
    RULE_BUNDLE_PRICE_FLOOR_SQL,
    RULE_STOCK_BOUNDS_SQL,
    RULE_MONTHLY_CREDIT_SQL,
    RULE_MONTHLY_UNITS_SQL,
    RULE_SINGLE_FAMILY_SQL,
    RULE_MAX_BUNDLES_SQL,
    RULE_NO_COMPONENTS_SQL,
    RULE_SINGLE_PARENT_COMPONENTS_SQL,
    RULE_PRICE_DRIFT_SQL,
    RULE_BUNDLE_SAME_CATEGORY_SQL,
    RULE_USUAL_SELLER_SQL,
    RULE_SELLER_EXISTS_SQL,
]

AUDIT_BUSINESS_RULES_SQL = "\nUNION ALL\n".join(f"SELECT * FROM ({q})" for q in BATCH_RULE_SQL)

INVOICE_VALIDATION_LOG_SQL = SALES_VIEWS + """
, r AS (SELECT ik, sum(coalesce(amount, 0)) AS r FROM sales GROUP BY 1),
c AS (SELECT i.invoice_type, i.branch, i.invoice_number,
             CASE WHEN abs(i.total - coalesce(r.r, 0)) > 0.01 THEN 'total_mismatch'
                  WHEN i.invoice_date < DATE '2012-01-01' THEN 'backdated' END AS reason
      FROM inv i LEFT JOIN r USING (ik))
SELECT invoice_type, branch, invoice_number, CASE WHEN reason IS NULL THEN 'valid' ELSE 'invalid' END AS status, reason FROM c
"""

CUSTOMER_AUDIT_LOG_SQL = """
WITH ch AS (SELECT DISTINCT statement_id, op, changed_at, rtrim(customer_id) AS customer_id, before, after FROM customer_changes),
st AS (SELECT statement_id, count(DISTINCT customer_id) AS n FROM ch GROUP BY 1)
SELECT ch.statement_id, ch.customer_id, ch.op, ch.changed_at,
       CASE WHEN st.n > 1 THEN 'rejected' ELSE 'applied' END AS status,
       ch.before.customer_name AS old_name, ch.after.customer_name AS new_name,
       ch.before.credit_limit AS old_credit_limit, ch.after.credit_limit AS new_credit_limit,
       ch.before.seller_id AS old_seller_id, ch.after.seller_id AS new_seller_id
FROM ch JOIN st USING (statement_id)
"""

COUPON_ELIGIBILITY_SQL = SALES_VIEWS + """
SELECT DISTINCT s.invoice_type, s.branch, s.invoice_number, s.customer_id
FROM sales s JOIN prod p USING (product_id)
WHERE p.category_id IN ('0001', '0002')
  AND s.customer_id IN (SELECT rtrim(customer_id) FROM customers WHERE credit_limit < 15000)
"""

# New invoices get the verdict of the audit over everything.
CHECK_NEW_INVOICES_SQL = f"""
WITH found AS ({AUDIT_BUSINESS_RULES_SQL}),
broken AS (
  SELECT array_to_string(string_split(entity_key, '|')[1:3], '|') AS k,
         list_sort(list(DISTINCT rule)) AS broken, bool_or(severity = 'reject') AS rejected
  FROM found
  WHERE rule NOT IN ('rule_acyclic_bom', 'rule_boss_salary', 'rule_boss_tenure_and_span', 'rule_stock_bounds', 'rule_bundle_same_category')
  GROUP BY 1
),
arrived AS (
  SELECT DISTINCT rtrim(invoice_type) AS invoice_type, rtrim(branch) AS branch, rtrim(invoice_number) AS invoice_number
  FROM invoices WHERE loaded_at >= TIMESTAMPTZ '2012-12-01 00:00:00+00'
)
SELECT invoice_type, branch, invoice_number,
       CASE WHEN rejected THEN 'rejected' WHEN broken IS NOT NULL THEN 'warned' ELSE 'accepted' END AS status,
       coalesce(broken, []::VARCHAR[]) AS broken
FROM arrived LEFT JOIN broken ON k = invoice_type || '|' || branch || '|' || invoice_number
"""
