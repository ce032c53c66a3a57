"""Reference SQL for the reports: each report restated in plain SQL (DuckDB
dialect) over the raw tables, used by the tests to check the Spark plans."""

from shopfloor.plans.reference_views import SALES_VIEWS


def _top1(source: str, part: str, order: str, pick: str) -> str:
    """Rows of ``source`` ranked first in ``order`` within each ``part`` group."""
    return f"(SELECT {part}, {pick} FROM (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS rn FROM {source}) WHERE rn = 1)"


CATEGORY_LEADERS_SQL = SALES_VIEWS + f"""
, pu AS (SELECT s.product_id, p.category_id, sum(s.qty) AS units, sum(coalesce(s.amount, 0)) AS revenue
         FROM sales s JOIN prod p USING (product_id) GROUP BY 1, 2),
rk AS (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY units DESC, product_id) AS rn FROM pu),
lead AS (SELECT category_id, max(CASE WHEN rn = 1 THEN product_id END) AS p1, max(CASE WHEN rn = 2 THEN product_id END) AS p2
         FROM rk GROUP BY 1),
cat AS (SELECT category_id, sum(revenue) AS revenue, count(*) AS n FROM pu GROUP BY 1),
rc AS (SELECT p.category_id, s.customer_id, sum(s.qty) AS units FROM sales s JOIN prod p USING (product_id)
       WHERE s.invoice_date > (SELECT max(invoice_date) FROM inv) - 30 GROUP BY 1, 2),
tb AS {_top1("rc", "category_id", "units DESC, customer_id", "customer_id")}
SELECT rtrim(c.category_id) AS category_id, CAST(coalesce(cat.revenue, 0) AS DECIMAL(38,4)) AS revenue,
       lead.p1 AS first_product_id, lead.p2 AS second_product_id, tb.customer_id AS top_customer_id,
       CAST(coalesce(cat.n, 0) AS BIGINT) AS distinct_products
FROM categories c LEFT JOIN cat ON cat.category_id = rtrim(c.category_id)
LEFT JOIN lead ON lead.category_id = rtrim(c.category_id) LEFT JOIN tb ON tb.category_id = rtrim(c.category_id)
"""

PRODUCTS_SOLD_IN_YEAR_SQL = SALES_VIEWS + """
SELECT s.product_id, rtrim(max(p.product_name)) AS product_name, CAST(sum(s.qty) AS DECIMAL(22,2)) AS units
FROM sales s LEFT JOIN prod p USING (product_id) WHERE year(s.invoice_date) = 2012 GROUP BY s.product_id
"""

PRODUCTS_GROWING_YOY_SQL = SALES_VIEWS + """
SELECT * FROM (
  SELECT product_id,
         CAST(sum(CASE WHEN year(invoice_date) = 2012 THEN qty ELSE 0 END) AS DECIMAL(22,2)) AS units_year,
         CAST(sum(CASE WHEN year(invoice_date) = 2011 THEN qty ELSE 0 END) AS DECIMAL(22,2)) AS units_prior
  FROM sales GROUP BY product_id)
WHERE units_year > units_prior
"""

PRODUCT_PRICE_SPREAD_SQL = SALES_VIEWS + """
SELECT product_id, max(unit_price) AS max_price, min(unit_price) AS min_price,
       CASE WHEN min(unit_price) = 0 THEN NULL
            ELSE CAST(max(unit_price) - min(unit_price) AS DOUBLE) / CAST(min(unit_price) AS DOUBLE) * 100 END AS spread_pct
FROM sales WHERE unit_price IS NOT NULL AND product_id IN (SELECT product_id FROM stk WHERE qty > 0)
GROUP BY product_id
"""

EXTREME_PRODUCTS_TOP_BUYER_SQL = SALES_VIEWS + f"""
, t AS (SELECT product_id, sum(qty) AS units FROM sales GROUP BY 1),
m AS (SELECT 'most' AS kind, product_id, units FROM t ORDER BY units DESC, product_id LIMIT 10),
l AS (SELECT 'least' AS kind, product_id, units FROM t ORDER BY units ASC, product_id LIMIT 10),
ch AS (SELECT * FROM m UNION ALL SELECT * FROM l),
b AS (SELECT product_id, customer_id, sum(qty) AS u FROM sales GROUP BY 1, 2),
tb AS {_top1("b", "product_id", "u DESC, customer_id", "customer_id")}
SELECT ch.kind, ch.product_id, rtrim(p.product_name) AS product_name, CAST(ch.units AS DECIMAL(22,2)) AS units,
       tb.customer_id AS top_customer_id
FROM ch LEFT JOIN prod p USING (product_id) LEFT JOIN tb USING (product_id)
"""

FAMILY_SALES_SQL = SALES_VIEWS + """
SELECT * FROM (
  SELECT p.family_id, count(DISTINCT s.product_id) AS distinct_products,
         CAST(sum(CASE WHEN year(s.invoice_date) = 2012 THEN coalesce(s.amount, 0) ELSE 0 END) AS DECIMAL(38,4)) AS revenue
  FROM sales s JOIN prod p USING (product_id) GROUP BY p.family_id)
WHERE revenue > 20000
"""

PRODUCT_BUYERS_AND_STOCK_SQL = SALES_VIEWS + """
, ps AS (SELECT product_id, sum(CASE WHEN year(invoice_date) = 2012 THEN coalesce(amount, 0) ELSE 0 END) AS revenue,
                count(DISTINCT customer_id) AS buyers, CAST(sum(unit_price) AS DOUBLE) / count(unit_price) AS avg_price,
                max(CASE WHEN year(invoice_date) = 2012 THEN 1 ELSE 0 END) AS sold
         FROM sales GROUP BY 1),
st AS (SELECT product_id, count(*) FILTER (WHERE qty > 0) AS warehouses, sum(qty) AS total_stock FROM stk GROUP BY 1)
SELECT ps.product_id, CAST(ps.revenue AS DECIMAL(38,4)) AS revenue, ps.buyers, ps.avg_price,
       CAST(coalesce(st.warehouses, 0) AS BIGINT) AS warehouses, CAST(coalesce(st.total_stock, 0) AS DECIMAL(22,2)) AS total_stock
FROM ps LEFT JOIN st USING (product_id) WHERE ps.sold = 1
"""

BUNDLE_PRICE_VS_COMPONENTS_SQL = SALES_VIEWS + """
, g AS (SELECT b.parent_id AS product_id, count(DISTINCT b.component_id) AS component_count,
               sum(coalesce(b.qty * p.price, 0)) AS components_price
        FROM bm b LEFT JOIN prod p ON p.product_id = b.component_id GROUP BY 1)
SELECT p.product_id, rtrim(p.product_name) AS product_name, p.price, g.component_count,
       CAST(g.components_price AS DECIMAL(38,4)) AS components_price
FROM prod p JOIN g USING (product_id) WHERE g.component_count > 2
"""

PRODUCT_PAIRS_SQL = SALES_VIEWS + """
, ip AS (SELECT DISTINCT ik, product_id FROM sales),
pr AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS invoices
       FROM ip a JOIN ip b ON a.ik = b.ik AND a.product_id < b.product_id GROUP BY 1, 2 HAVING count(*) > 500)
SELECT pr.product_a, rtrim(pa.product_name) AS name_a, pr.product_b, rtrim(pb.product_name) AS name_b, pr.invoices
FROM pr LEFT JOIN prod pa ON pa.product_id = pr.product_a LEFT JOIN prod pb ON pb.product_id = pr.product_b
"""

MONTHLY_PRODUCT_YOY_SQL = SALES_VIEWS + """
, mo AS (SELECT year(invoice_date) * 100 + month(invoice_date) AS period, product_id, sum(qty) AS units,
                count(DISTINCT ik) AS invoices FROM sales GROUP BY 1, 2)
SELECT CAST(a.period AS INTEGER) AS period, a.product_id, CAST(a.units AS DECIMAL(22,2)) AS units,
       CAST(coalesce(b.units, 0) AS DECIMAL(22,2)) AS prior_units, a.invoices
FROM mo a LEFT JOIN mo b ON b.product_id = a.product_id AND b.period = a.period - 100
"""

CATEGORY_QUARTER_STATS_SQL = SALES_VIEWS + """
SELECT p.category_id, max(c.category_name) AS category_name, CAST(quarter(s.invoice_date) AS INTEGER) AS quarter,
       count(DISTINCT s.ik) AS invoices, count(DISTINCT s.product_id) AS distinct_products
FROM sales s JOIN prod p USING (product_id) LEFT JOIN categories c ON rtrim(c.category_id) = p.category_id
WHERE s.product_id NOT IN (SELECT product_id FROM bundles)
GROUP BY p.category_id, quarter(s.invoice_date) HAVING count(DISTINCT s.ik) > 100
"""

TOP_BUNDLE_BY_YEAR_SQL = SALES_VIEWS + f"""
, ys AS (SELECT year(invoice_date) AS y, * FROM sales),
yr AS (SELECT y, sum(coalesce(amount, 0)) AS rev FROM ys GROUP BY y),
bu AS (SELECT y, product_id, sum(qty) AS units, sum(coalesce(amount, 0)) AS rev, count(DISTINCT ik) AS invoices
       FROM ys WHERE product_id IN (SELECT product_id FROM bundles) GROUP BY 1, 2),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY y ORDER BY units DESC, product_id) AS rn FROM bu) WHERE rn = 1),
cu AS (SELECT y, product_id, customer_id, sum(qty) AS u FROM ys WHERE product_id IN (SELECT product_id FROM best) GROUP BY 1, 2, 3),
tc AS (SELECT y, product_id, customer_id FROM (SELECT *, row_number() OVER (PARTITION BY y, product_id ORDER BY u DESC, customer_id) AS rn FROM cu) WHERE rn = 1),
cc AS (SELECT parent_id AS product_id, count(DISTINCT component_id) AS n FROM bm GROUP BY 1)
SELECT CAST(best.y AS INTEGER) AS year, best.product_id, CAST(coalesce(cc.n, 0) AS BIGINT) AS component_count, best.invoices,
       tc.customer_id AS top_customer_id,
       CASE WHEN yr.rev = 0 THEN NULL ELSE CAST(best.rev AS DOUBLE) / CAST(yr.rev AS DOUBLE) END AS share
FROM best JOIN yr USING (y) LEFT JOIN cc ON cc.product_id = best.product_id
LEFT JOIN tc ON tc.y = best.y AND tc.product_id = best.product_id
"""

TOP_FAMILY_BY_YEAR_SQL = SALES_VIEWS + """
, ys AS (SELECT year(s.invoice_date) AS y, s.*, p.family_id FROM sales s JOIN prod p USING (product_id)),
fr AS (SELECT y, family_id, sum(coalesce(amount, 0)) AS rev FROM ys GROUP BY 1, 2),
yr AS (SELECT y, sum(rev) AS rev FROM fr GROUP BY 1),
bf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY y ORDER BY rev DESC, family_id) AS rn FROM fr) WHERE rn = 1),
pr AS (SELECT y, family_id, product_id, sum(coalesce(amount, 0)) AS rev FROM ys GROUP BY 1, 2, 3),
tp AS (SELECT y, family_id, product_id FROM (SELECT *, row_number() OVER (PARTITION BY y, family_id ORDER BY rev DESC, product_id) AS rn FROM pr) WHERE rn = 1),
cr AS (SELECT y, family_id, customer_id, sum(coalesce(amount, 0)) AS rev FROM ys GROUP BY 1, 2, 3),
tc AS (SELECT y, family_id, customer_id FROM (SELECT *, row_number() OVER (PARTITION BY y, family_id ORDER BY rev DESC, customer_id) AS rn FROM cr) WHERE rn = 1),
iv AS (SELECT y, family_id, count(DISTINCT ik) AS n FROM ys GROUP BY 1, 2),
ca AS (SELECT family_id, count(DISTINCT category_id) AS n FROM prod GROUP BY 1),
cc AS (SELECT parent_id AS product_id, count(DISTINCT component_id) AS n FROM bm GROUP BY 1)
SELECT CAST(bf.y AS INTEGER) AS year, bf.family_id, CAST(coalesce(ca.n, 0) AS BIGINT) AS categories,
       tp.product_id AS top_product_id, CAST(coalesce(cc.n, 0) AS BIGINT) AS top_product_components,
       iv.n AS invoices, tc.customer_id AS top_customer_id,
       CASE WHEN yr.rev = 0 THEN NULL ELSE CAST(bf.rev AS DOUBLE) / CAST(yr.rev AS DOUBLE) END AS share
FROM bf JOIN yr ON yr.y = bf.y LEFT JOIN ca ON ca.family_id = bf.family_id
LEFT JOIN tp ON tp.y = bf.y AND tp.family_id = bf.family_id LEFT JOIN cc ON cc.product_id = tp.product_id
LEFT JOIN iv ON iv.y = bf.y AND iv.family_id = bf.family_id LEFT JOIN tc ON tc.y = bf.y AND tc.family_id = bf.family_id
"""

PACKAGING_YEAR_STATS_SQL = SALES_VIEWS + """
, pp AS (SELECT year(invoice_date) AS y, product_id, sum(qty) AS units, sum(coalesce(amount, 0)) AS rev FROM sales GROUP BY 1, 2),
yr AS (SELECT y, sum(rev) AS rev FROM pp GROUP BY 1),
pk AS (SELECT pp.*, p.packaging_id FROM pp JOIN prod p USING (product_id) WHERE p.packaging_id IS NOT NULL),
tp AS (SELECT y, packaging_id, product_id FROM (SELECT *, row_number() OVER (PARTITION BY y, packaging_id ORDER BY units DESC, product_id) AS rn FROM pk) WHERE rn = 1),
ag AS (SELECT y, packaging_id, count(*) AS products_sold, sum(rev) AS rev FROM pk GROUP BY 1, 2),
cat AS (SELECT packaging_id, count(*) AS n FROM prod WHERE packaging_id IS NOT NULL GROUP BY 1)
SELECT CAST(ag.y AS INTEGER) AS year, ag.packaging_id, CAST(coalesce(cat.n, 0) AS BIGINT) AS catalogue_products,
       ag.products_sold, tp.product_id AS top_product_id, CAST(ag.rev AS DECIMAL(38,4)) AS revenue,
       CASE WHEN yr.rev = 0 THEN NULL ELSE CAST(ag.rev AS DOUBLE) / CAST(yr.rev AS DOUBLE) END AS share
FROM ag JOIN yr ON yr.y = ag.y LEFT JOIN cat ON cat.packaging_id = ag.packaging_id
LEFT JOIN tp ON tp.y = ag.y AND tp.packaging_id = ag.packaging_id
"""

LARGE_FAMILY_PRODUCT_SALES_SQL = SALES_VIEWS + """
, big AS (SELECT family_id FROM prod GROUP BY 1 HAVING count(*) > 20)
SELECT s.product_id, p.family_id, CAST(sum(s.qty) AS DECIMAL(22,2)) AS units, count(DISTINCT s.ik) AS invoices,
       CAST(sum(coalesce(s.amount, 0)) AS DECIMAL(38,4)) AS revenue
FROM sales s JOIN prod p USING (product_id)
WHERE p.family_id IN (SELECT family_id FROM big) AND year(s.invoice_date) = 2011 GROUP BY 1, 2
"""

FAMILY_PAIRS_SQL = SALES_VIEWS + """
, inf AS (SELECT s.ik, p.family_id, sum(coalesce(s.amount, 0)) AS rev FROM sales s JOIN prod p USING (product_id) GROUP BY 1, 2)
SELECT a.family_id AS family_a, b.family_id AS family_b, count(*) AS invoices,
       CAST(sum(a.rev) AS DECIMAL(38,4)) AS revenue_a, CAST(sum(b.rev) AS DECIMAL(38,4)) AS revenue_b
FROM inf a JOIN inf b ON a.ik = b.ik AND a.family_id < b.family_id GROUP BY 1, 2 HAVING count(*) > 10
"""

TOP_PRODUCT_COMPONENTS_SQL = SALES_VIEWS + """
, ys AS (SELECT * FROM sales WHERE year(invoice_date) = 2012),
tp AS (SELECT product_id FROM ys GROUP BY product_id ORDER BY sum(qty) DESC, product_id LIMIT 1),
cs AS (SELECT DISTINCT b.parent_id AS top_product_id, b.component_id FROM bm b JOIN tp ON b.parent_id = tp.product_id),
st AS (SELECT product_id, sum(qty) AS units, count(DISTINCT ik) AS invoices, CAST(sum(unit_price) AS DOUBLE) / count(unit_price) AS avg_price,
              sum(coalesce(amount, 0)) AS rev FROM ys GROUP BY 1)
SELECT cs.top_product_id, cs.component_id, CAST(coalesce(st.units, 0) AS DECIMAL(22,2)) AS units,
       CAST(coalesce(st.invoices, 0) AS BIGINT) AS invoices, st.avg_price, CAST(coalesce(st.rev, 0) AS DECIMAL(38,4)) AS revenue
FROM cs LEFT JOIN st ON st.product_id = cs.component_id
"""

MIXED_CATEGORY_INVOICES_SQL = SALES_VIEWS + """
, ic AS (SELECT DISTINCT s.ik, month(s.invoice_date) AS m, p.category_id FROM sales s JOIN prod p USING (product_id)
         WHERE year(s.invoice_date) = 2011),
mx AS (SELECT ik FROM ic GROUP BY ik HAVING count(DISTINCT category_id) > 1),
cnt AS (SELECT category_id, m, count(DISTINCT ik) AS n FROM ic WHERE ik IN (SELECT ik FROM mx) GROUP BY 1, 2),
grid AS (SELECT rtrim(c.category_id) AS category_id, g.m FROM categories c CROSS JOIN range(1, 13) AS g(m))
SELECT grid.category_id, CAST(grid.m AS INTEGER) AS month, CAST(coalesce(cnt.n, 0) AS BIGINT) AS invoices
FROM grid LEFT JOIN cnt ON cnt.category_id = grid.category_id AND cnt.m = grid.m
"""

PRODUCT_YEAR_STATS_SQL = SALES_VIEWS + """
, pp AS (SELECT year(invoice_date) AS y, product_id, sum(qty) AS units, count(DISTINCT ik) AS invoices,
                count(DISTINCT seller_id) AS sellers, count(DISTINCT customer_id) AS buyers,
                sum(coalesce(amount, 0)) AS rev FROM sales GROUP BY 1, 2),
yr AS (SELECT y, sum(rev) AS rev FROM pp GROUP BY 1),
bu AS (SELECT component_id AS product_id, count(DISTINCT parent_id) AS n FROM bm GROUP BY 1)
SELECT CAST(pp.y AS INTEGER) AS year, pp.product_id, CAST(pp.units AS DECIMAL(22,2)) AS units, pp.invoices,
       pp.sellers, pp.buyers, CAST(coalesce(bu.n, 0) AS BIGINT) AS bundles_using,
       CASE WHEN yr.rev = 0 THEN NULL ELSE CAST(pp.rev AS DOUBLE) / CAST(yr.rev AS DOUBLE) END AS share
FROM pp JOIN yr ON yr.y = pp.y LEFT JOIN bu ON bu.product_id = pp.product_id
"""

POPULAR_PRODUCTS_SQL = SALES_VIEWS + f"""
, pr AS (SELECT year(invoice_date) AS y, product_id, sum(coalesce(amount, 0)) AS rev FROM sales
         WHERE year(invoice_date) IN (2010, 2011) GROUP BY 1, 2),
t AS (SELECT 0.15 * avg(CAST(rev AS DOUBLE)) AS t FROM pr),
ys AS (SELECT * FROM sales WHERE year(invoice_date) = 2012),
pp AS (SELECT product_id, sum(coalesce(amount, 0)) AS rev, count(DISTINCT ik) AS invoices FROM ys GROUP BY 1),
cu AS (SELECT product_id, customer_id, sum(qty) AS u FROM ys GROUP BY 1, 2),
tc AS {_top1("cu", "product_id", "u DESC, customer_id", "customer_id")}
SELECT pp.product_id, CAST(pp.rev AS DECIMAL(38,4)) AS revenue, pp.invoices,
       CASE WHEN pp.invoices > 100 THEN 'popular' ELSE 'not popular' END AS label, tc.customer_id AS top_customer_id
FROM pp CROSS JOIN t LEFT JOIN tc ON tc.product_id = pp.product_id WHERE CAST(pp.rev AS DOUBLE) > t.t
"""

BUNDLES_BY_SHAPE_SQL = SALES_VIEWS + """
, ed AS (SELECT b.parent_id, b.component_id, p.category_id FROM bm b LEFT JOIN prod p ON p.product_id = b.component_id),
sh AS (SELECT parent_id FROM ed GROUP BY 1 HAVING count(DISTINCT component_id) = 3 AND count(DISTINCT category_id) = 2),
cl AS (SELECT sh.parent_id, s.ik, s.qty FROM sh JOIN bm b ON b.parent_id = sh.parent_id
       JOIN sales s ON s.product_id = b.component_id WHERE year(s.invoice_date) = 2012),
cs AS (SELECT parent_id, sum(qty) AS u, count(DISTINCT ik) AS n FROM cl GROUP BY 1),
rv AS (SELECT product_id, sum(coalesce(amount, 0)) AS rev FROM sales GROUP BY 1)
SELECT sh.parent_id AS product_id, CAST(coalesce(cs.u, 0) AS DECIMAL(22,2)) AS component_units,
       CAST(coalesce(cs.n, 0) AS BIGINT) AS component_invoices, CAST(coalesce(rv.rev, 0) AS DECIMAL(38,4)) AS revenue
FROM sh LEFT JOIN cs ON cs.parent_id = sh.parent_id LEFT JOIN rv ON rv.product_id = sh.parent_id
"""

LARGE_CATEGORY_PROFILE_SQL = SALES_VIEWS + f"""
, big AS (SELECT category_id FROM prod GROUP BY 1 HAVING count(*) > 100),
cl AS (SELECT s.*, p.category_id FROM sales s JOIN prod p USING (product_id) WHERE p.category_id IN (SELECT category_id FROM big)),
yl AS (SELECT * FROM cl WHERE year(invoice_date) = 2011),
pu AS (SELECT category_id, product_id, sum(qty) AS u FROM yl GROUP BY 1, 2),
tp AS {_top1("pu", "category_id", "u DESC, product_id", "product_id")},
ev AS (SELECT category_id, count(DISTINCT product_id) AS n FROM cl GROUP BY 1),
yv AS (SELECT category_id, count(DISTINCT product_id) AS n, count(DISTINCT ik) AS inv, count(*) AS lines FROM yl GROUP BY 1)
SELECT big.category_id, CAST(coalesce(ev.n, 0) AS BIGINT) AS ever_sold, CAST(coalesce(yv.n, 0) AS BIGINT) AS sold_in_year,
       CAST(coalesce(yv.inv, 0) AS BIGINT) AS invoices, tp.product_id AS top_product_id, CAST(coalesce(yv.lines, 0) AS BIGINT) AS lines
FROM big LEFT JOIN ev USING (category_id) LEFT JOIN yv USING (category_id) LEFT JOIN tp USING (category_id)
"""

PRODUCT_COMPOSITION_LABELS_SQL = SALES_VIEWS + """
, cc AS (SELECT parent_id AS product_id, count(DISTINCT component_id) AS n FROM bm GROUP BY 1),
bu AS (SELECT product_id, count(DISTINCT customer_id) AS n FROM sales GROUP BY 1)
SELECT p.product_id, CASE WHEN cc.n IS NOT NULL THEN 'bundle' ELSE 'simple' END AS label,
       CAST(coalesce(cc.n, 0) AS BIGINT) AS component_count, CAST(coalesce(bu.n, 0) AS BIGINT) AS buyers
FROM prod p LEFT JOIN cc USING (product_id) LEFT JOIN bu USING (product_id)
"""

EXTREME_PRODUCTS_YOY_SQL = SALES_VIEWS + """
, u AS (SELECT product_id, sum(CASE WHEN year(invoice_date) = 2012 THEN qty ELSE 0 END) AS u,
               sum(CASE WHEN year(invoice_date) = 2011 THEN qty ELSE 0 END) AS pu FROM sales GROUP BY 1),
ev AS (SELECT p.product_id, rtrim(p.product_name) AS product_name, p.packaging_id, coalesce(u.u, 0) AS units,
              coalesce(u.pu, 0) AS prior_units FROM prod p LEFT JOIN u USING (product_id)),
m AS (SELECT 'most' AS kind, * FROM ev ORDER BY units DESC, product_name, product_id LIMIT 5),
l AS (SELECT 'least' AS kind, * FROM ev ORDER BY units ASC, product_name, product_id LIMIT 5)
SELECT kind, product_id, product_name, CAST(units AS DECIMAL(22,2)) AS units, CAST(prior_units AS DECIMAL(22,2)) AS prior_units,
       CASE WHEN units > prior_units THEN 'more' WHEN units < prior_units THEN 'less' ELSE 'same' END AS trend, packaging_id
FROM (SELECT * FROM m UNION ALL SELECT * FROM l)
"""

SUGGEST_PRODUCT_FAMILY_SQL = SALES_VIEWS + f"""
, k AS (SELECT product_id, product_name, family_id, substring(product_name, 1, 5) AS key FROM prod),
c AS (SELECT key, family_id, count(*) AS n FROM k GROUP BY 1, 2),
sg AS {_top1("c", "key", "n DESC, family_id", "family_id AS sug")}
SELECT k.product_id, rtrim(k.product_name) AS product_name, k.family_id, sg.sug AS suggested_family_id
FROM k JOIN sg USING (key) WHERE k.family_id <> sg.sug
"""

PRODUCT_STOCK_TOTALS_SQL = SALES_VIEWS + """
SELECT p.product_id, rtrim(max(p.product_name)) AS product_name, CAST(coalesce(sum(s.qty), 0) AS DECIMAL(22,2)) AS total_stock
FROM prod p LEFT JOIN stk s USING (product_id) GROUP BY p.product_id
"""

WELL_STOCKED_PRODUCTS_SQL = SALES_VIEWS + """
, a AS (SELECT product_id, CAST(sum(qty) AS DOUBLE) / count(qty) AS avg_stock FROM stk GROUP BY 1),
cc AS (SELECT parent_id AS product_id, count(DISTINCT component_id) AS n FROM bm GROUP BY 1)
SELECT p.product_id, rtrim(p.product_name) AS product_name, a.avg_stock, CAST(coalesce(cc.n, 0) AS BIGINT) AS component_count
FROM prod p JOIN a USING (product_id) LEFT JOIN cc USING (product_id) WHERE a.avg_stock > 100
"""

CATEGORY_STOCK_ABOVE_REFERENCE_SQL = SALES_VIEWS + """
, ref AS (SELECT coalesce(max(qty), 0) AS r FROM stk WHERE product_id = '00000001' AND warehouse_id = '01'),
tot AS (SELECT p.product_id, p.category_id, coalesce(sum(s.qty), 0) AS t FROM prod p LEFT JOIN stk s USING (product_id) GROUP BY 1, 2),
q AS (SELECT category_id, count(*) AS n, sum(t) AS st FROM tot CROSS JOIN ref WHERE t > ref.r GROUP BY 1)
SELECT rtrim(c.category_id) AS category_id, c.category_name, CAST(coalesce(q.n, 0) AS BIGINT) AS products,
       CAST(coalesce(q.st, 0) AS DECIMAL(22,2)) AS stock
FROM categories c LEFT JOIN q ON q.category_id = rtrim(c.category_id)
"""

PRODUCTS_IN_ALL_WAREHOUSES_SQL = SALES_VIEWS + """
, w AS (SELECT DISTINCT rtrim(warehouse_id) AS warehouse_id FROM warehouses),
cov AS (SELECT product_id FROM stk WHERE qty > 0 AND warehouse_id IN (SELECT warehouse_id FROM w)
        GROUP BY 1 HAVING count(DISTINCT warehouse_id) = (SELECT count(*) FROM w)),
mx AS (SELECT product_id, max(qty) AS max_qty FROM stk GROUP BY 1)
SELECT p.product_id, rtrim(p.product_name) AS product_name, mx.max_qty
FROM prod p JOIN mx USING (product_id) WHERE p.product_id IN (SELECT product_id FROM cov)
"""

STOCKOUTS_WITH_SURPLUS_SQL = SALES_VIEWS + """
SELECT * FROM (
  SELECT e.product_id, e.warehouse_id, w.address,
         (SELECT count(*) FROM stk o WHERE o.product_id = e.product_id AND o.warehouse_id <> e.warehouse_id
                                        AND o.qty > o.reorder_point) AS others
  FROM stk e LEFT JOIN warehouses w ON rtrim(w.warehouse_id) = e.warehouse_id
  WHERE e.qty = 0 OR e.qty IS NULL)
WHERE others > 0
"""

ZONE_COVERAGE_SQL = SALES_VIEWS + """
, w AS (SELECT rtrim(warehouse_id) AS warehouse_id, rtrim(zone_id) AS zone_id FROM warehouses),
zc AS (SELECT zone_id, count(*) AS n FROM w GROUP BY 1 HAVING count(*) >= 2),
zs AS (SELECT DISTINCT w.zone_id, s.product_id FROM stk s JOIN w USING (warehouse_id) WHERE s.qty > 0),
ps AS (SELECT zone_id, count(*) AS stocked,
              count(*) FILTER (WHERE product_id IN (SELECT product_id FROM sales)) AS sold FROM zs GROUP BY 1),
hc AS (SELECT rtrim(d.zone_id) AS zone_id, count(*) AS n FROM employees e JOIN departments d ON d.department_id = e.department_id GROUP BY 1)
SELECT zc.zone_id, z.zone_name, CAST(zc.n AS BIGINT) AS warehouses, CAST(coalesce(ps.stocked, 0) AS BIGINT) AS products_stocked,
       CAST(coalesce(ps.sold, 0) AS BIGINT) AS products_sold, CAST(coalesce(hc.n, 0) AS BIGINT) AS headcount
FROM zones z JOIN zc ON zc.zone_id = rtrim(z.zone_id) LEFT JOIN ps ON ps.zone_id = zc.zone_id LEFT JOIN hc ON hc.zone_id = zc.zone_id
"""

ZONE_LEADERS_SQL = SALES_VIEWS + """
, w AS (SELECT rtrim(warehouse_id) AS warehouse_id, rtrim(zone_id) AS zone_id FROM warehouses),
zc AS (SELECT zone_id, count(*) AS n FROM w GROUP BY 1 HAVING count(*) >= 3),
zs AS (SELECT DISTINCT w.zone_id, s.product_id FROM stk s JOIN w USING (warehouse_id)
       WHERE s.qty > 0 AND w.zone_id IN (SELECT zone_id FROM zc)),
bs AS (SELECT zone_id, count(*) AS n FROM zs WHERE product_id IN (SELECT product_id FROM bundles) GROUP BY 1),
yu AS (SELECT product_id, sum(qty) AS u FROM sales WHERE year(invoice_date) = 2012 GROUP BY 1),
tp AS (SELECT zone_id, product_id FROM (SELECT zs.zone_id, zs.product_id, row_number() OVER (
          PARTITION BY zs.zone_id ORDER BY coalesce(yu.u, 0) DESC, zs.product_id) AS rn
       FROM zs LEFT JOIN yu ON yu.product_id = zs.product_id) WHERE rn = 1),
eb AS (SELECT seller_id, sum(total) AS b FROM inv WHERE seller_id IS NOT NULL GROUP BY 1),
ez AS (SELECT e.employee_id, rtrim(d.zone_id) AS zone_id, coalesce(eb.b, 0) AS b FROM employees e
       JOIN departments d ON d.department_id = e.department_id LEFT JOIN eb ON eb.seller_id = e.employee_id),
be AS (SELECT zone_id, employee_id, b FROM (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY b DESC, employee_id) AS rn FROM ez) WHERE rn = 1)
SELECT zc.zone_id, CAST(zc.n AS BIGINT) AS warehouses, CAST(coalesce(bs.n, 0) AS BIGINT) AS bundles_stocked,
       tp.product_id AS top_product_id, be.employee_id AS best_employee_id, CAST(be.b AS DECIMAL(38,2)) AS best_billed
FROM zc LEFT JOIN bs USING (zone_id) LEFT JOIN tp USING (zone_id) LEFT JOIN be USING (zone_id)
"""

CUSTOMERS_BY_CREDIT_SQL = """
SELECT rtrim(customer_id) AS customer_id, customer_name FROM customers WHERE credit_limit >= 1000
"""

CUSTOMER_LAST_YEAR_STATS_SQL = SALES_VIEWS + """
, ic AS (SELECT customer_id, count(*) AS n, CAST(sum(total) AS DOUBLE) / count(total) AS a, max(total) AS m FROM inv
         WHERE year(invoice_date) = (SELECT y FROM ly) GROUP BY 1),
pc AS (SELECT customer_id, count(DISTINCT product_id) AS n FROM sales WHERE year(invoice_date) = (SELECT y FROM ly) GROUP BY 1)
SELECT rtrim(c.customer_id) AS customer_id, CAST(coalesce(ic.n, 0) AS BIGINT) AS invoices, coalesce(ic.a, 0.0) AS avg_total,
       CAST(coalesce(ic.m, 0) AS DECIMAL(12,2)) AS max_total, CAST(coalesce(pc.n, 0) AS BIGINT) AS distinct_products
FROM customers c LEFT JOIN ic ON ic.customer_id = rtrim(c.customer_id) LEFT JOIN pc ON pc.customer_id = rtrim(c.customer_id)
"""

LOW_SPEND_CUSTOMERS_SQL = SALES_VIEWS + f"""
, ys AS (SELECT * FROM sales WHERE year(invoice_date) = 2012),
tp AS (SELECT sum(coalesce(amount, 0)) AS r FROM ys WHERE product_id =
         (SELECT product_id FROM ys GROUP BY 1 ORDER BY sum(qty) DESC, product_id LIMIT 1)),
bl AS (SELECT customer_id, sum(total) AS b FROM inv WHERE year(invoice_date) = 2012 GROUP BY 1),
cu AS (SELECT customer_id, product_id, sum(qty) AS u FROM ys GROUP BY 1, 2),
cs AS (SELECT customer_id, sum(u) AS u FROM cu GROUP BY 1),
ct AS {_top1("cu", "customer_id", "u DESC, product_id", "product_id")}
SELECT bl.customer_id, CAST(bl.b AS DECIMAL(38,2)) AS billed, CAST(coalesce(cs.u, 0) AS DECIMAL(22,2)) AS units,
       ct.product_id AS top_product_id
FROM bl CROSS JOIN tp LEFT JOIN cs ON cs.customer_id = bl.customer_id LEFT JOIN ct ON ct.customer_id = bl.customer_id
WHERE bl.b * 3 < tp.r
"""

MISBILLED_INVOICES_BY_YEAR_SQL = SALES_VIEWS + """
, ir AS (SELECT ik, sum(coalesce(amount, 0)) AS r FROM sales GROUP BY 1),
ch AS (SELECT i.invoice_date, i.customer_id, abs(i.total - i.tax - ir.r) > 1 AS bad FROM inv i JOIN ir USING (ik))
SELECT CAST(year(invoice_date) AS INTEGER) AS year, count(*) FILTER (WHERE bad) AS misbilled,
       count(DISTINCT customer_id) FILTER (WHERE bad) AS customers
FROM ch GROUP BY 1
"""

RETURNING_CUSTOMERS_SQL = SALES_VIEWS + """
, d AS (SELECT DISTINCT customer_id, invoice_date AS d FROM inv),
r AS (SELECT customer_id, d, row_number() OVER (PARTITION BY customer_id ORDER BY d) AS rn FROM d),
f AS (SELECT customer_id, min(d) FILTER (WHERE rn = 1) AS d1, min(d) FILTER (WHERE rn = 2) AS d2 FROM r GROUP BY 1),
q AS (SELECT customer_id FROM f WHERE d2 IS NOT NULL AND (year(d2) * 12 + month(d2)) - (year(d1) * 12 + month(d1)) >= 5),
st AS (SELECT customer_id, count(DISTINCT product_id) AS n, sum(coalesce(amount, 0)) AS r FROM sales GROUP BY 1),
o AS (SELECT q.customer_id, coalesce(st.n, 0) AS n, coalesce(st.r, 0) AS r FROM q LEFT JOIN st USING (customer_id))
SELECT CAST(row_number() OVER (ORDER BY n DESC, customer_id) AS INTEGER) AS row_number, customer_id,
       CAST(n AS BIGINT) AS distinct_products, CAST(r AS DECIMAL(38,4)) AS revenue
FROM o
"""

TOP_MULTI_SELLER_CUSTOMERS_SQL = SALES_VIEWS + """
, yi AS (SELECT * FROM inv WHERE year(invoice_date) = 2012),
el AS (SELECT customer_id, count(*) AS n FROM yi GROUP BY 1 HAVING count(DISTINCT seller_id) > 3),
ys AS (SELECT * FROM sales WHERE year(invoice_date) = 2012),
st AS (SELECT customer_id, sum(coalesce(amount, 0)) AS r, count(DISTINCT product_id) AS p,
              sum(CASE WHEN month(invoice_date) <= 6 THEN qty ELSE 0 END) AS h FROM ys GROUP BY 1),
o AS (SELECT el.customer_id, coalesce(st.r, 0) AS r, el.n, coalesce(st.p, 0) AS p, coalesce(st.h, 0) AS h
      FROM el LEFT JOIN st USING (customer_id) ORDER BY r DESC, customer_id LIMIT 10)
SELECT customer_id, CAST(r AS DECIMAL(38,4)) AS revenue, CAST(n AS BIGINT) AS invoices, CAST(p AS BIGINT) AS distinct_products,
       CAST(h AS DECIMAL(22,2)) AS first_half_units
FROM o
"""

EVEN_YEAR_CUSTOMERS_SQL = SALES_VIEWS + f"""
, ev AS (SELECT customer_id FROM inv GROUP BY 1 HAVING max(year(invoice_date) % 2) = 0),
cu AS (SELECT customer_id, product_id, sum(qty) AS u,
              sum(CASE WHEN year(invoice_date) = (SELECT y FROM ly) THEN qty ELSE 0 END) AS lu
       FROM sales WHERE customer_id IN (SELECT customer_id FROM ev) GROUP BY 1, 2),
tp AS {_top1("cu", "customer_id", "u DESC, product_id", "product_id")},
tot AS (SELECT customer_id, sum(u) AS u, sum(lu) AS lu FROM cu GROUP BY 1),
o AS (SELECT ev.customer_id, coalesce(tot.u, 0) AS tu, rtrim(p.product_name) AS tn, coalesce(tot.lu, 0) AS lu
      FROM ev LEFT JOIN tot USING (customer_id) LEFT JOIN tp USING (customer_id) LEFT JOIN prod p ON p.product_id = tp.product_id)
SELECT CAST(row_number() OVER (ORDER BY tu DESC, customer_id) AS INTEGER) AS row_number, customer_id,
       CAST(tu AS DECIMAL(22,2)) AS total_units, tn AS top_product_name, CAST(lu AS DECIMAL(22,2)) AS last_year_units
FROM o
"""

ALL_CATEGORY_CUSTOMERS_SQL = SALES_VIEWS + f"""
, ys AS (SELECT * FROM sales WHERE year(invoice_date) = 2012),
cats AS (SELECT DISTINCT rtrim(category_id) AS category_id FROM categories),
cv AS (SELECT s.customer_id FROM ys s JOIN prod p USING (product_id) WHERE p.category_id IN (SELECT category_id FROM cats)
       GROUP BY 1 HAVING count(DISTINCT p.category_id) = (SELECT count(*) FROM cats)),
cu AS (SELECT customer_id, product_id, sum(qty) AS u FROM ys GROUP BY 1, 2),
tp AS {_top1("cu", "customer_id", "u DESC, product_id", "product_id")},
dp AS (SELECT customer_id, count(*) AS p, count(*) FILTER (WHERE product_id IN (SELECT product_id FROM bundles)) AS b FROM cu GROUP BY 1),
yb AS (SELECT sum(total) AS t FROM inv WHERE year(invoice_date) = 2012),
cb AS (SELECT customer_id, sum(total) AS b FROM inv WHERE year(invoice_date) = 2012 GROUP BY 1)
SELECT cv.customer_id, c.customer_name, tp.product_id AS top_product_id, CAST(dp.p AS BIGINT) AS distinct_products,
       CAST(dp.b AS BIGINT) AS distinct_bundles,
       coalesce(CAST(cb.b AS DOUBLE) / CAST(yb.t AS DOUBLE) BETWEEN 0.2 AND 0.3, false) AS in_band
FROM cv CROSS JOIN yb LEFT JOIN customers c ON rtrim(c.customer_id) = cv.customer_id LEFT JOIN tp ON tp.customer_id = cv.customer_id
LEFT JOIN dp ON dp.customer_id = cv.customer_id LEFT JOIN cb ON cb.customer_id = cv.customer_id
"""

DIVERSE_EVEN_YEAR_CUSTOMERS_SQL = SALES_VIEWS + f"""
, odd AS (SELECT DISTINCT customer_id FROM inv WHERE year(invoice_date) % 2 = 1),
ys AS (SELECT s.*, p.category_id, p.family_id FROM sales s JOIN prod p USING (product_id) WHERE year(s.invoice_date) = 2012),
dv AS (SELECT customer_id FROM ys GROUP BY 1 HAVING count(DISTINCT category_id) > 3 EXCEPT SELECT customer_id FROM odd),
fu AS (SELECT customer_id, family_id, sum(qty) AS u FROM ys GROUP BY 1, 2),
tf AS {_top1("fu", "customer_id", "u DESC, family_id", "family_id")},
tu AS (SELECT customer_id, sum(qty) AS u FROM sales GROUP BY 1),
o AS (SELECT dv.customer_id, coalesce(tu.u, 0) AS u, tf.family_id FROM dv LEFT JOIN tu USING (customer_id) LEFT JOIN tf USING (customer_id))
SELECT CAST(row_number() OVER (ORDER BY u DESC, customer_id) AS INTEGER) AS row_number, customer_id,
       CAST(u AS DECIMAL(22,2)) AS total_units, family_id AS top_family_id
FROM o
"""

BOSS_EMPLOYEE_WAREHOUSES_SQL = """
SELECT e.boss_id, e.employee_id, e.first_name, e.last_name,
       (SELECT count(DISTINCT w.warehouse_id) FROM warehouses w
        WHERE w.manager_id = e.employee_id OR w.manager_id = e.boss_id) AS warehouses
FROM employees e WHERE e.boss_id IS NOT NULL
"""

EMPLOYEE_SCORES_SQL = SALES_VIEWS + """
, sc AS (SELECT e.employee_id, y.y,
           (SELECT count(*) FROM inv i WHERE i.seller_id = e.employee_id AND year(i.invoice_date) = y.y) AS own,
           (SELECT count(*) FROM inv i WHERE i.seller_id = e.employee_id AND year(i.invoice_date) = y.y AND i.total > 100) AS big,
           (SELECT count(*) FROM inv i JOIN employees r ON r.employee_id = i.seller_id
            WHERE r.boss_id = e.employee_id AND year(i.invoice_date) = y.y) AS team
         FROM employees e CROSS JOIN (VALUES (2012), (2011)) AS y(y)),
s AS (SELECT employee_id, y, CASE WHEN own >= 50 THEN big ELSE team // 2 END AS score FROM sc),
top AS (SELECT employee_id, score FROM s WHERE y = 2012 ORDER BY score DESC, employee_id LIMIT 3)
SELECT t.employee_id, e.first_name, e.last_name, CAST(year(e.hire_date) AS INTEGER) AS hire_year,
       CAST(t.score AS BIGINT) AS score, CAST(p.score AS BIGINT) AS prior_score
FROM top t JOIN employees e USING (employee_id) JOIN s p ON p.employee_id = t.employee_id AND p.y = 2011
"""

BOSS_TEAM_SALES_SQL = SALES_VIEWS + f"""
, yi AS (SELECT i.*, r.boss_id FROM inv i JOIN employees r ON r.employee_id = i.seller_id
         WHERE year(i.invoice_date) = 2012 AND r.boss_id IS NOT NULL),
agg AS (SELECT boss_id, sum(total) AS b, count(*) AS n FROM yi GROUP BY 1 HAVING count(*) > 10),
rb AS (SELECT boss_id, seller_id, sum(total) AS b FROM yi GROUP BY 1, 2),
br AS {_top1("rb", "boss_id", "b DESC, seller_id", "seller_id")},
rp AS (SELECT boss_id, count(*) AS n FROM employees WHERE boss_id IS NOT NULL GROUP BY 1)
SELECT agg.boss_id, CAST(coalesce(rp.n, 0) AS BIGINT) AS reports, CAST(agg.b AS DECIMAL(38,2)) AS billed,
       CAST(agg.n AS BIGINT) AS invoices, br.seller_id AS best_report_id
FROM agg LEFT JOIN rp USING (boss_id) LEFT JOIN br USING (boss_id)
"""

EMPLOYEE_RANKING_SQL = SALES_VIEWS + f"""
, yi AS (SELECT * FROM inv WHERE year(invoice_date) = (SELECT y FROM ly)),
tb AS (SELECT sum(total) AS t FROM yi),
eb AS (SELECT seller_id, sum(total) AS b FROM yi WHERE seller_id IS NOT NULL GROUP BY 1),
cb AS (SELECT seller_id, customer_id, sum(total) AS b FROM yi WHERE seller_id IS NOT NULL GROUP BY 1, 2),
tc AS {_top1("cb", "seller_id", "b DESC, customer_id", "customer_id")},
pu AS (SELECT seller_id, product_id, sum(qty) AS u FROM sales
       WHERE year(invoice_date) = (SELECT y FROM ly) AND seller_id IS NOT NULL GROUP BY 1, 2),
tp AS {_top1("pu", "seller_id", "u DESC, product_id", "product_id")},
wm AS (SELECT manager_id, count(*) AS n FROM warehouses WHERE manager_id IS NOT NULL GROUP BY 1)
SELECT e.employee_id, CAST(coalesce(wm.n, 0) AS BIGINT) AS warehouses, CAST(coalesce(eb.b, 0) AS DECIMAL(38,2)) AS billed,
       tc.customer_id AS top_customer_id, tp.product_id AS top_product_id,
       CASE WHEN tb.t = 0 THEN NULL ELSE CAST(coalesce(eb.b, 0) AS DOUBLE) / CAST(tb.t AS DOUBLE) END AS share
FROM employees e CROSS JOIN tb LEFT JOIN wm ON wm.manager_id = e.employee_id LEFT JOIN eb ON eb.seller_id = e.employee_id
LEFT JOIN tc ON tc.seller_id = e.employee_id LEFT JOIN tp ON tp.seller_id = e.employee_id
"""

SELLER_YEAR_STATS_SQL = SALES_VIEWS + """
, hi AS (SELECT year(invoice_date) AS y, seller_id, count(*) AS n, count(DISTINCT customer_id) AS c FROM inv
         WHERE seller_id IS NOT NULL GROUP BY 1, 2),
sl AS (SELECT year(invoice_date) AS y, seller_id,
              count(DISTINCT product_id) FILTER (WHERE product_id IN (SELECT product_id FROM bundles)) AS b,
              count(DISTINCT product_id) FILTER (WHERE product_id NOT IN (SELECT product_id FROM bundles)) AS s,
              sum(coalesce(amount, 0)) AS r
       FROM sales WHERE seller_id IS NOT NULL GROUP BY 1, 2)
SELECT CAST(hi.y AS INTEGER) AS year, hi.seller_id, e.first_name, e.last_name, CAST(hi.n AS BIGINT) AS invoices,
       CAST(hi.c AS BIGINT) AS customers, CAST(coalesce(sl.b, 0) AS BIGINT) AS bundles_sold,
       CAST(coalesce(sl.s, 0) AS BIGINT) AS simple_sold, CAST(coalesce(sl.r, 0) AS DECIMAL(38,4)) AS revenue
FROM hi LEFT JOIN sl ON sl.y = hi.y AND sl.seller_id = hi.seller_id LEFT JOIN employees e ON e.employee_id = hi.seller_id
"""

EMPLOYEES_OF_THE_YEAR_SQL = SALES_VIEWS + """
, es AS (SELECT seller_id, sum(total) AS b, count(*) AS n FROM inv
         WHERE seller_id IS NOT NULL AND year(invoice_date) = (SELECT y FROM ly) GROUP BY 1)
SELECT * FROM (SELECT 'most_billed' AS label, seller_id AS employee_id, CAST(b AS DECIMAL(38,2)) AS value
               FROM es ORDER BY b DESC, seller_id LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'most_invoices' AS label, seller_id AS employee_id, CAST(n AS DECIMAL(38,2)) AS value
               FROM es ORDER BY n DESC, seller_id LIMIT 1)
"""

DECLINING_SELLERS_SQL = SALES_VIEWS + """
, mx AS (SELECT max(year(invoice_date) * 12 + month(invoice_date)) AS m FROM inv),
sb AS (SELECT seller_id,
              sum(CASE WHEN year(invoice_date) * 12 + month(invoice_date) >= (SELECT m FROM mx) - 1 THEN total ELSE 0 END) AS rc,
              sum(CASE WHEN year(invoice_date) * 12 + month(invoice_date) BETWEEN (SELECT m FROM mx) - 13 AND (SELECT m FROM mx) - 12
                       THEN total ELSE 0 END) AS ea,
              count(DISTINCT customer_id) AS cu
       FROM inv WHERE seller_id IS NOT NULL GROUP BY 1),
rp AS (SELECT boss_id, count(*) AS n FROM employees WHERE boss_id IS NOT NULL GROUP BY 1),
o AS (SELECT e.employee_id, e.first_name, e.last_name, coalesce(rp.n, 0) AS reports, coalesce(sb.cu, 0) AS customers,
             coalesce(sb.rc, 0) AS rc, coalesce(sb.ea, 0) AS ea
      FROM employees e LEFT JOIN sb ON sb.seller_id = e.employee_id LEFT JOIN rp ON rp.boss_id = e.employee_id)
SELECT CAST(row_number() OVER (ORDER BY rc DESC, employee_id) AS INTEGER) AS row_number, employee_id, first_name, last_name,
       CAST(reports AS BIGINT) AS reports, CAST(customers AS BIGINT) AS customers
FROM (SELECT * FROM o WHERE rc < ea)
"""

SELLERS_WITH_FEWEST_CUSTOMERS_SQL = SALES_VIEWS + """
, asg AS (SELECT seller_id, count(*) AS n FROM customers WHERE seller_id IS NOT NULL GROUP BY 1),
rv AS (SELECT seller_id, sum(coalesce(amount, 0)) AS r FROM sales WHERE seller_id IS NOT NULL GROUP BY 1),
ch AS (SELECT e.employee_id, coalesce(asg.n, 0) AS assigned FROM employees e
       LEFT JOIN asg ON asg.seller_id = e.employee_id LEFT JOIN rv ON rv.seller_id = e.employee_id
       ORDER BY assigned, coalesce(rv.r, 0) DESC, e.employee_id LIMIT 5),
il AS (SELECT ik, seller_id, count(*) AS nl, sum(qty) AS u, sum(coalesce(amount, 0)) AS r FROM sales
       WHERE year(invoice_date) = (SELECT y FROM ly) GROUP BY 1, 2 HAVING count(*) > 2),
st AS (SELECT il.seller_id, count(*) AS n, sum(il.u) AS u, CAST(sum(i.total) AS DOUBLE) / count(i.total) AS a, sum(il.r) AS r
       FROM il JOIN inv i USING (ik) GROUP BY 1)
SELECT ch.employee_id, CAST(ch.assigned AS BIGINT) AS assigned, CAST(coalesce(st.n, 0) AS BIGINT) AS invoices,
       CAST(coalesce(st.u, 0) AS DECIMAL(22,2)) AS units, st.a AS avg_total, CAST(coalesce(st.r, 0) AS DECIMAL(38,4)) AS revenue
FROM ch LEFT JOIN st ON st.seller_id = ch.employee_id
"""

SELLER_TOP_FAMILY_SQL = SALES_VIEWS + f"""
, big AS (SELECT seller_id FROM customers WHERE seller_id IS NOT NULL GROUP BY 1 HAVING count(*) > 100),
sl AS (SELECT s.seller_id, s.customer_id, s.product_id, s.qty, s.amount, p.family_id, p.packaging_id
       FROM sales s JOIN prod p USING (product_id) WHERE s.seller_id IN (SELECT seller_id FROM big)),
fr AS (SELECT seller_id, family_id, sum(coalesce(amount, 0)) AS r FROM sl GROUP BY 1, 2),
tf AS {_top1("fr", "seller_id", "r DESC, family_id", "family_id")}
SELECT tf.seller_id, tf.family_id, count(DISTINCT sl.packaging_id) AS packagings, CAST(sum(sl.qty) AS DECIMAL(22,2)) AS units,
       count(DISTINCT sl.customer_id) AS buyers
FROM tf JOIN sl ON sl.seller_id = tf.seller_id AND sl.family_id = tf.family_id GROUP BY 1, 2
"""

TOP_COMMISSION_SELLER_BUNDLES_SQL = SALES_VIEWS + """
, ch AS (SELECT employee_id FROM employees ORDER BY coalesce(commission, 0) DESC, employee_id LIMIT 2)
SELECT product_id, CAST(sum(qty) AS DECIMAL(22,2)) AS units, count(DISTINCT ik) AS invoices
FROM sales WHERE seller_id IN (SELECT employee_id FROM ch) AND product_id IN (SELECT product_id FROM bundles)
GROUP BY 1 HAVING count(DISTINCT ik) >= 5
"""

REORDER_SUGGESTIONS_SQL = SALES_VIEWS + """
SELECT product_id, warehouse_id, CAST(coalesce(qty, 0) AS DECIMAL(22,2)) AS qty, reorder_point,
       CAST(CASE WHEN max_qty > reorder_point THEN max_qty ELSE reorder_point END - coalesce(qty, 0) AS DECIMAL(22,2)) AS order_qty
FROM stk WHERE reorder_point IS NOT NULL AND coalesce(qty, 0) < reorder_point
"""

MONTHLY_CREDIT_USAGE_SQL = SALES_VIEWS + """
, b AS (SELECT customer_id, CAST(year(invoice_date) * 100 + month(invoice_date) AS INTEGER) AS month,
               CAST(sum(total) AS DECIMAL(38,2)) AS billed FROM inv GROUP BY 1, 2),
l AS (SELECT rtrim(customer_id) AS customer_id, credit_limit FROM customers)
SELECT b.customer_id, b.month, b.billed, CAST(coalesce(l.credit_limit, 0) AS DECIMAL(12,2)) AS credit_limit,
       CASE WHEN l.credit_limit IS NULL OR l.credit_limit = 0 THEN NULL
            ELSE CAST(b.billed AS DOUBLE) / CAST(l.credit_limit AS DOUBLE) END AS usage
FROM b LEFT JOIN l USING (customer_id)
"""

SALES_CUBE_SQL = SALES_VIEWS + """
, rows AS (SELECT CAST(year(invoice_date) AS VARCHAR) AS y, branch AS b, coalesce(category_id, 'unknown') AS c, ik, customer_id, qty, amount
           FROM sales LEFT JOIN prod USING (product_id))
SELECT coalesce(y, 'all') AS year, coalesce(b, 'all') AS branch, coalesce(c, 'all') AS category_id,
       CAST(sum(qty) AS DECIMAL(22,2)) AS units, CAST(sum(coalesce(amount, 0)) AS DECIMAL(38,4)) AS revenue,
       count(DISTINCT ik) AS invoices, count(DISTINCT customer_id) AS customers
FROM rows GROUP BY CUBE (y, b, c)
"""
