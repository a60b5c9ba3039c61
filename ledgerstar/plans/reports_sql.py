"""DuckDB reference SQL for the reports in :mod:`ledgerstar.plans.reports`.

Each constant states what its report returns, over views named after the
tables; tests run it with DuckDB and compare with the Spark plan.
"""

from ..functions.sqltext import STAR_CTES, exact_ratio_sql as ratio, rounded_sql as r

SUBCATEGORY_PROFITABILITY = f"""
WITH {STAR_CTES},
g AS (SELECT p.category, p.sub_category, SUM(l.sales) AS revenue, SUM(l.profit) AS profit
      FROM lines l JOIN prod p ON l.product_id = p.product_id
      GROUP BY p.category, p.sub_category)
SELECT category, sub_category, {r('revenue')} AS revenue, {r('profit')} AS profit,
       {ratio('profit', 'revenue', 1, percent=True)} AS margin_pct
FROM g ORDER BY 4 NULLS FIRST, category, sub_category
"""

TOP_SUBCATEGORIES_BY_REGION = f"""
WITH {STAR_CTES},
g AS (SELECT h.region, p.sub_category, SUM(l.sales) AS revenue
      FROM lines l JOIN hdr h ON l.order_id = h.order_id
      JOIN prod p ON l.product_id = p.product_id
      GROUP BY h.region, p.sub_category),
k AS (SELECT *, RANK() OVER (PARTITION BY region ORDER BY revenue DESC) AS rnk FROM g)
SELECT region, sub_category, {r('revenue')} AS revenue, CAST(rnk AS BIGINT) AS rnk
FROM k WHERE rnk <= 3 ORDER BY region NULLS FIRST, rnk, sub_category
"""

MONTHLY_REVENUE_GROWTH = f"""
WITH {STAR_CTES},
m AS (SELECT strftime(h.order_date, '%Y-%m') AS month, SUM(l.sales) AS revenue
      FROM lines l JOIN hdr h ON l.order_id = h.order_id GROUP BY 1),
p AS (SELECT month, revenue, LAG(revenue) OVER (ORDER BY month) AS prev FROM m)
SELECT month, {r('revenue')} AS revenue, {r('prev')} AS prev_month,
       {ratio('revenue - prev', 'prev', 1, percent=True)} AS growth_pct
FROM p ORDER BY month
"""

DISCOUNT_BAND_IMPACT = f"""
WITH {STAR_CTES},
b AS (SELECT CASE WHEN discount = 0 THEN '0%' WHEN discount <= 0.20 THEN '1-20%'
                  WHEN discount <= 0.40 THEN '21-40%' ELSE '40%+' END AS discount_band,
             COUNT(*) AS line_items, SUM(sales) AS revenue, SUM(profit) AS profit,
             SUM(quantity) AS units, MIN(discount) AS low
      FROM lines GROUP BY 1)
SELECT discount_band, line_items, {r('revenue')} AS revenue, {r('profit')} AS profit,
       {ratio('profit', 'revenue', 1, percent=True)} AS margin_pct,
       {ratio('units', 'line_items', 2, scale=0)} AS avg_qty
FROM b ORDER BY low
"""

TOP_CUSTOMERS = f"""
WITH {STAR_CTES},
c AS (SELECT h.customer_id, SUM(l.sales) AS revenue, COUNT(DISTINCT l.order_id) AS orders
      FROM lines l JOIN hdr h ON l.order_id = h.order_id GROUP BY h.customer_id),
t AS (SELECT SUM(revenue) AS total FROM c)
SELECT cu.customer_name, cu.segment, {r('c.revenue')} AS revenue, c.orders,
       {ratio('c.revenue', 'c.orders', 2)} AS avg_order_value,
       {ratio('c.revenue', 't.total', 2, percent=True)} AS pct_of_total
FROM c JOIN cust cu ON c.customer_id = cu.customer_id CROSS JOIN t
ORDER BY ROUND(c.revenue, 2) DESC, c.customer_id LIMIT 10
"""

CUMULATIVE_REVENUE = f"""
WITH {STAR_CTES},
y AS (SELECT strftime(h.order_date, '%Y') AS year, SUM(l.sales) AS revenue
      FROM lines l JOIN hdr h ON l.order_id = h.order_id GROUP BY 1)
SELECT year, {r('revenue')} AS revenue,
       {r('SUM(revenue) OVER (ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')}
         AS cumulative
FROM y ORDER BY year
"""

REPEAT_RATE_BY_SEGMENT = f"""
WITH {STAR_CTES},
pc AS (SELECT customer_id, COUNT(*) AS orders FROM hdr GROUP BY customer_id),
s AS (SELECT cu.segment, COUNT(*) AS customers,
             SUM(CASE WHEN pc.orders = 1 THEN 1 ELSE 0 END) AS one_time,
             SUM(CASE WHEN pc.orders > 1 THEN 1 ELSE 0 END) AS repeat_customers,
             SUM(pc.orders) AS all_orders
      FROM pc JOIN cust cu ON pc.customer_id = cu.customer_id GROUP BY cu.segment)
SELECT segment, customers, CAST(one_time AS BIGINT) AS one_time,
       CAST(repeat_customers AS BIGINT) AS repeat_customers,
       {ratio('repeat_customers', 'customers', 1, percent=True, scale=0)} AS repeat_pct,
       {ratio('all_orders', 'customers', 2, scale=0)} AS avg_orders
FROM s ORDER BY repeat_pct DESC, segment
"""

SHIPPING_SPEED = f"""
WITH {STAR_CTES},
d AS (SELECT ship_mode, region, CAST(ship_date - order_date AS BIGINT) AS days
      FROM hdr WHERE ship_date IS NOT NULL),
g AS (SELECT ship_mode, region, COUNT(*) AS orders, SUM(days) AS total_days,
             MAX(days) AS max_days FROM d GROUP BY ship_mode, region)
SELECT ship_mode, region, orders, {ratio('total_days', 'orders', 2, scale=0)} AS avg_days,
       max_days
FROM g ORDER BY ship_mode NULLS FIRST, avg_days DESC, region
"""

RETURN_RATE_BY_CATEGORY = f"""
WITH {STAR_CTES},
ret AS (SELECT DISTINCT order_id FROM order_returns WHERE returned = 'Yes'),
oc AS (SELECT DISTINCT l.order_id, p.category FROM lines l JOIN prod p
       ON l.product_id = p.product_id),
g AS (SELECT oc.category, COUNT(*) AS orders, COUNT(ret.order_id) AS returned_orders
      FROM oc LEFT JOIN ret ON oc.order_id = ret.order_id GROUP BY oc.category)
SELECT category, orders, returned_orders,
       {ratio('returned_orders', 'orders', 1, percent=True, scale=0)} AS return_rate_pct
FROM g ORDER BY return_rate_pct DESC, category
"""

LOSSES_BY_MANAGER = f"""
WITH {STAR_CTES},
g AS (SELECT m.manager, MIN(h.region) AS region, p.sub_category,
             SUM(l.sales) AS revenue, SUM(l.profit) AS profit
      FROM lines l JOIN hdr h ON l.order_id = h.order_id
      JOIN prod p ON l.product_id = p.product_id
      JOIN region_managers m ON h.region = m.region
      GROUP BY m.manager, p.sub_category)
SELECT manager, region, sub_category, {r('revenue')} AS revenue, {r('profit')} AS profit
FROM g WHERE profit < 0 ORDER BY 5, manager, sub_category
"""
