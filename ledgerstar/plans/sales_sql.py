"""DuckDB reference SQL for the sales, basket and reconciliation reports."""

from ..functions.sqltext import STAR_CTES, exact_ratio_sql as ratio, rounded_sql as r
from .customers_sql import _ORDERS

_BAND = ("CASE WHEN discount = 0 THEN '0%' WHEN discount <= 0.20 THEN '1-20%' "
         "WHEN discount <= 0.40 THEN '21-40%' ELSE '40%+' END")

YEARLY_CATEGORY_GROWTH = f"""
WITH {STAR_CTES},
c AS (SELECT p.category, year(h.order_date) AS year, SUM(l.sales) AS revenue
      FROM lines l JOIN hdr h ON l.order_id = h.order_id JOIN prod p ON l.product_id = p.product_id
      GROUP BY 1, 2)
SELECT c.category, CAST(c.year AS INT) AS year, {r('c.revenue')} AS revenue,
       {r('p.revenue')} AS prev_revenue,
       {ratio('c.revenue - p.revenue', 'p.revenue', 2, percent=True)} AS growth_pct
FROM c LEFT JOIN c p ON c.category = p.category AND c.year = p.year + 1
"""

PRODUCT_SALES_BY_SEGMENT = f"""
WITH {STAR_CTES}
SELECT l.product_id, p.product_name, cu.segment, COUNT(*) AS lines, SUM(l.quantity) AS units,
       {r('SUM(l.sales)')} AS revenue
FROM lines l JOIN hdr h ON l.order_id = h.order_id JOIN prod p ON l.product_id = p.product_id
JOIN cust cu ON h.customer_id = cu.customer_id
GROUP BY ALL
"""

ROLLING_QUARTER_REVENUE = f"""
WITH {_ORDERS},
m AS (SELECT region, year(order_date) * 12 + month(order_date) - 1 AS m, SUM(value) AS revenue
      FROM ord GROUP BY 1, 2)
SELECT region, printf('%04d-%02d', CAST(floor(m / 12) AS INT), CAST(m % 12 + 1 AS INT)) AS month,
       {r('revenue')} AS revenue,
       {r('SUM(revenue) OVER (PARTITION BY region ORDER BY m RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)')}
         AS trailing_3m
FROM m
"""

REVENUE_CUBE = f"""
WITH {STAR_CTES},
b AS (SELECT h.region, p.category, cu.segment, l.sales, l.profit
      FROM lines l JOIN hdr h ON l.order_id = h.order_id JOIN prod p ON l.product_id = p.product_id
      JOIN cust cu ON h.customer_id = cu.customer_id)
SELECT region, category, segment,
       CAST(grouping(region) + grouping(category) + grouping(segment) AS INT) AS level,
       (CASE WHEN grouping(region) = 1 THEN '-' ELSE 'r' END) ||
       (CASE WHEN grouping(category) = 1 THEN '-' ELSE 'c' END) ||
       (CASE WHEN grouping(segment) = 1 THEN '-' ELSE 's' END) AS rolled,
       COUNT(*) AS lines, {r('SUM(sales)')} AS revenue, {r('SUM(profit)')} AS profit
FROM b GROUP BY CUBE (region, category, segment)
"""

REGION_YEAR_PIVOT = f"""
WITH {_ORDERS}
SELECT region,
       {r('COALESCE(SUM(value) FILTER (WHERE year(order_date) = 2014), 0)')} AS y2014,
       {r('COALESCE(SUM(value) FILTER (WHERE year(order_date) = 2015), 0)')} AS y2015,
       {r('COALESCE(SUM(value) FILTER (WHERE year(order_date) = 2016), 0)')} AS y2016,
       {r('COALESCE(SUM(value) FILTER (WHERE year(order_date) = 2017), 0)')} AS y2017,
       {r('COALESCE(SUM(value), 0)')} AS total
FROM ord GROUP BY region
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
WITH {STAR_CTES},
c AS (SELECT p.category, l.product_id, p.product_name, SUM(l.sales) AS revenue,
             SUM(l.quantity) AS units
      FROM lines l JOIN prod p ON l.product_id = p.product_id GROUP BY 1, 2, 3),
k AS (SELECT *, RANK() OVER (PARTITION BY category ORDER BY revenue DESC) AS rnk FROM c)
SELECT category, product_id, product_name, {r('revenue')} AS revenue, CAST(units AS BIGINT) AS units,
       CAST(rnk AS BIGINT) AS rnk
FROM k WHERE rnk <= 5
"""

BASKET_SIZE_STATS = f"""
WITH {_ORDERS}
SELECT strftime(order_date, '%Y-%m') AS month, COUNT(*) AS orders,
       {ratio('SUM(lines)', 'COUNT(*)', 2, scale=0)} AS avg_lines,
       {ratio('SUM(units)', 'COUNT(units)', 2, scale=0)} AS avg_units,
       {ratio('SUM(value)', 'COUNT(value)', 2)} AS avg_order_value,
       MAX(lines) AS max_lines
FROM ord GROUP BY 1
"""

SHIP_MODE_MIX = f"""
WITH {_ORDERS},
c AS (SELECT region, ship_mode, COUNT(*) AS orders, SUM(value) AS value, COUNT(value) AS nv
      FROM ord GROUP BY 1, 2)
SELECT region, ship_mode, orders,
       {ratio('orders', 'SUM(orders) OVER (PARTITION BY region)', 2, percent=True, scale=0)} AS share_pct,
       {ratio('value', 'nv', 2)} AS avg_order_value
FROM c
"""

SHIPPING_DAYS_HISTOGRAM = f"""
WITH {STAR_CTES},
c AS (SELECT ship_mode, CAST(ship_date - order_date AS BIGINT) AS days, COUNT(*) AS orders
      FROM hdr WHERE ship_date IS NOT NULL GROUP BY 1, 2)
SELECT ship_mode, days, orders,
       {ratio('SUM(orders) OVER (PARTITION BY ship_mode ORDER BY days)',
              'SUM(orders) OVER (PARTITION BY ship_mode)', 2, percent=True, scale=0)} AS cum_pct
FROM c
"""

STATE_CITY_REVENUE = f"""
WITH {_ORDERS},
c AS (SELECT state, city, COUNT(*) AS orders, SUM(value) AS revenue FROM ord GROUP BY 1, 2)
SELECT state, city, orders, {r('revenue')} AS revenue,
       CAST(RANK() OVER (PARTITION BY state ORDER BY revenue DESC NULLS LAST) AS BIGINT) AS rnk
FROM c
"""

DAILY_REVENUE_ANOMALIES = f"""
WITH {_ORDERS},
d AS (SELECT order_date, SUM(value) AS revenue FROM ord GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(MIN(order_date), MAX(order_date), INTERVAL 1 DAY)) AS DATE)
               AS order_date FROM ord),
f AS (SELECT cal.order_date, COALESCE(d.revenue, 0) AS revenue FROM cal LEFT JOIN d
      ON cal.order_date = d.order_date),
s AS (SELECT order_date, revenue,
             COUNT(*) OVER w AS n, SUM(revenue) OVER w AS ts,
             AVG(CAST(revenue AS DOUBLE)) OVER w AS mean,
             STDDEV_POP(CAST(revenue AS DOUBLE)) OVER w AS sd
      FROM f WINDOW w AS (ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT order_date, {r('revenue')} AS revenue, {ratio('ts', '28', 2)} AS trailing_mean,
       (CAST(revenue AS DOUBLE) - mean) / sd AS z
FROM s WHERE n = 28 AND sd > 0 AND abs((CAST(revenue AS DOUBLE) - mean) / sd) > 3
"""

WEEKDAY_REVENUE_PROFILE = f"""
WITH {_ORDERS}
SELECT CAST(isodow(order_date) AS INT) AS weekday, COUNT(*) AS orders,
       {r('SUM(value)')} AS revenue, {ratio('SUM(value)', 'COUNT(*)', 2)} AS avg_order_value
FROM ord GROUP BY 1
"""

DISCOUNT_BAND_BY_CATEGORY = f"""
WITH {STAR_CTES}
SELECT p.category, {_BAND} AS discount_band, COUNT(*) AS line_items,
       {r('SUM(l.sales)')} AS revenue, {r('SUM(l.profit)')} AS profit,
       {ratio('SUM(l.profit)', 'SUM(l.sales)', 2, percent=True)} AS margin_pct,
       {ratio('SUM(l.quantity)', 'COUNT(*)', 2, scale=0)} AS avg_qty
FROM lines l JOIN prod p ON l.product_id = p.product_id GROUP BY 1, 2
"""

MONTHLY_SEASONALITY_INDEX = f"""
WITH {_ORDERS},
c AS (SELECT year(order_date) AS y, month(order_date) AS m, SUM(value) AS revenue FROM ord
      GROUP BY 1, 2),
i AS (SELECT m, CAST(revenue * 12 AS DECIMAL(38, 10)) / CAST(SUM(revenue) OVER (PARTITION BY y)
                                                               AS DECIMAL(38, 10)) AS idx FROM c)
SELECT CAST(m AS INT) AS month_of_year, COUNT(*) AS years, round(AVG(idx), 2) AS avg_index,
       round(MIN(idx), 2) AS min_index, round(MAX(idx), 2) AS max_index
FROM i GROUP BY m
"""

PRODUCT_LIFECYCLE = f"""
WITH {STAR_CTES}
SELECT l.product_id, MIN(h.order_date) AS first_sold, MAX(h.order_date) AS last_sold,
       COUNT(DISTINCT strftime(h.order_date, '%Y-%m')) AS active_months, COUNT(*) AS lines,
       CAST(SUM(l.quantity) AS BIGINT) AS units, {r('SUM(l.sales)')} AS revenue,
       {r('SUM(l.profit)')} AS profit
FROM lines l JOIN hdr h ON l.order_id = h.order_id GROUP BY l.product_id
"""

LATE_ARRIVAL_REPORT = f"""
WITH {STAR_CTES},
g AS (SELECT strftime(extracted_at, '%Y-%m') AS arrival_month,
             CAST(extracted_at AS DATE) - order_date AS lag, sales FROM lines)
SELECT arrival_month, COUNT(*) AS lines, COUNT(*) FILTER (WHERE lag > 30) AS late_lines,
       CAST(MAX(lag) AS BIGINT) AS max_lag_days,
       {r('COALESCE(SUM(sales) FILTER (WHERE lag > 30), 0)')} AS late_revenue
FROM g GROUP BY 1
"""

MANAGER_SCORECARD = f"""
WITH {_ORDERS},
ret AS (SELECT DISTINCT order_id FROM order_returns WHERE returned = 'Yes'),
pr AS (SELECT o.region, COUNT(*) AS orders, SUM(o.value) AS revenue, SUM(o.profit) AS profit,
              COUNT(ret.order_id) AS returned_orders
       FROM ord o LEFT JOIN ret ON o.order_id = ret.order_id GROUP BY o.region),
g AS (SELECT m.manager, MIN(m.region) AS region, COALESCE(SUM(pr.orders), 0) AS orders,
             COALESCE(SUM(pr.revenue), 0) AS revenue, COALESCE(SUM(pr.profit), 0) AS profit,
             COALESCE(SUM(pr.returned_orders), 0) AS returned_orders
      FROM region_managers m LEFT JOIN pr ON m.region = pr.region GROUP BY m.manager)
SELECT manager, region, CAST(orders AS BIGINT) AS orders, {r('revenue')} AS revenue,
       {r('profit')} AS profit, {ratio('profit', 'revenue', 2, percent=True)} AS margin_pct,
       CAST(returned_orders AS BIGINT) AS returned_orders,
       {ratio('returned_orders', 'orders', 2, percent=True, scale=0)} AS return_rate_pct
FROM g
"""

RETURNED_REVENUE_BY_REGION = f"""
WITH {STAR_CTES},
ret AS (SELECT DISTINCT order_id FROM order_returns WHERE returned = 'Yes'),
b AS (SELECT h.region, p.category, l.sales, l.profit, ret.order_id IS NOT NULL AS is_ret
      FROM lines l JOIN hdr h ON l.order_id = h.order_id JOIN prod p ON l.product_id = p.product_id
      LEFT JOIN ret ON l.order_id = ret.order_id)
SELECT region, category, COUNT(*) FILTER (WHERE is_ret) AS returned_lines,
       {r('COALESCE(SUM(sales) FILTER (WHERE is_ret), 0)')} AS returned_revenue,
       {r('COALESCE(SUM(profit) FILTER (WHERE is_ret), 0)')} AS returned_profit,
       {ratio('COALESCE(SUM(sales) FILTER (WHERE is_ret), 0)', 'SUM(sales)', 2, percent=True)}
         AS share_pct
FROM b GROUP BY 1, 2
"""

UNIT_PRICE_OUTLIERS = f"""
WITH {STAR_CTES},
u AS (SELECT row_id, product_id, CAST(sales AS DOUBLE) / quantity AS unit_price FROM lines
      WHERE sales IS NOT NULL AND quantity > 0),
q AS (SELECT product_id, quantile_cont(unit_price, 0.25) AS q1,
             quantile_cont(unit_price, 0.75) AS q3 FROM u GROUP BY product_id)
SELECT u.row_id, u.product_id, u.unit_price, q.q1, q.q3
FROM u JOIN q ON u.product_id = q.product_id
WHERE u.unit_price < q.q1 - 1.5 * (q.q3 - q.q1) OR u.unit_price > q.q3 + 1.5 * (q.q3 - q.q1)
"""

SUBCATEGORY_AFFINITY = f"""
WITH {STAR_CTES},
os AS (SELECT DISTINCT l.order_id, p.sub_category FROM lines l JOIN prod p
       ON l.product_id = p.product_id WHERE p.sub_category IS NOT NULL),
n AS (SELECT COUNT(DISTINCT order_id) AS n FROM lines),
single AS (SELECT sub_category, COUNT(*) AS c FROM os GROUP BY 1),
pairs AS (SELECT a.sub_category AS sub_category_a, b.sub_category AS sub_category_b,
                 COUNT(*) AS n_both
          FROM os a JOIN os b ON a.order_id = b.order_id AND a.sub_category < b.sub_category
          GROUP BY 1, 2)
SELECT sub_category_a, sub_category_b, n_both AS "both",
       {ratio('n_both', '(SELECT n FROM n)', 2, percent=True, scale=0)} AS support_pct,
       {ratio('n_both * (SELECT n FROM n)', 'sa.c * sb.c', 2, scale=0)} AS lift
FROM pairs JOIN single sa ON pairs.sub_category_a = sa.sub_category
JOIN single sb ON pairs.sub_category_b = sb.sub_category
"""

TOP_PRODUCT_PAIRS = f"""
WITH op AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL),
p AS (SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, COUNT(*) AS orders
      FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_id < b.product_id
      GROUP BY 1, 2)
SELECT product_id_a, product_id_b, orders,
       CAST(ROW_NUMBER() OVER (ORDER BY orders DESC, product_id_a, product_id_b) AS BIGINT) AS rnk
FROM p ORDER BY orders DESC, product_id_a, product_id_b LIMIT 100
"""

REPORT_RECONCILIATION = f"""
WITH {STAR_CTES},
t AS (SELECT CAST(SUM(sales) AS DECIMAL(38, 4)) AS total FROM lines),
pc AS (SELECT customer_id, COUNT(*) AS orders FROM hdr GROUP BY 1),
s AS (SELECT cu.segment, COUNT(*) AS customers, COUNT(*) FILTER (WHERE orders = 1) AS one_time,
             COUNT(*) FILTER (WHERE orders > 1) AS rep
      FROM pc JOIN cust cu ON pc.customer_id = cu.customer_id GROUP BY 1),
checks AS (
  SELECT 'total_sales_by_subcategory' AS check_name, (SELECT total FROM t) AS expected,
         CAST(SUM(l.sales) AS DECIMAL(38, 4)) AS actual
  FROM lines l JOIN prod p ON l.product_id = p.product_id
  UNION ALL
  SELECT 'total_sales_by_month', (SELECT total FROM t), CAST(SUM(l.sales) AS DECIMAL(38, 4))
  FROM lines l JOIN hdr h ON l.order_id = h.order_id
  UNION ALL
  SELECT 'total_sales_by_band', (SELECT total FROM t), CAST(SUM(sales) AS DECIMAL(38, 4)) FROM lines
  UNION ALL
  SELECT 'total_sales_by_year', (SELECT total FROM t), CAST(SUM(l.sales) AS DECIMAL(38, 4))
  FROM lines l JOIN hdr h ON l.order_id = h.order_id
  UNION ALL
  SELECT 'customers_split', CAST(SUM(customers) AS DECIMAL(38, 4)),
         CAST(SUM(one_time) + SUM(rep) AS DECIMAL(38, 4)) FROM s)
SELECT check_name, expected, actual, COALESCE(expected = actual, false) AS ok FROM checks
"""

DISCOUNT_MARGIN_SLOPE = """
WITH lines AS (SELECT DISTINCT row_id, product_id, sub_category, discount, sales, profit FROM order_lines),
products AS (SELECT product_id, ARG_MIN(ROW(sub_category), row_id)[1] AS sub_category
             FROM lines WHERE product_id IS NOT NULL GROUP BY product_id),
points AS (SELECT p.sub_category, l.discount AS x, CAST(l.profit AS DOUBLE) / CAST(l.sales AS DOUBLE) AS y
           FROM lines l JOIN products p ON l.product_id = p.product_id
           WHERE l.sales <> 0 AND l.profit IS NOT NULL)
SELECT sub_category, COUNT(*) AS lines, REGR_SLOPE(y, x) AS slope, REGR_INTERCEPT(y, x) AS intercept,
       REGR_R2(y, x) AS r2
FROM points GROUP BY sub_category HAVING COUNT(DISTINCT x) >= 2
"""
