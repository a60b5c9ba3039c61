"""DuckDB reference SQL for the customer reports (see :mod:`.customers` and
:mod:`.concentration`)."""

from ..functions.sqltext import STAR_CTES, exact_ratio_sql as ratio, rounded_sql as r

# Per order: header customer and date, and the exact sum of its distinct lines.
_ORDERS = f"""{STAR_CTES},
ord AS (SELECT h.order_id, h.customer_id, h.order_date, h.region, h.ship_mode, h.state, h.city,
               COUNT(*) AS lines, SUM(l.quantity) AS units, SUM(l.sales) AS value,
               SUM(l.profit) AS profit
        FROM lines l JOIN hdr h ON l.order_id = h.order_id
        GROUP BY h.order_id, h.customer_id, h.order_date, h.region, h.ship_mode, h.state, h.city)"""

CUSTOMER_RFM = f"""
WITH {_ORDERS},
ref AS (SELECT MAX(order_date) AS d FROM ord)
SELECT customer_id, MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date,
       CAST((SELECT d FROM ref) - MAX(order_date) AS BIGINT) AS recency_days,
       COUNT(*) AS frequency, {r('SUM(value)')} AS monetary
FROM ord GROUP BY customer_id
"""

COHORT_RETENTION = f"""
WITH {STAR_CTES},
act AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS m FROM hdr),
fst AS (SELECT customer_id, MIN(m) AS c FROM act GROUP BY customer_id),
cells AS (SELECT f.c, a.m - f.c AS months_since, COUNT(*) AS active
          FROM act a JOIN fst f ON a.customer_id = f.customer_id GROUP BY 1, 2),
sizes AS (SELECT c, COUNT(*) AS cohort_size FROM fst GROUP BY c)
SELECT printf('%04d-%02d', CAST(floor(cells.c / 12) AS INT), CAST(cells.c % 12 + 1 AS INT)) AS cohort,
       CAST(months_since AS BIGINT) AS months_since, CAST(active AS BIGINT) AS active,
       CAST(cohort_size AS BIGINT) AS cohort_size,
       {ratio('active', 'cohort_size', 2, percent=True, scale=0)} AS retention_pct
FROM cells JOIN sizes ON cells.c = sizes.c
"""

CHURNED_CUSTOMERS = f"""
WITH {_ORDERS},
ref AS (SELECT MAX(order_date) AS d FROM ord),
pc AS (SELECT customer_id, MAX(order_date) AS last, SUM(value) AS revenue FROM ord
       GROUP BY customer_id),
f AS (SELECT cu.segment, pc.revenue, ((SELECT d FROM ref) - pc.last) > 365 AS churned
      FROM pc JOIN cust cu ON pc.customer_id = cu.customer_id)
SELECT segment, COUNT(*) AS customers, COUNT(*) FILTER (WHERE churned) AS churned,
       {ratio('COUNT(*) FILTER (WHERE churned)', 'COUNT(*)', 2, percent=True, scale=0)} AS churn_pct,
       {r('COALESCE(SUM(revenue) FILTER (WHERE churned), 0)')} AS churned_revenue
FROM f GROUP BY segment
"""

CUSTOMER_NAMESAKES = f"""
WITH {_ORDERS},
rev AS (SELECT customer_id, SUM(value) AS revenue FROM ord GROUP BY customer_id),
g AS (SELECT cu.customer_name, COUNT(*) AS customer_ids,
             string_agg(cu.customer_id, ',' ORDER BY cu.customer_id) AS ids,
             SUM(rev.revenue) AS revenue
      FROM cust cu LEFT JOIN rev ON cu.customer_id = rev.customer_id
      WHERE cu.customer_name IS NOT NULL GROUP BY cu.customer_name)
SELECT customer_name, customer_ids, ids, {r('revenue')} AS revenue FROM g WHERE customer_ids >= 2
"""

NEW_VS_RETURNING_REVENUE = f"""
WITH {_ORDERS},
fst AS (SELECT DISTINCT ON (customer_id) customer_id, order_id FROM ord
        ORDER BY customer_id, order_date, order_id),
f AS (SELECT o.*, o.order_id = fst.order_id AS is_first FROM ord o
      JOIN fst ON o.customer_id = fst.customer_id)
SELECT strftime(order_date, '%Y-%m') AS month,
       {r('COALESCE(SUM(value) FILTER (WHERE is_first), 0)')} AS new_revenue,
       {r('COALESCE(SUM(value) FILTER (WHERE NOT is_first), 0)')} AS returning_revenue,
       COUNT(*) FILTER (WHERE is_first) AS new_customers
FROM f GROUP BY 1
"""

ORDER_VALUE_BANDS = f"""
WITH {_ORDERS},
b AS (SELECT cu.segment, COALESCE(o.value, 0) AS value, o.lines,
             CASE WHEN COALESCE(o.value, 0) < 50 THEN 'under 50'
                  WHEN COALESCE(o.value, 0) < 250 THEN '50-250'
                  WHEN COALESCE(o.value, 0) < 1000 THEN '250-1000' ELSE '1000+' END AS value_band
      FROM ord o JOIN cust cu ON o.customer_id = cu.customer_id)
SELECT segment, value_band, COUNT(*) AS orders, {r('SUM(value)')} AS revenue,
       {ratio('SUM(lines)', 'COUNT(*)', 2, scale=0)} AS avg_lines
FROM b GROUP BY segment, value_band
"""

HOT_KEY_REVENUE_SPLIT = f"""
WITH {_ORDERS},
top AS (SELECT customer_id FROM ord GROUP BY customer_id
        ORDER BY SUM(value) DESC NULLS LAST, customer_id LIMIT 1),
m AS (SELECT strftime(order_date, '%Y-%m') AS month,
             COALESCE(SUM(value) FILTER (WHERE customer_id = (SELECT customer_id FROM top)), 0) AS t,
             COALESCE(SUM(value) FILTER (WHERE customer_id <> (SELECT customer_id FROM top)), 0) AS o,
             SUM(value) AS a
      FROM ord GROUP BY 1)
SELECT month, (SELECT customer_id FROM top) AS top_customer_id, {r('t')} AS top_revenue,
       {r('o')} AS other_revenue, {ratio('t', 'a', 2, percent=True)} AS top_share_pct
FROM m
"""

SEGMENT_REGION_MATRIX = f"""
WITH {_ORDERS},
c AS (SELECT o.region, cu.segment, COUNT(*) AS orders, SUM(o.value) AS revenue
      FROM ord o JOIN cust cu ON o.customer_id = cu.customer_id GROUP BY o.region, cu.segment),
w AS (SELECT *, SUM(revenue) OVER (PARTITION BY region) AS rt,
             SUM(revenue) OVER (PARTITION BY segment) AS st FROM c)
SELECT region, segment, orders, {r('revenue')} AS revenue,
       {ratio('revenue', 'rt', 2, percent=True)} AS region_share_pct,
       {ratio('revenue', 'st', 2, percent=True)} AS segment_share_pct
FROM w
"""

PARETO_CUSTOMERS = f"""
WITH {_ORDERS},
c AS (SELECT customer_id, COALESCE(SUM(value), 0) AS revenue FROM ord GROUP BY customer_id),
k AS (SELECT customer_id, revenue,
             ROW_NUMBER() OVER (ORDER BY revenue DESC, customer_id) AS rank,
             SUM(revenue) OVER (ORDER BY revenue DESC, customer_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             SUM(revenue) OVER () AS total FROM c)
SELECT customer_id, CAST(rank AS BIGINT) AS rank, {r('revenue')} AS revenue,
       {ratio('cum', 'total', 2, percent=True)} AS cum_share_pct
FROM k WHERE cum - revenue < 0.8 * total
"""

REVENUE_GINI = f"""
WITH {_ORDERS},
c AS (SELECT o.customer_id, COALESCE(SUM(o.value), 0) AS x FROM ord o GROUP BY o.customer_id),
s AS (SELECT c.x, cu.segment FROM c LEFT JOIN cust cu ON c.customer_id = cu.customer_id),
a AS (SELECT 'all' AS scope, x, ROW_NUMBER() OVER (ORDER BY x) AS i FROM s
      UNION ALL
      SELECT segment AS scope, x, ROW_NUMBER() OVER (PARTITION BY segment ORDER BY x) AS i FROM s)
SELECT scope, COUNT(*) AS customers,
       CASE WHEN SUM(x) <> 0 THEN 2 * CAST(SUM(i * x) AS DOUBLE) / (COUNT(*) * CAST(SUM(x) AS DOUBLE))
            - (COUNT(*) + 1) / CAST(COUNT(*) AS DOUBLE) END AS gini
FROM a GROUP BY scope
"""

INTER_ORDER_GAP = f"""
WITH {_ORDERS},
g AS (SELECT customer_id, order_date - LAG(order_date) OVER (PARTITION BY customer_id
                                                            ORDER BY order_date, order_id) AS gap
      FROM ord),
pc AS (SELECT customer_id, COUNT(gap) AS gaps, SUM(gap) AS days, MAX(gap) AS mx FROM g
       GROUP BY customer_id HAVING COUNT(gap) > 0)
SELECT cu.segment, COUNT(*) AS customers_with_gap, SUM(pc.gaps) AS gaps,
       {ratio('SUM(pc.days)', 'SUM(pc.gaps)', 2, scale=0)} AS avg_gap_days,
       CAST(MAX(pc.mx) AS BIGINT) AS max_gap_days
FROM pc JOIN cust cu ON pc.customer_id = cu.customer_id GROUP BY cu.segment
"""

CUSTOMER_LIFETIME_VALUE = f"""
WITH {_ORDERS},
yr AS (SELECT customer_id, year(order_date) AS year, COUNT(*) AS orders, SUM(value) AS revenue,
              SUM(profit) AS profit
       FROM ord WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
cu AS (SELECT customer_id, MIN(year) AS cohort_year, MAX(year) AS last_year,
              SUM(orders) AS orders, SUM(revenue) AS revenue, SUM(profit) AS profit,
              COUNT(*) AS active_years
       FROM yr GROUP BY customer_id),
ret AS (SELECT cu.cohort_year, COUNT(*) AS eligible,
               COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM yr n WHERE n.customer_id = y.customer_id
                                              AND n.year = y.year + 1)) AS retained
        FROM yr y JOIN cu ON y.customer_id = cu.customer_id
        WHERE y.year < (SELECT MAX(year) FROM yr)
        GROUP BY cu.cohort_year)
SELECT cu.customer_id, CAST(cu.cohort_year AS INT) AS cohort_year,
       CAST(cu.orders AS BIGINT) AS orders, {r('cu.revenue')} AS revenue,
       {r('cu.profit')} AS profit, CAST(cu.active_years AS BIGINT) AS active_years,
       {ratio('cu.revenue', '(cu.last_year - cu.cohort_year + 1)', 2)} AS annual_revenue,
       {ratio('ret.retained', 'ret.eligible', 1, percent=True, scale=0)} AS cohort_retention_pct,
       {ratio('cu.revenue * ret.retained', '(cu.last_year - cu.cohort_year + 1) * ret.eligible', 2)}
           AS projected_revenue
FROM cu LEFT JOIN ret ON cu.cohort_year = ret.cohort_year
"""

CUSTOMER_HISTORY_VERSIONS = """
WITH lines AS (SELECT DISTINCT row_id, customer_id, customer_name, segment, order_date
               FROM order_lines WHERE customer_id IS NOT NULL),
seen AS (SELECT *, ROW_NUMBER() OVER w AS place, LAG(customer_name) OVER w AS name_before,
                LAG(segment) OVER w AS segment_before
         FROM lines WINDOW w AS (PARTITION BY customer_id ORDER BY order_date NULLS FIRST, row_id))
SELECT customer_id, ROW_NUMBER() OVER w AS version, customer_name, segment, order_date AS valid_from,
       LEAD(order_date) OVER w AS valid_to, LEAD(row_id) OVER w IS NULL AS is_current
FROM seen
WHERE place = 1 OR customer_name IS DISTINCT FROM name_before OR segment IS DISTINCT FROM segment_before
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date NULLS FIRST, row_id)
"""
