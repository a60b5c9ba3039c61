"""DuckDB reference SQL for the normalisation and integrity jobs."""

from ..functions.sqltext import CUSTOMER_CTE, HEADER_CTE, PRODUCT_CTE
from ..functions.sqltext import exact_ratio_sql as ratio

# The star as the checks see it: first-line dimensions, every input row as an item.
_STAR = f"""{CUSTOMER_CTE},
{PRODUCT_CTE},
{HEADER_CTE},
items AS (SELECT row_id, order_id, product_id, sales, quantity, discount, profit
          FROM order_lines)"""

EXTRACT_CUSTOMERS = f"WITH {CUSTOMER_CTE} SELECT * FROM cust"
EXTRACT_PRODUCTS = f"WITH {PRODUCT_CTE} SELECT * FROM prod"
EXTRACT_ORDERS = f"WITH {HEADER_CTE} SELECT * FROM hdr"
EXTRACT_ORDER_ITEMS = ("SELECT row_id, order_id, product_id, sales, quantity, discount, profit "
                       "FROM order_lines")

CHECK_PRIMARY_KEYS = f"""
WITH {_STAR},
k AS (
  SELECT 'customers' AS table_name, 'customer_id' AS column_name, customer_id IS NULL AS key_null,
         COUNT(*) AS n FROM cust GROUP BY customer_id
  UNION ALL SELECT 'products', 'product_id', product_id IS NULL, COUNT(*) FROM prod GROUP BY product_id
  UNION ALL SELECT 'orders', 'order_id', order_id IS NULL, COUNT(*) FROM hdr GROUP BY order_id
  UNION ALL SELECT 'order_items', 'row_id', row_id IS NULL, COUNT(*) FROM items GROUP BY row_id)
SELECT table_name, column_name,
       CAST(COALESCE(SUM(CASE WHEN key_null OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations
FROM k GROUP BY 1, 2
"""

CHECK_NOT_NULL = f"""
WITH {_STAR}
SELECT 'customers' AS table_name, 'customer_name' AS column_name,
       COUNT(*) FILTER (WHERE customer_name IS NULL) AS violations FROM cust
UNION ALL SELECT 'customers', 'segment', COUNT(*) FILTER (WHERE segment IS NULL) FROM cust
UNION ALL SELECT 'products', 'product_name', COUNT(*) FILTER (WHERE product_name IS NULL) FROM prod
UNION ALL SELECT 'products', 'category', COUNT(*) FILTER (WHERE category IS NULL) FROM prod
UNION ALL SELECT 'products', 'sub_category', COUNT(*) FILTER (WHERE sub_category IS NULL) FROM prod
UNION ALL SELECT 'orders', 'order_date', COUNT(*) FILTER (WHERE order_date IS NULL) FROM hdr
UNION ALL SELECT 'orders', 'customer_id', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM hdr
UNION ALL SELECT 'orders', 'region', COUNT(*) FILTER (WHERE region IS NULL) FROM hdr
UNION ALL SELECT 'order_items', 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM items
UNION ALL SELECT 'order_items', 'product_id', COUNT(*) FILTER (WHERE product_id IS NULL) FROM items
UNION ALL SELECT 'order_items', 'sales', COUNT(*) FILTER (WHERE sales IS NULL) FROM items
UNION ALL SELECT 'order_items', 'quantity', COUNT(*) FILTER (WHERE quantity IS NULL) FROM items
UNION ALL SELECT 'order_items', 'discount', COUNT(*) FILTER (WHERE discount IS NULL) FROM items
UNION ALL SELECT 'order_items', 'profit', COUNT(*) FILTER (WHERE profit IS NULL) FROM items
"""

CHECK_FOREIGN_KEYS = f"""
WITH {_STAR}
SELECT 'orders' AS table_name, 'customer_id' AS column_name, COUNT(*) AS violations
FROM hdr WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM cust)
UNION ALL SELECT 'order_items', 'order_id', COUNT(*) FROM items
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM hdr)
UNION ALL SELECT 'order_items', 'product_id', COUNT(*) FROM items
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM prod)
"""

LOAD_AUDIT = """
WITH c AS (SELECT COUNT(*) AS flat_rows, COUNT(DISTINCT customer_id) AS customers,
                  COUNT(DISTINCT product_id) AS products, COUNT(DISTINCT order_id) AS orders
           FROM order_lines)
SELECT 'flat_rows' AS metric, flat_rows AS value FROM c
UNION ALL SELECT 'customers', customers FROM c
UNION ALL SELECT 'products', products FROM c
UNION ALL SELECT 'orders', orders FROM c
UNION ALL SELECT 'order_items', flat_rows FROM c
UNION ALL SELECT 'duplicate_order_headers', flat_rows - orders FROM c
"""


def _conflicts(entity: str, key: str, attributes: tuple[str, ...]) -> str:
    parts = []
    for a in attributes:
        parts.append(f"""
  SELECT '{entity}' AS entity, {key} AS key, '{a}' AS attribute,
         COUNT(DISTINCT COALESCE(CAST({a} AS VARCHAR), chr(0) || 'null')) AS variants,
         COUNT(*) AS lines
  FROM order_lines WHERE {key} IS NOT NULL GROUP BY {key}""")
    return "\n  UNION ALL".join(parts)


ATTRIBUTE_CONFLICTS = ("SELECT * FROM (" + "\n  UNION ALL".join([
    _conflicts("customer", "customer_id", ("customer_name", "segment")),
    _conflicts("product", "product_id", ("product_name", "category", "sub_category")),
    _conflicts("order", "order_id", ("order_date", "ship_date", "ship_mode", "customer_id", "city",
                                     "state", "postal_code", "region")),
]) + "\n) WHERE variants > 1")

DUPLICATE_LINES = """
WITH v AS (SELECT row_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM order_lines) GROUP BY row_id),
c AS (SELECT row_id, COUNT(*) AS copies FROM order_lines GROUP BY row_id HAVING COUNT(*) > 1)
SELECT c.row_id, c.copies, v.n = 1 AS identical FROM c JOIN v ON c.row_id = v.row_id
"""

SHIP_DATE_ANOMALIES = """
SELECT order_id, COUNT(*) AS lines,
       CAST(MIN(ship_date - order_date) AS BIGINT) AS min_ship_days,
       CAST(MAX(ship_date - order_date) AS BIGINT) AS max_ship_days,
       MIN(ship_date - order_date) < 0 AS negative
FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id
HAVING COUNT(*) FILTER (WHERE ship_date < order_date) > 0
    OR COUNT(DISTINCT ship_date) > 1
"""

RETURNS_REFERENCE_CHECK = """
WITH known AS (SELECT DISTINCT order_id FROM order_lines WHERE order_id IS NOT NULL),
l AS (SELECT order_id, COUNT(*) AS listings,
             string_agg(DISTINCT returned, ',' ORDER BY returned) AS flag_values
      FROM order_returns WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT l.order_id, l.listings,
       EXISTS (SELECT 1 FROM known k WHERE k.order_id = l.order_id) AS known,
       EXISTS (SELECT 1 FROM known k WHERE trim(k.order_id) = trim(l.order_id)) AS trimmed_known,
       l.flag_values
FROM l
"""

REGION_MANAGER_COVERAGE = """
WITH l AS (SELECT region, COUNT(*) AS lines FROM order_lines GROUP BY region)
SELECT COALESCE(l.region, m.region) AS region, CAST(COALESCE(l.lines, 0) AS BIGINT) AS lines,
       m.manager
FROM l FULL OUTER JOIN region_managers m ON l.region IS NOT DISTINCT FROM m.region
"""

# Lines once per row_id; per state the region on most lines (ties: smallest
# name), then every other region of the state with its lines and share.
REGION_DRIFT = """
WITH l AS (SELECT DISTINCT row_id, state, region FROM order_lines WHERE state IS NOT NULL),
c AS (SELECT state, region, COUNT(*) AS lines FROM l GROUP BY state, region),
u AS (SELECT state, region AS usual_region FROM (
        SELECT state, region, row_number() OVER (PARTITION BY state ORDER BY lines DESC, region) AS k
        FROM c WHERE region IS NOT NULL) WHERE k = 1),
t AS (SELECT state, SUM(lines) AS state_lines FROM c GROUP BY state)
SELECT c.state, u.usual_region, c.region, CAST(c.lines AS BIGINT) AS lines,
       """ + ratio("c.lines", "t.state_lines", 2, percent=True, scale=0) + """ AS share_pct
FROM c LEFT JOIN u ON c.state = u.state JOIN t ON c.state = t.state
WHERE c.region IS DISTINCT FROM u.usual_region
"""
