"""DuckDB reference SQL for the storing and streaming jobs in :mod:`.jobs`.

Each states the table a job leaves behind, over views named after the input
tables.
"""

from .functions.sqltext import CUSTOMER_CTE, HEADER_CTE, LINES_CTE, PRODUCT_CTE

DEDUPLICATED_EXTRACT = f"""
WITH {LINES_CTE}
SELECT row_id, order_id, order_date, customer_id, product_id, sales, profit, extracted_at FROM lines
"""

RESTARTABLE_LINE_INGEST = f"WITH {LINES_CTE} SELECT * FROM lines"

PARTITIONED_LINE_ARCHIVE = f"""
WITH {LINES_CTE}
SELECT CAST(year(order_date) AS INT) AS order_year, CAST(month(order_date) AS INT) AS order_month,
       COUNT(*) AS lines, CAST(SUM(sales) AS DECIMAL(38, 4)) AS revenue
FROM lines GROUP BY 1, 2
"""

WRITE_STAR = f"""
WITH {LINES_CTE}, {CUSTOMER_CTE}, {PRODUCT_CTE}, {HEADER_CTE}
SELECT 'customers' AS table_name, COUNT(*) AS rows FROM cust
UNION ALL SELECT 'products', COUNT(*) FROM prod
UNION ALL SELECT 'orders', COUNT(*) FROM hdr
UNION ALL SELECT 'order_items', COUNT(*) FROM lines
"""

STREAMING_MONTHLY_REVENUE = f"""
WITH {LINES_CTE}
SELECT strftime(order_date, '%Y-%m') AS month, COUNT(*) AS lines,
       CAST(SUM(sales) AS DECIMAL(38, 4)) AS revenue
FROM lines GROUP BY 1
"""

STREAMING_DAILY_REGION_REVENUE = f"""
WITH {LINES_CTE},
f AS (SELECT order_date, region, sales,
             extracted_at > CAST(order_date AS TIMESTAMP) + INTERVAL 7 DAY AS late FROM lines)
SELECT order_date, region,
       CAST(COALESCE(SUM(sales) FILTER (WHERE late IS NOT TRUE), 0) AS DECIMAL(38, 4))
         AS on_time_revenue,
       CAST(COALESCE(SUM(sales) FILTER (WHERE late), 0) AS DECIMAL(38, 4)) AS late_revenue,
       COUNT(*) FILTER (WHERE late) AS late_lines
FROM f GROUP BY 1, 2
"""

STREAMING_RETURN_FLAGS = f"""
WITH {HEADER_CTE}
SELECT r.order_id, COUNT(*) AS notices, h.region
FROM order_returns r JOIN hdr h ON r.order_id = h.order_id
WHERE r.returned = 'Yes' GROUP BY r.order_id, h.region
"""
