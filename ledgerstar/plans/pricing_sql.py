"""DuckDB reference SQL for :mod:`.pricing`."""

from ..functions.sqltext import HEADER_CTE, LINES_CTE, PRODUCT_CTE

_BAND = """CASE WHEN discount = 0 THEN '0%' WHEN discount <= 0.20 THEN '1-20%'
                WHEN discount <= 0.40 THEN '21-40%' ELSE '40%+' END"""

DISCOUNT_VOLUME_TEST = f"""
WITH {LINES_CTE},
l AS (SELECT *, {_BAND} AS band FROM lines WHERE profit IS NOT NULL),
b AS (SELECT product_id, AVG(quantity) AS q, AVG(CAST(profit AS DOUBLE)) AS p FROM l WHERE band = '0%' GROUP BY 1)
SELECT band, COUNT(*), COUNT(b.q), AVG(quantity) FILTER (b.q IS NOT NULL), AVG(b.q),
       100 * (AVG(quantity) FILTER (b.q IS NOT NULL) / NULLIF(AVG(b.q), 0) - 1),
       AVG(CAST(profit AS DOUBLE)) FILTER (b.q IS NOT NULL), AVG(b.p)
FROM l LEFT JOIN b USING (product_id) WHERE band <> '0%' GROUP BY 1
"""

PRICE_AND_COST_AUDIT = f"""
WITH {LINES_CTE}, {HEADER_CTE}, {PRODUCT_CTE},
l AS (SELECT l.row_id, l.product_id, l.quantity, l.sales, l.profit, {_BAND} AS band, h.order_date AS d
      FROM lines l JOIN hdr h ON l.order_id = h.order_id),
e AS (SELECT l.row_id, MAX({{'f': valid_from, 'i': price_id, 'list': list_price, 'cost': unit_cost}}) AS e
      FROM l JOIN product_prices p ON p.product_id = l.product_id AND p.valid_from <= l.d GROUP BY 1),
v AS (SELECT l.*, e.e.list AS list, e.e.cost AS cost,
             e.e.list IS NOT NULL AND e.e.cost IS NOT NULL AND sales IS NOT NULL AND profit IS NOT NULL AS priced
      FROM l LEFT JOIN e USING (row_id)),
s AS (SELECT category, sub_category, band, COUNT(*) AS n, COUNT(*) FILTER (priced) AS k,
             SUM(quantity * list) FILTER (priced) AS lv, SUM(sales) FILTER (priced) AS r,
             SUM(v.profit) FILTER (priced) AS bp, SUM(quantity * cost) FILTER (priced) AS c
      FROM v JOIN prod USING (product_id) GROUP BY 1, 2, 3)
SELECT category, sub_category, band, n, k, lv, r, lv - r, 100 * CAST(lv - r AS DOUBLE) / NULLIF(CAST(lv AS DOUBLE), 0),
       bp, r - c, bp - (r - c)
FROM s
"""
