"""DuckDB reference SQL for :mod:`.identity`: transitive reachability by a
recursive query, which is only practical for small test tables."""

from ..functions.sqltext import LINES_CTE

CUSTOMER_IDENTITY_RESOLUTION = f"""
WITH RECURSIVE {LINES_CTE},
links AS (SELECT DISTINCT customer_id,
                 regexp_replace(lower(trim(customer_name)), '\\s+', ' ', 'g') AS name_key,
                 postal_code
          FROM lines
          WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL
            AND postal_code IS NOT NULL),
edges AS (SELECT DISTINCT a.customer_id AS x, b.customer_id AS y
          FROM links a JOIN links b ON a.name_key = b.name_key AND a.postal_code = b.postal_code),
reach(node, r) AS (
    SELECT DISTINCT customer_id, customer_id FROM lines WHERE customer_id IS NOT NULL
    UNION
    SELECT reach.node, edges.y FROM reach JOIN edges ON reach.r = edges.x),
lab AS (SELECT node AS customer_id, MIN(r) AS cluster_id FROM reach GROUP BY node)
SELECT customer_id, cluster_id, COUNT(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM lab
"""

PRODUCT_IDENTITY_RESOLUTION = f"""
WITH RECURSIVE {LINES_CTE},
links AS (SELECT DISTINCT product_id,
                 regexp_replace(lower(trim(product_name)), '\\s+', ' ', 'g') AS name_key,
                 sub_category
          FROM lines
          WHERE product_id IS NOT NULL AND product_name IS NOT NULL
            AND sub_category IS NOT NULL),
edges AS (SELECT DISTINCT a.product_id AS x, b.product_id AS y
          FROM links a JOIN links b ON a.name_key = b.name_key AND a.sub_category = b.sub_category),
reach(node, r) AS (
    SELECT DISTINCT product_id, product_id FROM lines WHERE product_id IS NOT NULL
    UNION
    SELECT reach.node, edges.y FROM reach JOIN edges ON reach.r = edges.x),
lab AS (SELECT node AS product_id, MIN(r) AS cluster_id FROM reach GROUP BY node)
SELECT product_id, cluster_id, COUNT(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM lab
"""
