"""SQL text fragments for the DuckDB reference queries used in tests.

DuckDB divides decimals as doubles, so exact half-away-from-zero rounding of a
ratio is written in integer arithmetic: with integers N and D,
``round(N / D, k) = sign(N * D) * ((2 * |N| * 10^k + |D|) // (2 * |D|)) / 10^k``.
"""

from __future__ import annotations


def exact_ratio_sql(numerator: str, denominator: str, digits: int, percent: bool = False,
                    scale: int = 4) -> str:
    """SQL for ``round(n / d, digits)`` (or of ``100 * n / d``), null when ``d`` is 0.

    ``scale`` is the number of decimals the operands carry (4 for money, 0 for
    counts); both are shifted to integers before dividing.
    """
    shift = 10 ** scale
    n = f"CAST(({numerator}) * {shift} AS HUGEINT)"
    d = f"CAST(({denominator}) * {shift} AS HUGEINT)"
    if percent:
        n = f"({n} * 100)"
    p = 10 ** digits
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE "
            f"CAST(sign({n}) * sign({d}) * ((2 * abs({n}) * {p} + abs({d})) // (2 * abs({d}))) "
            f"AS DOUBLE) / {p} END)")


def rounded_sql(expr: str, digits: int = 2) -> str:
    """SQL rounding a decimal half away from zero, as double."""
    return f"CAST(ROUND({expr}, {digits}) AS DOUBLE)"


# Common views over the extract, following the library's model: lines once
# per row_id, and each key's attributes from its lowest-row_id line.
LINES_CTE = """lines AS (SELECT DISTINCT ON (row_id) * FROM order_lines ORDER BY row_id)"""
HEADER_CTE = """hdr AS (
    SELECT DISTINCT ON (order_id) order_id, order_date, ship_date, ship_mode, customer_id,
           city, state, postal_code, region
    FROM order_lines WHERE order_id IS NOT NULL ORDER BY order_id, row_id)"""
PRODUCT_CTE = """prod AS (
    SELECT DISTINCT ON (product_id) product_id, product_name, category, sub_category
    FROM order_lines WHERE product_id IS NOT NULL ORDER BY product_id, row_id)"""
CUSTOMER_CTE = """cust AS (
    SELECT DISTINCT ON (customer_id) customer_id, customer_name, segment
    FROM order_lines WHERE customer_id IS NOT NULL ORDER BY customer_id, row_id)"""
STAR_CTES = ",\n".join([LINES_CTE, HEADER_CTE, PRODUCT_CTE, CUSTOMER_CTE])
