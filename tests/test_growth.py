"""Growth parts against the effects of each factor, moved in all six orders."""

from __future__ import annotations

from collections import defaultdict
from itertools import permutations

import pytest

from ledgerstar import jobs

from .conftest import duck


def _effects(before, after):
    """(volume, mix, price) from {product: (units, revenue)} of the same products in two years."""
    if not before:
        return 0.0, 0.0, 0.0
    factors = []
    for side in (before, after):
        units = sum(q for q, _ in side.values())
        factors.append((units, {p: q / units for p, (q, _) in side.items()}, {p: r / q for p, (q, r) in side.items()}))
    def revenue(at):
        units, shares, prices = (factors[year][k] for k, year in enumerate(at))
        return units * sum(shares[p] * prices[p] for p in before)
    total = [0.0, 0.0, 0.0]
    for order in permutations(range(3)):
        at = [0, 0, 0]
        for k in order:
            was, at[k] = revenue(at), 1
            total[k] += (revenue(at) - was) / 6
    return tuple(total)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_equals_the_average_of_all_orders(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = duck(folder).execute("""
        WITH l AS (SELECT DISTINCT * FROM order_lines)
        SELECT p.category, year(h.order_date), l.product_id, SUM(l.quantity), SUM(l.sales) FROM l
        JOIN (SELECT order_id, arg_min(order_date, row_id) AS order_date FROM l GROUP BY 1) h USING (order_id)
        JOIN (SELECT product_id, arg_min(category, row_id) AS category FROM l GROUP BY 1) p USING (product_id)
        WHERE l.sales IS NOT NULL GROUP BY ALL""").fetchall()
    sold = defaultdict(dict)
    for category, year, product, units, revenue in rows:
        sold[category, year][product] = (float(units), float(revenue))
    expected = {}
    for (category, year), now in sold.items():
        if (category, year - 1) in sold:
            last = sold[category, year - 1]
            stay = {p for p in now.keys() & last.keys() if now[p][0] > 0 and last[p][0] > 0}
            pick = lambda side: {p: side[p] for p in stay}
            rest = lambda side: sum(r for p, (_, r) in side.items() if p not in stay)
            expected[category, year] = (sum(r for _, r in last.values()), sum(r for _, r in now.values()),
                                        *_effects(pick(last), pick(now)), rest(now), -rest(last))
    found = {(r.category, r.year): tuple(map(float, r[2:])) for r in jobs.growth_price_volume_mix(spark, folder).collect()}
    assert found.keys() == expected.keys() and found
    for key, values in found.items():
        assert values == pytest.approx(expected[key], rel=1e-9, abs=1e-5)
        assert values[0] + sum(values[2:]) == pytest.approx(values[1])
