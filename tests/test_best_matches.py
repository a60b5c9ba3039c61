"""The best items of every user: equal to scoring every pair, over several blocks."""

from __future__ import annotations

import numpy as np

from ledgerstar.operators.best_matches import best_matches


def test_equals_scoring_every_pair(spark):
    rng = np.random.default_rng(3)  # made-up factors and purchases
    users, items = (rng.normal(size=(n, 4)).astype("float32") for n in (37, 90))
    items *= rng.uniform(0.1, 3, size=(90, 1)).astype("float32")
    owned = {(u, int(i)) for u in range(37) for i in rng.choice(90, size=88 if u == 5 else 1 + u, replace=False)}
    frame = lambda factors: spark.createDataFrame(
        [(i, [float(x) for x in row]) for i, row in enumerate(factors)], "id int, features array<float>")
    found = best_matches(frame(users), frame(items), spark.createDataFrame(sorted(owned), "user int, item int"), 5,
                         users_a_block=10, items_a_block=16).collect()
    scores = users @ items.T
    for user in range(37):
        free = [i for i in range(90) if (user, i) not in owned]
        expected = sorted(free, key=lambda i: (-scores[user, i], i))[:5]
        assert [r.item for r in sorted(found, key=lambda r: r.rnk) if r.user == user] == expected
