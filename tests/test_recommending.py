"""Recommendations: nothing bought before, and better than a list of best-sellers."""

import random
from collections import Counter

import numpy as np
import pytest

from starmart.plans import recommending
from starmart.plans.recommending import product_recommendations


def test_held_out_purchases_are_hit_more_often_than_by_best_sellers(spark):
    """Made up: two tastes of 20 products each; one purchase of every customer is held out."""
    rnd, bought, held = random.Random(4), [], {}
    for customer in range(200):
        taste = range(20) if customer % 3 else range(20, 40)
        mine = rnd.sample(taste, 9)
        held[customer] = mine.pop()
        bought += [(customer, item) for item in mine]
    bought += [(500, item) for item in range(40)] + [(None, 1), (1, None)]
    fact = spark.createDataFrame(bought, "customer_id int, product_id int")
    names = spark.createDataFrame([(i, f"p{i}") for i in range(40)], "product_id int, name string")
    rows = product_recommendations(fact, names, k=5, factors=4).collect()
    lists = {}
    for r in rows:
        assert (r.customer_id, r.product_id) not in bought and r.product_name == f"p{r.product_id}"
        lists.setdefault(r.customer_id, []).append((r.position, r.product_id))
    assert set(lists) == set(range(200)) and all(sorted(p for p, _ in x) == [1, 2, 3, 4, 5] for x in lists.values())
    sold = [item for item, _ in Counter(item for _, item in bought).most_common()]
    best = {c: [i for i in sold if (c, i) not in bought][:5] for c in held}
    hits = sum(held[c] in {i for _, i in lists[c]} for c in held)
    assert hits > 1.1 * sum(held[c] in best[c] for c in held)
    assert product_recommendations(fact.limit(0), names).count() == 0


def test_best_new_products_are_those_of_all_pairs(spark, monkeypatch):
    """Made-up vectors of very different lengths, in many blocks; some customers bought nearly everything."""
    for name, size in {"LEADING": 40, "CUSTOMERS": 30, "PRODUCTS": 25}.items():
        monkeypatch.setattr(recommending, name, size)
    random = np.random.default_rng(3)
    people = random.normal(size=(150, 4)).astype(np.float32)
    things = (random.normal(size=(300, 4)) * random.pareto(1.5, (300, 1))).astype(np.float32)
    people[0] = things[7] = 0
    bought = [sorted(random.choice(300, 297 if i % 50 == 1 else 8, replace=False).tolist()) for i in range(150)]
    customers = spark.createDataFrame([(i, v.tolist(), bought[i]) for i, v in enumerate(people)],
                                      "customer_id int, features array<float>, bought array<int>")
    products = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(things)],
                                     "product_id int, features array<float>")
    found = {}
    for r in recommending.best_new_products(customers, products, 5).collect():
        found.setdefault(r.customer_id, []).append((-round(r.score, 3), r.product_id))
    for i, scores in enumerate(people @ things.T):
        want = sorted((-round(float(s), 3), j) for j, s in enumerate(scores) if j not in bought[i])[:5]
        assert [s for s, _ in sorted(found[i])[:5]] == pytest.approx([s for s, _ in want], abs=0.002)
        assert not {j for _, j in found[i]} & set(bought[i]) and len({j for _, j in found[i]}) == len(found[i])
