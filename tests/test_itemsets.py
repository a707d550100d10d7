"""Rules from itemsets of every size against a count of all subsets of made-up baskets."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from cartwise.operators.mining import itemset_rules, rules_from_sets


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(5)
    items = ["milk", "bread", "éclair", "Milk", "tea, green", "rice"]
    sets = [sorted(rng.sample(items, rng.randint(1, 5))) for _ in range(60)]
    return sets + [["only once"], sorted(items)]


def test_rules_equal_a_count_of_all_subsets(spark, baskets):
    n, counts = len(baskets), {}
    for basket in baskets:
        for size in range(1, len(basket) + 1):
            for subset in combinations(basket, size):
                counts[subset] = counts.get(subset, 0) + 1
    frequent = {s: c for s, c in counts.items() if c >= 0.1 * n}
    want = {}
    for subset, count in frequent.items():
        for item in subset if len(subset) > 1 else ():
            rest = tuple(i for i in subset if i != item)
            if count / frequent[rest] >= 0.4:
                want[rest, item] = (count, count / n, count / frequent[rest], count / frequent[rest] / (frequent[item,] / n))
    sets = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    got = {(tuple(r.antecedent), r.consequent): (r.users_bought, r.support, r.confidence, r.lift)
           for r in itemset_rules(sets, 0.1, 0.4).collect()}
    assert max(len(a) for a, _ in got) >= 2
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    pairs = {((r.antecedent,), r.consequent) for r in rules_from_sets(sets, 0.1, 0.4).filter("support >= 0.1").collect()}
    assert pairs == {k for k in got if len(k[0]) == 1}


def test_no_baskets_give_no_rules(spark):
    assert itemset_rules(spark.createDataFrame([], "items array<string>")).count() == 0
