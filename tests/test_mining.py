"""Itemset mining and rules: a hand-checked fixture and random baskets against brute force."""

from __future__ import annotations

from fractions import Fraction

import pytest

from reviewlake.operators import mining

# Made-up baskets: one segment, 'Restaurants' in all eight.
BASKETS = {
    "1": ["Bars", "Nightlife"], "2": ["Bars", "Nightlife"], "3": ["Bars", "Nightlife", "Pizza"],
    "4": ["Nightlife", "Pizza"], "5": ["Nightlife"], "6": ["Pizza", "Pizza"], "7": ["Chef's Table"],
    "8": [],
}


def _baskets(spark):
    rows = [(b, c, "Testville") for b, items in BASKETS.items() for c in items + ["Restaurants"]]
    return spark.createDataFrame(rows, "business_id string, category string, city string").distinct()


def test_fixture_itemsets_and_rules(spark):
    baskets = _baskets(spark)
    support = {"Test": 2}
    itemsets = mining.frequent_itemsets(baskets, support)
    levels = {r.level: r.itemsets for r in mining.itemset_level_counts(itemsets).collect()}
    assert levels == {1: 4, 2: 5, 3: 2}
    counts = mining.segment_basket_counts(baskets, ["Test"])
    rules = {(tuple(r.antecedent), r.consequent): (r.confidence, r.lift)
             for r in mining.association_rules(itemsets, counts).collect()}
    expected = {
        (("Bars",), "Nightlife"): (1, Fraction(8, 5)),
        (("Bars", "Restaurants"), "Nightlife"): (1, Fraction(8, 5)),
        (("Pizza",), "Nightlife"): (Fraction(2, 3), Fraction(16, 15)),
        (("Pizza", "Restaurants"), "Nightlife"): (Fraction(2, 3), Fraction(16, 15)),
    }
    assert set(rules) == set(expected)
    for key, (conf, lift) in expected.items():
        assert abs(rules[key][0] - float(conf)) < 1e-12 and abs(rules[key][1] - float(lift)) < 1e-12


def test_support_never_grows_and_subsets_listed(spark):
    itemsets = mining.frequent_itemsets(_baskets(spark), {"Test": 2}).collect()
    support = {tuple(r.items): r.support_count for r in itemsets}
    for items, n in support.items():
        for i in range(len(items)):
            sub = items[:i] + items[i + 1:]
            if sub:
                assert sub in support and support[sub] >= n


def test_segment_counts_keep_empty_segments(spark):
    counts = {r.segment: r.baskets for r in mining.segment_basket_counts(
        _baskets(spark), ["Test", "Nowhere"]).collect()}
    assert counts == {"Test": 8, "Nowhere": 0}


def test_segments_by_substring(spark):
    rows = [("a", "Restaurants", "North Las Vegas"), ("b", "Restaurants", "Dallas")]
    baskets = spark.createDataFrame(rows, "business_id string, category string, city string")
    counts = {r.segment: r.baskets for r in mining.segment_basket_counts(baskets, ["Las", "Dallas"]).collect()}
    assert counts == {"Las": 1, "Dallas": 1}


def test_segment_smaller_than_support_is_skipped(spark):
    assert mining.frequent_itemsets(_baskets(spark), {"Test": 9}).count() == 0


def _brute_force(baskets, min_count):
    from itertools import combinations

    support = {}
    for items in baskets.values():
        items = sorted(set(items))
        for k in range(1, len(items) + 1):
            for combo in combinations(items, k):
                support[combo] = support.get(combo, 0) + 1
    frequent = {s: n for s, n in support.items() if n >= min_count}
    total = len(baskets)
    rules = {}
    for s, n in frequent.items():
        if len(s) < 2:
            continue
        for y in s:
            ante = tuple(x for x in s if x != y)
            n_a, n_y = frequent[ante], frequent[(y,)]
            if 5 * n > 3 * n_a and n * total > n_a * n_y:
                rules[(ante, y)] = (n / n_a, n * total / (n_a * n_y))
    return frequent, rules


@pytest.mark.parametrize("seed", [3, 8, 21])
def test_random_baskets_match_brute_force(spark, seed):
    import random

    rng = random.Random(seed)
    # made-up category names and baskets for the test
    pool = ["Bars", "Pizza", "Café", "Chef's Table", "Tacos", "Sushi, Rolls"]
    baskets = {f"b{i}": rng.sample(pool, rng.randint(0, 5)) + ["Restaurants"] for i in range(rng.randint(8, 30))}
    rows = [(b, c, "Testville") for b, items in baskets.items() for c in items]
    df = spark.createDataFrame(rows, "business_id string, category string, city string")
    min_count = rng.randint(2, 5)
    itemsets = mining.frequent_itemsets(df, {"Test": min_count})
    got_sets = {tuple(r.items): r.support_count for r in itemsets.collect()}
    expected_sets, expected_rules = _brute_force(baskets, min_count)
    assert got_sets == expected_sets
    counts = mining.segment_basket_counts(df, ["Test"])
    got_rules = {(tuple(r.antecedent), r.consequent): (r.confidence, r.lift)
                 for r in mining.association_rules(itemsets, counts).collect()}
    assert set(got_rules) == set(expected_rules)
    for key, (conf, lift) in expected_rules.items():
        assert abs(got_rules[key][0] - conf) < 1e-12 and abs(got_rules[key][1] - lift) < 1e-12
