from itertools import combinations

from orderflow.operators import baskets


def _brute(rows, min_count):
    counts = {}
    for items in rows:
        s = sorted(set(items))
        for k in range(1, len(s) + 1):
            for combo in combinations(s, k):
                counts[combo] = counts.get(combo, 0) + 1
    return {k: v for k, v in counts.items() if v >= min_count}


def test_frequent_itemsets_and_rules_match_brute_force(spark):
    # Baskets made up for the test, including an empty one.
    rows = [["a", "b", "c"], ["a", "b"], ["a", "c"], ["b", "c", "d"], ["a", "b", "c", "d"],
            ["d"], [], ["a", "b", "d"], ["c", "é"], ["é", "a"]]
    df = spark.createDataFrame([(str(i), r) for i, r in enumerate(rows)], "ORDER_ID string, ITEMS array<string>")
    sets = baskets.frequent_itemsets_uk(df, min_support=0.2)
    got = {tuple(r["ITEMS"]): r["INVOICES"] for r in sets.collect()}
    assert got == _brute(rows, 2)
    assert all(abs(r["SUPPORT"] - r["INVOICES"] / 10) < 1e-12 for r in sets.collect())
    rules = baskets.association_rules(sets, 0.5).collect()
    freq = _brute(rows, 2)
    for r in rules:
        s = tuple(sorted(r["ANTECEDENT"] + [r["CONSEQUENT"]]))
        assert abs(r["CONFIDENCE"] - freq[s] / freq[tuple(r["ANTECEDENT"])]) < 1e-12
        assert r["CONFIDENCE"] >= 0.5
    expected_rules = sum(1 for s in freq if len(s) >= 2 for y in s
                         if freq[s] * 2 >= freq[tuple(x for x in s if x != y)])
    assert len(rules) == expected_rules


def test_pairs_threshold(spark):
    rows = [["a", "b"]] * 3 + [["a", "c"]] * 2 + [["b", "c"]]
    df = spark.createDataFrame([(str(i), r) for i, r in enumerate(rows)], "ORDER_ID string, ITEMS array<string>")
    got = {(r["PRODUCT_A"], r["PRODUCT_B"]): r["INVOICES"]
           for r in baskets.basket_product_pairs(df).collect()}
    assert got == {("a", "b"): 3, ("a", "c"): 2}
