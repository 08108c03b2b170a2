import random

from orderflow.operators.asof import join_last_before


def test_equals_brute_force(spark):
    """One key holds most rows, so it spans several ranges; times and ties repeat."""
    random.seed(1)
    key = lambda: random.choice(["hot"] * 6 + ["a", "b", "c", None])
    time = lambda: random.choice([None, *range(0, 400, 3)])
    left = [(i, key(), random.choice(["x", None, "x"]), time()) for i in range(900)] + [(-1, "z", "x", 500)]
    right = [(key(), random.choice(["x", "y", None]), time(), random.choice(["p", "q", "r", None]), i) for i in range(150)]
    for parts in (1, 9):
        got = join_last_before(spark.createDataFrame(left, "id int, k string, l string, asked int"),
                               spark.createDataFrame(right, "k string, l string, at int, tie string, number int"),
                               ["k", "l"], "asked", "at", ("tie", "number"), parts)
        assert got.columns == ["id", "k", "l", "asked", "at", "tie", "number"]
        rank = lambda r: (r[2], r[3] is not None, r[3] or "", r[4])
        for row in got.collect():
            fits = [r for r in right if None not in (row.k, row.l, row.asked, r[2]) and r[:2] == (row.k, row.l) and r[2] <= row.asked]
            assert tuple(row)[4:] == (max(fits, key=rank)[2:] if fits else (None, None, None))
        assert got.count() == len(left)
