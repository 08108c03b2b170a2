import re
from collections import defaultdict

from orderflow.llm.mixing import mixed_documents, plan_mix

SCHEMA = "doc_id bigint, text string, source string, size string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected_targets(sizes, weights=(5, 2, 1), epochs=3):
    """Shares by weight, those above their limit set to it and the rest shared again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(epochs * sizes[s] for s in full)
        free = sum(weight[s] for s in sizes if s not in full)
        target = {s: epochs * sizes[s] if s in full else left * weight[s] / free for s in sizes}
        above = {s for s in sizes if s not in full and target[s] > epochs * sizes[s] + 1e-9}
        if not above:
            return target
        full |= above


def rows_of(counts):
    return [(i, " ".join(f"w{i}x{k}" for k in range(n)) if n is not None else None, source, "own")
            for i, (source, n) in enumerate(counts)]


def test_targets_and_cuts(spark):
    counts = ([("a", 7)] * 10 + [("b", n) for n in range(1, 60)] + [("é", 300), ("z", 2), (None, 40), (None, None), ("", 5)])
    docs = spark.createDataFrame(rows_of(counts), SCHEMA)
    got = plan_mix(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        assert r.size == len(words(r.text)) and 0 <= r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    target = expected_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert abs(r.target - target[r.source]) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in sizes)
    assert {(r.doc_id, r.taken) for r in plan_mix(docs.repartition(5)).collect()} == {(r.doc_id, r.taken) for r in got}


def test_mix_repeats_and_cuts_texts(spark):
    rows = [(1, " one\ttwo  three\n", "a", ""), (2, "x y", "b", ""), (3, "p q r s t u v w", "c", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    taken = {r.doc_id: r.taken for r in plan_mix(docs).collect()}
    mixed = mixed_documents(docs).collect()
    source = {r[0]: r[1] for r in rows}
    for doc_id, n in taken.items():
        texts = [r.text for r in mixed if r.doc_id == doc_id]
        assert sum(len(words(t)) for t in texts) == n
        assert all(source[doc_id].startswith(t) for t in texts)
        assert sum(t == source[doc_id] for t in texts) >= n // len(words(source[doc_id]))


def test_equal_rows_share_a_cut(spark):
    docs = spark.createDataFrame([(None, "a b c", "s", "")] * 6 + [(1, "k l m n " * 20, "t", "")], SCHEMA)
    got = plan_mix(docs).where("source = 's'").collect()
    assert len({r.taken for r in got}) == 1
    assert 0 <= got[0].target - sum(r.taken for r in got) < 6.5


def test_nothing_to_mix(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert plan_mix(docs).collect() == [] and mixed_documents(docs).collect() == []
    blank = spark.createDataFrame([(1, None, None, ""), (2, " \n", "a", "")], SCHEMA)
    assert [r.taken for r in plan_mix(blank).collect()] == [0, 0]
    assert mixed_documents(blank).collect() == []
