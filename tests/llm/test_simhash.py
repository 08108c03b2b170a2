import random

import xxhash
from pyspark.sql import functions as F

from orderflow.llm.simhash import fingerprint, fingerprint_links, near_duplicate_groups

SCHEMA = "doc_id bigint, text string, component_id string"


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


def test_fingerprint_by_definition():
    for text in ["", " \n", "One", "one two", "Éa B c D\x0be f F f F f", "x " * 70_000, "a b c d e " * 9]:
        assert fingerprint(text, 3) % (1 << 64) == plain_fingerprint(text)


def test_links_equal_brute_force(spark):
    random.seed(3)
    base = [random.getrandbits(64) for _ in range(40)]
    values = {b ^ sum({1 << random.randrange(64) for _ in range(random.randrange(4))}) for b in base for _ in range(12)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    for most in (0, 1, 2, 3):
        got = sorted((r.a, r.b) for r in fingerprint_links(table, most).distinct().collect())
        assert got == [(a, b) for i, a in enumerate(signed) for b in signed[i + 1:]
                       if ((a ^ b) % (1 << 64)).bit_count() <= most]


def test_groups_equal_brute_force(spark):
    random.seed(5)
    word = lambda: random.choice("abcdefghijklmnopqrstuvwxyz") * random.randint(1, 3)
    texts = [" ".join(word() for _ in range(400)) for _ in range(12)]
    for text in texts[:8]:
        for _ in range(5):
            words = text.split()
            words[random.randrange(400)] = "edit"
            texts.append(" ".join(words))
    texts += [texts[0].upper()] * 3 + ["", None, " ", "short", "short"]
    rows = [(i, t, "own") for i, t in enumerate(texts)]
    random.shuffle(rows)
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    linked = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {r.doc_id: r.component_id for r in got} == plain_components(prints, linked)
    assert sorted(r.doc_id for r in got if r.representative) == sorted({r.component_id for r in got})


def test_repeated_and_unnamed_rows_keep_one(spark):
    docs = spark.createDataFrame([(7, "same text here", "")] * 3 + [(None, "same text here", ""), (None, "other words", "")], SCHEMA)
    got = near_duplicate_groups(docs)
    assert {r.component_id for r in got.collect()} == {7, None}
    assert sorted(r.text for r in got.where("representative").collect()) == ["other words", "same text here"]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
    assert near_duplicate_groups(docs.withColumn("text", F.lit(None).cast("string"))).where("representative").count() == 1
