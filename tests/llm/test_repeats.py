import random
from collections import Counter

import pytest

from orderflow.llm import repeats

SCHEMA = "doc_id bigint, text string, start string"


def plain_removal(texts, size):
    """Every window of every text counted."""
    data = [(t or "").encode() for t in texts]
    windows = Counter(d[i:i + size] for d in data for i in range(len(d) - size + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - size + 1):
            if windows[d[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        yield len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)


def test_maximal_repeats_by_definition():
    random.seed(1)
    for _ in range(150):
        strings = ["".join(random.choices("ab", k=random.randint(1, 30))).encode() for _ in range(random.randint(1, 4))]
        firsts = [sum(len(s) + 1 for s in strings[:i]) for i in range(len(strings))]
        places = {}
        for first, s in zip(firsts, strings):
            for i in range(len(s)):
                for j in range(i + 3, len(s) + 1):
                    places.setdefault(s[i:j], []).append((first + i, s[i - 1] if i else -first - 1, s[j] if j < len(s) else -first - 1))
        expected = {(len(r), tuple(sorted(p for p, _, _ in at))) for r, at in places.items()
                    if len(at) > 1 and len({b for _, b, _ in at}) > 1 and len({a for _, _, a in at}) > 1}
        got = [(n, tuple(sorted(at.tolist()))) for n, at in repeats.maximal_repeats(strings, 3)]
        assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("most_strings", [1000, 2])
def test_removal_equals_brute_force(spark, monkeypatch, most_strings):
    monkeypatch.setattr(repeats, "_MOST_STRINGS", most_strings)
    random.seed(7)
    word = lambda: "".join(random.choices("abcdeé", k=random.randint(1, 8)))
    some = lambda n: " ".join(word() for _ in range(n))
    base, passage = some(600), some(70)
    texts = [base, base, None, "", "short", "ab" * 400, "x" * 900, some(30) * 9]
    for _ in range(6):
        words = base.split()
        for _ in range(4):
            words[random.randrange(len(words))] = word()
        texts.append(" ".join(words))
    texts += [some(random.randint(0, 90)) + passage + some(random.randint(0, 90)) for _ in range(8)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], SCHEMA)
    for size in (200, 400):
        got = repeats.without_repeated_passages(docs, size).orderBy("doc_id").collect()
        assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == list(plain_removal(texts, size))


def test_repeated_and_missing_rows(spark):
    long = "some words " * 60
    docs = spark.createDataFrame([(None, long, ""), (None, long, ""), (1, None, "")], SCHEMA)
    got = repeats.without_repeated_passages(docs).collect()
    assert sorted(r.n_removed for r in got) == [0, 660, 660]
    assert repeats.without_repeated_passages(docs.limit(0)).collect() == []
