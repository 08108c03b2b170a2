import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderflow.llm import search
from orderflow.llm.search import ranked_documents

DOCS, QUERIES = "doc_id bigint, text string, item_id string, score string", "item_id bigint, text string, doc_id string"


def plain_terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in term) for term in found]


def brute_force(docs, queries, best):
    counted = [(i, Counter(plain_terms(text))) for i, text, *_ in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    having = Counter(term for _, c in counted for term in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in having.items()}
    wanted = {}
    for item, text, *_ in queries:
        wanted.setdefault(item, set()).update(plain_terms(text))
    result = set()
    for item, some in wanted.items():
        scores = []
        for i, c in counted:
            m = 50 + 50 * c.total() * n_docs // n_terms
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in some if t in c)
            if score:
                scores.append((-score, i is None, i))
        result |= {(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:best], 1)}
    return result


@pytest.mark.parametrize("together", [10_000, 40])
def test_equals_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(search, "_TERMS_AT_ONCE", together)
    random.seed(6)
    words = ["Éa", "éa", "x1", "the", "The", "ﬁne", "a\u0085b", "naïve"] + [f"w{i}" for i in range(400)]
    text = lambda size: random.choice(" -_\n\x00").join(random.choices(words, [400 / (i + 1) for i in range(len(words))], k=size))
    docs = [(i, text(random.randrange(1, 60)), "own", "own") for i in range(6000)]
    docs += [(10_000 + i, docs[3][1], "", "") for i in range(300)] + [(None, docs[4][1], "", ""), (3, docs[3][1], "", "")]
    docs += [(7000, None, "", ""), (7001, "", "", ""), (7002, "...", "", ""), (7003, text(100_000), "", "")]
    queries = [(i, text(30), "own") for i in range(12)] + [(20, docs[3][1], ""), (20, "w7", ""), (21, None, ""),
                                                         (22, "unheard of", ""), (None, "the w9", "")]
    random.shuffle(docs)
    found = ranked_documents(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(queries, QUERIES))
    assert {tuple(r) for r in found.collect()} == brute_force(docs, queries, 50)


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "one word", "", "")], DOCS), spark.createDataFrame([(1, "word", "")], QUERIES)
    assert ranked_documents(docs.limit(0), queries).count() == 0
    assert ranked_documents(docs, queries.limit(0)).count() == 0
    assert ranked_documents(docs, queries.withColumn("text", F.lit(None).cast("string"))).count() == 0
