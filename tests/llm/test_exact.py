import hashlib
import random

from pyspark.sql import functions as F

from orderflow.llm.exact import _fold, buckets_that_fit, exact_copies
from orderflow.llm.storage import Workspace

SCHEMA = "doc_id bigint, text string, kept string, __note string"


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def brute_force(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(lowered(text), []).append(doc_id)
    return sorted((i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
                  for t, g in groups.items() for i in g)


def found(docs, **settings):
    return sorted(tuple(r) for r in exact_copies(docs, **settings).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256").collect())


def test_equals_brute_force_in_tables_of_any_size(spark):
    random.seed(8)
    texts = ["Größe", "GRÖSSE", "größe", "GRößE", None, "", " ", "a\x00b", "word " * 30_000, "WORD " * 30_000, "x"]
    texts += ["".join(random.choice("aAbB") for _ in range(random.randrange(1, 5))) for _ in range(500)]
    rows = [(i, t, "own", "note") for i, t in enumerate(texts + ["copied"] * 300)]
    random.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    assert found(docs) == found(docs, table_bytes=100) == brute_force(rows)


def test_large_buckets_are_split_and_one_text_is_not(spark):
    rows = [(i, F"{i % 200:032d}".encode(), 50) for i in range(1000)] + [(1000 + i, b"large" * 7, 10_000) for i in range(5)]
    texts = spark.createDataFrame(rows, "row int, __digest binary, __bytes bigint")
    with Workspace(spark) as workspace:
        dealt = buckets_that_fit(texts, 400, workspace).dropDuplicates(["__digest", "__bucket"])
        assert dealt.count() == 201
        sizes = dealt.groupBy("__bucket").agg(F.sum("__bytes").alias("size"), F.count("*").alias("n"))
        assert sizes.where("size > 400 and n > 1").isEmpty()


def test_repeated_and_unnamed_rows_keep_one(spark):
    rows = [(4, "Same", "", "")] * 3 + [(None, "same", "", ""), (None, "other", "", ""), (None, "other", "", "")]
    got = exact_copies(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["doc_id", "text", "__note", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size) for r in got.where("kept").collect()) == [(0, 0, 2), (4, 4, 4)]
    assert got.count() == 6
    assert exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_copies_are_folded_without_a_second_column_of_texts(spark):
    docs = spark.createDataFrame([(1, "Été A"), (2, None), (3, "Été a"), (4, "")], "doc_id bigint, text string").coalesce(1)
    rows = _fold(docs, 1000).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["Été A", None, "Été a", ""]
    assert [r["__row"] - r["__first"] for r in rows] == [0, 0, 2, 2] and [r["__bytes"] for r in rows] == [7, 0, 7, 0]
