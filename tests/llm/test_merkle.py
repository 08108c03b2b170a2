from pyspark.sql import functions as F

from orderflow.llm.merkle import differing_paragraphs, likeness, merkle_tree

TEXT = "First paragraph.\nSecond one.\n\nNew section.\nWith more.\n" + "long " * 40


def compared(spark, pairs):
    rows = spark.createDataFrame([(i, *p, "own") for i, p in enumerate(pairs)], "i int, a string, b string, root string")
    a, b = merkle_tree(F.col("a")), merkle_tree(F.col("b"))
    return rows.select("i", (a["root"] == b["root"]).alias("equal"), likeness(a, b).alias("likeness"),
                       differing_paragraphs(a, b).alias("differing")).orderBy("i").collect()


def test_roots_and_differing_branches(spark):
    got = compared(spark, [
        (TEXT, TEXT), (TEXT, TEXT.replace("Second", "2nd")), (TEXT, TEXT + "x"), (TEXT, TEXT[:40]), ("", None),
        ("a", "b"), ("a\n", "a"), ("", "x"), ("é" * 100_000, "é" * 99_999 + "e")])
    assert [r.equal for r in got] == [True, False, False, False, True, False, False, False, False]
    places = [[(d.section, d.paragraph) for d in r.differing] for r in got]
    assert places[:3] == [[], [(0, 1)], [(1, 2)]] and places[4:6] == [[], [(0, 0)]]
    assert got[0].likeness == got[4].likeness == 1 and got[5].likeness == 0
    assert 0.5 < got[1].likeness < 1 and 0.5 < got[2].likeness < 1 and 0 <= got[7].likeness < 1


def test_likeness_follows_the_share_that_stays(spark):
    text = " ".join(f"word{i}" for i in range(2000))
    other = " ".join(f"term{i}" for i in range(2000))
    got = compared(spark, [(text, text[:len(text) * k // 4] + other[len(text) * k // 4:]) for k in range(4)])
    assert all(abs(r.likeness - r.i / 4) < 0.03 for r in got)


def test_an_inserted_letter_changes_few_leaves(spark):
    text = " ".join(f"some{'abcde'[i % 5]} more{i} words" for i in range(300))
    got = compared(spark, [(text, "x" + text), (text, text[:3000] + "x" + text[3000:]), ("A line of a few words", "A line of a few verbs")])
    assert got[0].likeness > 0.95 and got[1].likeness > 0.95 and 0.3 < got[2].likeness < 1
