import random

import numpy as np

from orderflow.llm.toxicity import fit_severity, fit_thresholds, severity

DOCS, GRADES = "doc_id bigint, text string, grade string", "doc_id bigint, grade int, text string"


def graded_texts(n, seed):
    """Made-up texts: plain words, and as many words beginning with 'zork' as the grade says, twice over."""
    random.seed(seed)
    plain = [f"w{a}{b}" for a in "abcdefgh" for b in "klmnopqrstu"]
    for _ in range(n):
        grade = random.choice([0, 0, 0, 1, 2])
        bad = ["zork" + "".join(random.choices("aeiou", k=3)) for _ in range(4 * grade)]
        words = random.choices(plain, k=random.randint(5, 80)) + bad
        random.shuffle(words)
        yield " ".join(words), grade


def test_severity_of_unseen_texts(spark):
    rows = list(graded_texts(600, 1))
    docs = spark.createDataFrame([(i, t, "own") for i, (t, _) in enumerate(rows)], DOCS)
    grades = spark.createDataFrame([(i, g, None) for i, (_, g) in enumerate(rows)], GRADES)
    model = fit_severity(docs, grades)
    assert len(model.thresholds) == 2 and model.thresholds[0] < model.thresholds[1]
    unseen = list(graded_texts(300, 2))
    test = spark.createDataFrame([(i, t, str(g)) for i, (t, g) in enumerate(unseen)], DOCS)
    got = test.withColumn("severity", severity(test.text, model)).collect()
    assert np.mean([round(r.severity) == int(r.grade) for r in got]) > 0.95


def test_thresholds_share_weights():
    """With one feature present or not, the fitted chances equal the shares of the grades."""
    grades = np.array([0] * 60 + [1] * 25 + [2] * 15 + [0] * 15 + [1] * 25 + [2] * 60)
    rows = np.arange(100, 200)
    weights, thresholds = fit_thresholds(rows, np.zeros(100, int), grades, 1, penalty=0, steps=3000)
    chance = lambda score: 1 / (1 + np.exp(thresholds - score))
    assert np.allclose(chance(0), [0.40, 0.15], atol=0.01)
    assert np.allclose(chance(weights[0]), [0.85, 0.60], atol=0.01)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, ""), (1, "", ""), (None, "x", ""), (2, "y " * 50_000, "")], DOCS)
    for rows in ([], [(1, None, "")], [(None, 1, "")], [(1, 1, ""), (2, 1, "")], [(1, 0, ""), (2, 1, "")]):
        model = fit_severity(docs, spark.createDataFrame(rows, GRADES))
        got = [r[0] for r in docs.select(severity(docs.text, model)).collect()]
        assert len(got) == 4 and all(0 <= x <= 1 for x in got)
    assert docs.limit(0).select(severity(docs.text, model)).collect() == []


def test_severity_counts_from_the_lowest_grade(spark):
    rows = [(i, t, "own") for i, (t, _) in enumerate(graded_texts(400, 3))]
    grades = spark.createDataFrame([(i, 3 if "zork" in t else 2, None) for i, t, _ in rows], GRADES)
    docs = spark.createDataFrame(rows, DOCS)
    got = docs.withColumn("severity", severity(docs.text, fit_severity(docs, grades))).collect()
    assert all(2 <= r.severity <= 3 for r in got)
    assert np.mean([(r.severity > 2.5) == ("zork" in r.text) for r in got]) > 0.95
