"""Severity of toxic language by cumulative-link ordinal regression on words and word beginnings."""

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

#: Letters of the word beginnings that are features beside whole words.
BEGINNINGS = (4, 5, 6)
_WORD = re.compile(r"[^\W_]+")
_CACHED = 1_000_000


def word_features(word: str) -> list[str]:
    """The word itself, marked by a blank, and its beginnings."""
    return [word + " "] + [word[:n] for n in BEGINNINGS if len(word) >= n]


def _words(text: str) -> set[str]:
    return set(_WORD.findall(text.lower()))


@dataclass
class OrdinalModel:
    """P(grade > k) = 1 / (1 + exp(thresholds[k] - score)), with one score for all thresholds.

    The score sums the weights of the features of a text's distinct words.
    Grades count from ``lowest``.
    """

    weights: dict[str, float]
    thresholds: list[float]
    lowest: int = 0
    _known: dict[str, float] = field(default_factory=dict, repr=False)

    def expected_grade(self, text: str) -> float:
        """The lowest grade and the sum of the chances to exceed each grade."""
        known, score = self._known, 0.0
        for word in _words(text):
            weight = known.get(word)
            if weight is None:
                if len(known) >= _CACHED:
                    known.clear()
                weight = known[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
            score += weight
        return self.lowest + float(sum(_logistic(np.array([score - t for t in self.thresholds]))))


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_thresholds(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_columns: int,
                   penalty: float = 1e-4, steps: int = 600, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds of a cumulative-link model, by gradient steps (Adam).

    Feature ``columns[i]`` counts once in row ``rows[i]``; ``grades`` run from
    0 and each grade up to the highest occurs.  ``penalty`` is that on squared weights.
    """
    n, top = len(grades), int(grades.max())
    share_above = np.array([(grades > k).mean() for k in range(top)])
    start = np.log((1 - share_above) / share_above)
    gaps = np.log(np.maximum(np.diff(start), 1e-3))
    params = np.concatenate([np.zeros(n_columns), start[:1], gaps])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, first, gaps = params[:n_columns], params[n_columns], params[n_columns + 1:]
        thresholds = np.concatenate([[first], first + np.cumsum(np.exp(gaps))])
        score = np.bincount(rows, weights[columns], n)
        above = np.column_stack([np.ones(n), _logistic(score[:, None] - thresholds), np.zeros(n)])
        slope = above * (1 - above)
        at = np.arange(n)
        chance = np.maximum(above[at, grades] - above[at, grades + 1], 1e-12)
        d_score = (slope[at, grades + 1] - slope[at, grades]) / chance / n
        d_threshold = np.array([(slope[grades == k + 1, k + 1] / chance[grades == k + 1]).sum()
                                - (slope[grades == k, k + 1] / chance[grades == k]).sum() for k in range(top)]) / n
        d_gaps = [d_threshold[k + 1:].sum() * np.exp(gap) for k, gap in enumerate(gaps)]
        gradient = np.concatenate([np.bincount(columns, d_score[rows], n_columns) + penalty * weights,
                                   [d_threshold.sum()], d_gaps])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        params = params - rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    first, gaps = params[n_columns], params[n_columns + 1:]
    return params[:n_columns], np.concatenate([[first], first + np.cumsum(np.exp(gaps))])


def fit_severity(docs: DataFrame, grades: DataFrame, fit_rows: int = 20_000, min_association: float = 5.0) -> OrdinalModel:
    """Learn severity from ``grades`` (``doc_id``, ``grade`` 0, 1, 2 ...) of ``docs``.

    At most ``fit_rows`` graded documents are used, those with the least hash of
    their id, and of their features those whose occurrences lie at least
    ``min_association`` standard deviations above what the mean grade explains.
    Rows with a NULL id or grade don't count.  With fewer than two different
    grades there is nothing to learn, and the model finds grade 0 everywhere.
    """
    chosen = (grades.where("doc_id is not null and grade is not null").select("doc_id", F.col("grade").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(fit_rows))
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    size, mean, deviation = sample.agg(F.count(F.lit(1)), F.avg("grade"), F.stddev_pop("grade")).first()
    if not size or not deviation:
        return OrdinalModel({}, [])
    words = sample.select("grade", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word"))
    counted = words.where("word <> ''").groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("grade").alias("sum"))
    beginnings = F.transform(F.filter(F.array(*map(F.lit, BEGINNINGS)), lambda n: F.length("word") >= n),
                             lambda n: F.substring("word", F.lit(1), n))
    association = (F.sum("sum") - mean * F.sum("n")) / (F.sqrt(F.sum("n")) * deviation)
    features = [r.feature for r in
                counted.select(F.explode(F.concat(F.array(F.concat("word", F.lit(" "))), beginnings)).alias("feature"), "n", "sum")
                .groupBy("feature").agg(association.alias("association")).where(F.col("association") >= min_association)
                .orderBy("feature").collect()]
    place = {f: i for i, f in enumerate(features)}

    @F.pandas_udf("array<int>")
    def known_features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [place[f] for w in _words(text) for f in word_features(w) if f in place])

    fitted = sample.select("grade", known_features("text").alias("features")).toPandas()
    levels, ordered = np.unique(fitted["grade"], return_inverse=True)
    lengths = fitted["features"].map(len).to_numpy()
    columns = np.concatenate([np.asarray(f, int) for f in fitted["features"]])
    weights, thresholds = fit_thresholds(np.repeat(np.arange(len(fitted)), lengths), columns, ordered, len(features))
    steps = np.diff(levels)
    return OrdinalModel(dict(zip(features, weights.tolist())), np.repeat(thresholds, steps).tolist(), int(levels[0]))


def severity(text: Column, model: OrdinalModel) -> Column:
    """Expected severity of a text column as a double; NULL and empty texts have no features."""

    @F.pandas_udf("double")
    def of_texts(texts: pd.Series) -> pd.Series:
        return texts.map(model.expected_grade).astype(float)

    return of_texts(F.coalesce(text, F.lit("")))
