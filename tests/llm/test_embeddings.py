import numpy as np
import pytest

from orderflow.llm.embeddings import Tile, close_pairs, near_duplicate_vectors

SCHEMA = "vec_id bigint, embedding array<float>, n_links string"


def test_bounds_lose_no_pair():
    rng = np.random.default_rng(1)
    for size in (3, 64, 1200):
        a = rng.normal(size=(150, size))
        b = np.concatenate([a[:75] + rng.normal(size=(75, size)) * rng.uniform(0, 0.6, (75, 1)), rng.normal(size=(75, size))])
        exact = (a / np.linalg.norm(a, axis=1)[:, None]) @ (b / np.linalg.norm(b, axis=1)[:, None]).T
        got = set(zip(*map(np.ndarray.tolist, close_pairs(Tile(a), Tile(b), 0.95))))
        assert got == set(zip(*map(np.ndarray.tolist, np.nonzero(exact >= 0.95)))) and got


@pytest.mark.parametrize("block_rows", [40, 8192])
def test_links_equal_brute_force(spark, block_rows):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 16))
    vectors = [*base, *(base[rng.integers(0, 10, 90)] + rng.normal(size=(90, 16)) * 0.15), base[0], base[0], base[1] * 2]
    rows = [(i, v.astype("float32").tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [None] + [1.0] * 15), (904, [float("nan")] * 16),
           (905, [float("inf")] * 16), (906, [1.0, 2.0])]
    got = near_duplicate_vectors(spark.createDataFrame([(*r, "own") for r in rows + odd], SCHEMA), 0.95, block_rows).collect()
    units = np.array([v for _, v in rows], "float32").astype(float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    linked = units @ units.T >= 0.95
    component = np.arange(len(rows))
    for _ in rows:
        component = np.array([component[row].min() for row in linked])
    assert len(got) == len(rows) + len(odd)
    for r in got:
        links, first = (linked[r.vec_id].sum() - 1, component[r.vec_id]) if r.vec_id < 900 else (0, r.vec_id)
        assert (r.n_links, r.component_id, r.kept) == (links, first, r.vec_id == first)


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
