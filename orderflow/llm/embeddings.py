"""Near-duplicate vectors by products of int8 tiles with error bounds."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from orderflow.llm.components import connected_components
from orderflow.llm.storage import Workspace

_TILE = 2048


class Tile:
    """Unit vectors with their int8 form.

    A vector v is kept as scale * q with whole numbers q from -127 to 127; the
    length of what that leaves of v bounds the error of every product with it.
    """

    def __init__(self, vectors: np.ndarray):
        self.exact = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.scale = np.abs(self.exact).max(axis=1) / 127
        self.codes = np.rint(self.exact / self.scale[:, None]).astype(np.int8)
        close = self.codes * self.scale[:, None]
        self.error = np.linalg.norm(self.exact - close, axis=1)
        self.length = np.linalg.norm(close, axis=1)


def close_pairs(a: Tile, b: Tile, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of all pairs with at least ``min_cosine``.

    With x = x' + e and y = y' + f, x·y differs from x'·y' by at most
    \\|e\\| \\|y\\| + \\|x'\\| \\|f\\|.  Only pairs that may reach the limit by that are
    computed in double precision.  The int8 products are summed as floats wide
    enough to hold them exactly.
    """
    wide = np.float32 if a.codes.shape[1] * 127 ** 2 < 1 << 24 else np.float64
    product = a.codes.astype(wide) @ b.codes.T.astype(wide)
    least = min_cosine - 1e-6 - a.error[:, None] - a.length.max() * b.error.max()
    rows, columns = np.nonzero(product * b.scale.astype(wide) >= (least / a.scale[:, None]).astype(wide))
    bound = a.error[rows] + a.length[rows] * b.error[columns] + 1e-6
    possible = product[rows, columns] * a.scale[rows] * b.scale[columns] + bound >= min_cosine
    rows, columns = rows[possible], columns[possible]
    near = np.empty(len(rows), bool)
    for i in range(0, len(rows), 1 << 18):
        at = slice(i, i + (1 << 18))
        near[at] = np.einsum("ij,ij->i", a.exact[rows[at]], b.exact[columns[at]]) >= min_cosine
    return rows[near], columns[near]


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Make the least member the root of all that links between ``a`` and ``b`` connect."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root != root[root]).any():
            root[:] = root[root]


def _compare(rows: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links within one block, or between two: for each vector its number and a vector that it is connected to."""
    rows = rows.sort_values(["block", "vec_id"], ignore_index=True)
    vectors = np.array(rows["embedding"].tolist(), np.float64)
    copies, block = rows["copies"].to_numpy(), rows["block"].to_numpy()
    links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
    second = int(np.searchsorted(block, block[0], "right"))
    within = rows["low"].iloc[0] == rows["high"].iloc[0]
    if not within and second == len(rows):
        return pd.DataFrame({"vec_id": [], "links": [], "root": []}).astype("int64")
    cut = lambda start, end: [(i, Tile(vectors[i:min(i + _TILE, end)])) for i in range(start, end, _TILE)]
    left = cut(0, second)
    right = left if within else cut(second, len(rows))
    for i, a in left:
        for j, b in right:
            if within and j < i:
                continue
            x, y = close_pairs(a, b, min_cosine)
            x, y = x + i, y + j
            if i == j:
                x, y = x[x < y], y[x < y]
            np.add.at(links, x, copies[y])
            np.add.at(links, y, copies[x])
            _join_roots(root, x, y)
    found = np.flatnonzero(links)
    ids = rows["vec_id"].to_numpy()
    return pd.DataFrame({"vec_id": ids[found], "links": links[found], "root": ids[root[found]]})


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.95, block_rows: int = 8192) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    Two vectors are linked if their cosine is at least ``min_cosine``.  Vectors
    that are NULL, empty, zero or hold NULL or non-finite values have no links;
    vectors of different lengths aren't compared.  ``component_id`` is the
    smallest ``vec_id`` that links reach.

    Equal vectors are compared once and counted as often as they occur.  The
    others are dealt by a hash to blocks of about ``block_rows``, and each pair
    of blocks is a group of its own: the largest group holds two blocks whatever
    the input.  A group returns its links as counts and one connection for
    each vector, not as pairs.
    """
    workspace = Workspace(vectors.sparkSession)
    values = F.col("embedding").cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        values, lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    distinct = workspace.store(rows.where("embedding is not null").groupBy("embedding")
                               .agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")))
    lengths = {r.n: r.rows for r in distinct.groupBy(F.size("embedding").alias("n")).agg(F.count(F.lit(1)).alias("rows")).collect()}
    links = None
    for length, n in sorted(lengths.items()):
        blocks = -(-n // block_rows)
        dealt = (distinct.where(F.size("embedding") == length)
                 .select(F.col("first").alias("vec_id"), "embedding", "copies",
                         F.pmod(F.xxhash64("first"), F.lit(blocks)).cast("int").alias("block"))
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
                 .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other"))
        compared = dealt.groupBy("low", "high").applyInPandas(
            lambda group: _compare(group, min_cosine), "vec_id bigint, links bigint, root bigint")
        links = compared if links is None else links.union(compared)
    if links is None:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    links = workspace.store(links)
    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")), workspace)
    groups = workspace.store(
        distinct.join(links.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links")), "first", "left")
        .join(components.withColumnRenamed("node", "first"), "first", "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "first").alias("component_id")))
    found = rows.join(groups, "embedding", "left")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
                            "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
