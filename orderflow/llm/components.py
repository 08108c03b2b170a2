"""Connected components of a graph given as a table of links."""

from pyspark.sql import DataFrame, functions as F

from orderflow.llm.storage import Workspace


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a`` and ``b``, bigint).

    The component is the smallest node that can be reached.  Links are turned
    by alternating star operations into links to that smallest node: each round
    hooks the larger neighbours of a node, then the smaller ones, to its least
    neighbour.  Every step is an aggregation with partial sums and an equi-join,
    so a node with very many links is spread by Spark's skew handling.  The
    number of rounds grows with the logarithm of the longest path.  Links with
    a NULL end and links of a node to itself are ignored.
    """
    links = workspace.store(_descending(links))
    before = None
    while True:
        links = workspace.store(_small_star(_large_star(links)))
        state = links.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("bigint"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _descending(links: DataFrame) -> DataFrame:
    return (links.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Hook every larger neighbour of a node to the least of the node and its neighbours."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return _descending(links.select(F.col("b").alias("a"), F.col("a").alias("larger"))
                       .join(least, "a").select(F.col("larger").alias("a"), F.col("least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Hook a node and its smaller neighbours to the least of these."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where(F.col("b") != F.col("least")).select("b", "least")
    return _descending(moved.toDF("a", "b").union(least))
