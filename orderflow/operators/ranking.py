"""Ranks and running totals inside groups, without gathering a group into one task.

``row_number`` over ``Window.partitionBy(group)`` sorts each group inside a
single task, which turns a hot group (one country holding most products) into
a straggler.  Here rows are range-partitioned on the group *and* the sort key,
so a large group spreads over many partitions; every partition numbers its own
rows and adds the count of the same group's rows in earlier partitions, which a
small per-partition summary provides.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from orderflow.session import checkpointed

_POS = "__pos"
_PART = "__part"


def _sort_exprs(partition_cols, order_cols):
    group = [F.col(c).asc_nulls_last() for c in partition_cols]
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    return group + order


def rank_in_group(df: DataFrame, partition_cols, order_cols, rank_col: str = "RANK",
                  num_partitions: int | None = None) -> DataFrame:
    """Number rows 1..n within each group of ``partition_cols`` by ``order_cols``.

    ``order_cols`` are sort expressions (``F.col('x').desc_nulls_first()`` ...)
    and must order the rows of a group totally, so that the numbering is
    reproducible.  NULL group values form a group.  The sorted, numbered rows
    are checkpointed once so that the summary and the rows agree exactly even
    if a task is retried.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _sort_exprs(partition_cols, order_cols)
    positioned = checkpointed(df.repartitionByRange(n, *keys)
                              .sortWithinPartitions(*keys)
                              .withColumn(_POS, F.monotonically_increasing_id())
                              .withColumn(_PART, F.shiftright(F.col(_POS), 33)))
    summary = (positioned.groupBy(_PART, *partition_cols)
               .agg(F.min(_POS).alias("__first"), F.count(F.lit(1)).alias("__n")))
    earlier = Window.partitionBy(*partition_cols).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1)
    summary = summary.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    joined = _join_on_group(positioned, summary, partition_cols, _PART)
    rank = (F.col(_POS) - F.col("__first") + F.col("__before") + 1).cast("int")
    return joined.select(*df.columns, rank.alias(rank_col))


def _join_on_group(rows: DataFrame, summary: DataFrame, partition_cols, extra_key: str) -> DataFrame:
    """Join a per-group summary back to its rows; NULL group values match each other."""
    renamed = summary.select(*[F.col(c).alias(f"__g{i}") for i, c in enumerate(partition_cols)],
                             F.col(extra_key).alias("__k"),
                             *[c for c in summary.columns if c not in partition_cols and c != extra_key])
    cond = F.col(extra_key) == F.col("__k")
    for i, c in enumerate(partition_cols):
        cond = cond & F.col(c).eqNullSafe(F.col(f"__g{i}"))
    return rows.join(renamed, cond, "inner")


def running_sum_in_group(df: DataFrame, partition_cols, rank_col: str, value: Column | str,
                         out_col: str, block_size: int = 100_000) -> DataFrame:
    """Sum of ``value`` over rows of the same group with ``rank_col`` at most this row's.

    Ranks must be 1..n per group (see :func:`rank_in_group`).  Rows are cut into
    blocks of ``block_size`` consecutive ranks; a window runs inside each bounded
    block and the totals of earlier blocks of the group are added.  NULL values
    count as 0.
    """
    v = F.coalesce(F.col(value) if isinstance(value, str) else value, F.lit(0))
    blocked = df.withColumn("__block", F.floor((F.col(rank_col) - 1) / block_size))
    within = Window.partitionBy(*partition_cols, "__block").orderBy(rank_col).rowsBetween(
        Window.unboundedPreceding, 0)
    blocked = blocked.withColumn("__inblock", F.sum(v).over(within))
    totals = blocked.groupBy(*partition_cols, "__block").agg(F.sum(v).alias("__btotal"))
    before = Window.partitionBy(*partition_cols).orderBy("__block").rowsBetween(
        Window.unboundedPreceding, -1)
    totals = totals.withColumn("__offset", F.coalesce(F.sum("__btotal").over(before), F.lit(0)))
    joined = _join_on_group(blocked, totals, partition_cols, "__block")
    return joined.select(*df.columns, (F.col("__inblock") + F.col("__offset")).alias(out_col))
