"""Joins to the last row before a point in time, without gathering a key's rows into one task."""

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from orderflow.session import checkpointed


def join_last_before(left: DataFrame, right: DataFrame, keys: list[str], left_time: str, right_time: str,
                     ties: tuple[str, ...] = (), num_partitions: int | None = None) -> DataFrame:
    """``left`` with the other columns of the latest ``right`` row of equal ``keys`` that isn't later.

    Of rows with one time, that with the greatest ``ties`` counts.  Left rows
    without such a row keep NULL; NULL keys and times match nothing.  Apart
    from the keys, both sides must have different column names.

    Both sides are sorted together in ranges of key and time, so a key with
    very many rows is spread over tasks.  Inside a range the last right row is
    carried along; only the first key of a range can need one from the ranges
    before it, and a table with one row for each range provides that.
    """
    taken = [c for c in right.columns if c not in keys]
    n = num_partitions or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = right.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*keys, right_time]])).select(
        F.struct(*keys).alias("key"), F.col(right_time).alias("time"), F.lit(0).alias("side"),
        F.struct(F.lit(0), *ties).alias("tie"), F.struct(*taken).alias("found"))
    asking = left.select(F.struct(*keys).alias("key"), F.col(left_time).alias("time"), F.lit(1).alias("side"),
                         F.struct(*left.columns).alias("row"))
    rows = checkpointed(found.unionByName(asking, allowMissingColumns=True)
                        .repartitionByRange(n, "key", "time", "side", "tie").withColumn("part", F.spark_partition_id()))

    ends = rows.groupBy("part").agg(
        F.min("key").alias("first"), F.max("key").alias("last"),
        F.max(F.when(F.col("side") == 0, F.struct("key", "time", "tie", "found"))).alias("latest"))
    carried = F.when(F.col("latest.key") == F.col("last"), F.col("latest.found"))
    given = ends.select(F.col("part").alias("from"), F.col("last").alias("first"), carried.alias("earlier"))
    needed = (ends.select(F.col("part").alias("of"), "first").join(given.where("earlier is not null"), "first")
              .where(F.col("from") < F.col("of")).groupBy("of", F.col("first").alias("continued"))
              .agg(F.max_by("earlier", "from").alias("earlier")))

    in_range = Window.partitionBy("part", "key").orderBy("time", "side", "tie").rowsBetween(Window.unboundedPreceding, 0)
    joined = (rows.withColumn("found", F.last("found", ignorenulls=True).over(in_range)).where("side = 1")
              .join(F.broadcast(needed), (F.col("part") == F.col("of")) & (F.col("key") == F.col("continued")), "left"))
    return joined.withColumn("found", F.coalesce("found", "earlier")).select("row.*", *[f"found.{c}" for c in taken])
