import random

from pyspark.sql import Window, functions as F

from orderflow.operators.ranking import rank_in_group, running_sum_in_group


def _data(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        # One hot group holds about a third of the rows; NULL is a group too.
        group = "hot" if i % 3 == 0 else rnd.choice(["a", "b", "c", None])
        value = rnd.choice([None, rnd.randint(-50, 50)])
        rows.append((group, value, i))
    return spark.createDataFrame(rows, "g string, v int, id int")


def test_rank_matches_row_number(spark):
    df = _data(spark)
    order = [F.col("v").desc_nulls_first(), F.col("id").asc()]
    got = rank_in_group(df, ["g"], order, "r", num_partitions=7)
    expected = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got.count() == 3000
    assert got.exceptAll(expected).count() == 0


def test_rank_without_groups(spark):
    df = _data(spark)
    got = rank_in_group(df, [], [F.col("id").desc()], "r", num_partitions=5)
    assert sorted(r[0] for r in got.select("r").collect()) == list(range(1, 3001))
    assert got.where(F.col("r") != 3000 - F.col("id")).count() == 0


def test_running_sum_matches_window(spark):
    df = _data(spark)
    ranked = rank_in_group(df, ["g"], [F.col("id").asc()], "r", num_partitions=3)
    got = running_sum_in_group(ranked, ["g"], "r", "v", "cum", block_size=37)
    w = Window.partitionBy("g").orderBy("r").rowsBetween(Window.unboundedPreceding, 0)
    expected = ranked.withColumn("cum", F.sum(F.coalesce("v", F.lit(0))).over(w))
    assert got.exceptAll(expected).count() == 0
