import random

from pyspark.sql import functions as F

from orderflow.operators.recommend import hit_rate, most_popular, purchases, recommend_products

SCHEMA = "CUSTOMER_ID string, PRODUCT_ID string, TIMES bigint"


def test_tastes_beat_the_most_popular_products(spark):
    """Each customer, made up for this test, mostly buys from one of three ranges; the same held-out purchases judge both."""
    random.seed(7)
    pairs = set()
    for customer in range(240):
        for _ in range(14):
            own = customer % 3 if random.random() < 0.9 else random.randrange(3)
            pairs.add((f"c{customer}", f"p{own}-{min(int(random.paretovariate(0.6)), 40)}"))
    rows = sorted(pairs)
    random.shuffle(rows)
    table = lambda part: spark.createDataFrame([(c, p, 1) for c, p in part], SCHEMA)
    held, known = table(rows[:500]), table(rows[500:])
    recommended = recommend_products(known, count=5).persist()
    assert hit_rate(recommended, held) > 1.3 * hit_rate(most_popular(known, count=5), held)
    assert recommended.join(known, ["CUSTOMER_ID", "PRODUCT_ID"]).isEmpty()
    ranks = recommended.groupBy("CUSTOMER_ID").agg(F.sort_array(F.collect_list("RANK")).alias("ranks")).collect()
    assert len(ranks) == known.select("CUSTOMER_ID").distinct().count() and all(r.ranks == [1, 2, 3, 4, 5] for r in ranks)


def test_a_customer_with_nearly_everything(spark):
    rows = [("all", f"p{i}", 2) for i in range(70)] + [(f"c{i}", f"p{i % 72}", 1) for i in range(150)]
    best = recommend_products(spark.createDataFrame(rows, SCHEMA)).groupBy("CUSTOMER_ID").agg(F.collect_set("PRODUCT_ID").alias("p"))
    found = {r.CUSTOMER_ID: set(r.p) for r in best.collect()}
    assert found["all"] == {"p70", "p71"} and len(found["c3"]) == 10


def test_purchases_leave_out_returns_and_unknown_customers(spark):
    lines = spark.createDataFrame([("1", "a", "x", False), ("1", "a", "x", False), ("2", "a", "x", False), ("C3", "a", "y", True),
                                   ("4", None, "x", False), ("5", "b", None, False)],
                                  "ORDER_ID string, CUSTOMER_ID string, PRODUCT_ID string, IS_RETURN boolean")
    assert [tuple(r) for r in purchases(lines).collect()] == [("a", "x", 2)]


def test_few_purchases_need_few_tasks(spark):
    """The number of tasks must not grow with the square of the shuffle partitions."""
    bought = spark.createDataFrame([(f"c{i % 50}", f"p{i % 37}", 1) for i in range(400)], SCHEMA)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        spark.sparkContext.setJobGroup("recommend", "few purchases")
        recommend_products(bought, rounds=1).collect()
        tracker = spark.sparkContext.statusTracker()
        stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("recommend") for s in tracker.getJobInfo(job).stageIds]
        assert max(stage.numTasks for stage in stages if stage) <= 200
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.shuffle.partitions", before)
