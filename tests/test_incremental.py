"""Merging feed batches gives the same fact as one rebuild, whatever the batching."""

import uuid

from orderflow.plans import layers
from orderflow.plans.incremental import FactMerger, FeedBatch, without_stored
from orderflow.sources import feeds
from pyspark.sql import functions as F


def _split(spark, src, n):
    io = feeds.read_feed(spark, src, feeds.INDIA_ORDERS)
    idt = feeds.read_feed(spark, src, feeds.INDIA_ORDER_DETAILS)
    us = feeds.read_feed(spark, src, feeds.USA_ORDERS)
    uk = feeds.read_feed(spark, src, feeds.UK_INVOICE_LINES)

    def part(df, b, shift=0):
        return df.where(F.pmod(F.hash(*df.columns), F.lit(n)) == (b + shift) % n)
    return [FeedBatch(b, part(io, b, 1), part(idt, b), part(us, b), part(uk, b)) for b in range(n)]


def test_merge_equals_rebuild_and_is_idempotent(spark, sf0001):
    root = spark.sparkContext.getCheckpointDir() + f"/merge_{uuid.uuid4().hex}"
    merger = FactMerger(spark, root)
    batches = _split(spark, sf0001, 3)
    assert merger.merge(batches[0])
    assert merger.merge(batches[1])
    assert merger.merge(batches[1]) is False
    assert merger.merge(batches[2])
    assert merger.merge(batches[0]) is False
    merged = merger.fact().drop("INSERT_DTS")
    rebuilt = layers.fact(spark, sf0001).drop("INSERT_DTS")
    assert merged.count() == rebuilt.count()
    assert merged.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(merged).count() == 0


def test_interrupted_batch_is_ignored_then_redone(spark, sf0001):
    root = spark.sparkContext.getCheckpointDir() + f"/merge_{uuid.uuid4().hex}"
    merger = FactMerger(spark, root)
    batches = _split(spark, sf0001, 2)
    assert merger.merge(batches[0])
    before = merger.fact().count()
    # A stop part-way through batch 1: some of its output exists, its ledger entry does not.
    merger.fact().limit(5).drop("INSERT_DTS").withColumn("INSERT_DTS", F.current_timestamp()) \
        .withColumn("ORDER_MONTH", F.lit("2099-01")).write.mode("overwrite") \
        .partitionBy("ORDER_MONTH").parquet(f"{root}/fact/batch=1")
    assert merger.fact().count() == before
    assert merger.merge(batches[1])
    merged = merger.fact().drop("INSERT_DTS")
    rebuilt = layers.fact(spark, sf0001).drop("INSERT_DTS")
    assert merged.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(merged).count() == 0


def test_stop_in_the_first_ledger_write(spark, sf0001):
    """Such a stop leaves the ledger's folder without a file."""
    root = spark.sparkContext.getCheckpointDir() + f"/merge_{uuid.uuid4().hex}"
    merger = FactMerger(spark, root)
    batch = _split(spark, sf0001, 1)[0]
    merger.merge(batch)
    ledger = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/ledger/batch=0")
    files = ledger.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    files.delete(ledger, True)
    files.mkdirs(ledger)
    assert merger.fact().count() == 0
    assert merger.merge(batch) and merger.fact().count() == layers.fact(spark, sf0001).count()


def test_a_month_is_not_spread_over_files_of_all_tasks(spark, sf0001):
    root = spark.sparkContext.getCheckpointDir() + f"/merge_{uuid.uuid4().hex}"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        FactMerger(spark, root).merge(_split(spark, sf0001, 1)[0])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    written = spark.read.parquet(f"{root}/fact/batch=0")
    assert len(written.inputFiles()) == written.select("ORDER_MONTH").distinct().count() > 1


def test_stored_lines_are_looked_up_by_hash(spark):
    table = lambda rows, kind: spark.createDataFrame(rows, kind).withColumn("b", F.col("b").cast("decimal(38,0)"))
    rows = [("x", 1), ("x", None), (None, None), ("y", 2), ("z", 3)]
    lines = table([(*r, i) for i, r in enumerate(rows)], "a string, b int, n int")
    stored = table([("x", None), (None, None), ("y", 2), ("y", 2), ("w", 3)], "a string, b int")
    fresh = without_stored(lines, stored)
    assert fresh.columns == lines.columns and sorted(r.n for r in fresh.collect()) == [0, 4]
    # Of the stored rows, only those with a hash that was found are joined as whole rows.
    plan = fresh._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftAnti") == 1 and "Join LeftSemi, (__hash" in plan
