"""Marts kept current batch by batch equal those built anew from all lines so far."""

import random
import uuid
from functools import reduce

import pytest
from pyspark.sql import functions as F

from orderflow import schemas
from orderflow.operators import marts
from orderflow.plans import incremental_marts, layers
from orderflow.plans.incremental import FactMerger, FeedBatch
from orderflow.plans.incremental_marts import MartKeeper
from orderflow.sources import feeds


def rebuilt(fact, targets):
    std = marts.standardize_countries(fact)
    return {name: df.drop("INSERT_DTS") for name, df in layers.mart_frames(std, targets).items()}


def assert_level(keeper, fact, targets):
    for name, expected in rebuilt(fact, targets).items():
        got = keeper.read(name).select(*expected.columns)
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect())), name


class Lines:
    """Stands for a merged fact whose batches are given as rows."""

    def __init__(self, spark):
        self.spark, self.batches = spark, {}

    def committed(self):
        return self.spark.createDataFrame([(b,) for b in self.batches], "batch bigint")

    def lines_of(self, batches):
        return reduce(lambda a, b: a.union(b), [self.batches[b] for b in batches])


def test_products_move_between_small_blocks(spark):
    """Blocks of three products are split, emptied and joined by new countries; ties and NULLs are ranked too."""
    random.seed(11)
    root = f"{spark.sparkContext.getCheckpointDir()}/marts_{uuid.uuid4().hex}"
    merger, targets = Lines(spark), spark.createDataFrame([], "YEAR int, MONTH int, CATEGORY string, TARGET_AMOUNT decimal(38,0)")
    keeper = MartKeeper(merger, root, targets, block_rows=3)
    for batch, size in enumerate([40, 6, 0, 25]):
        rows = [("o", "2020-01-05", random.choice(["UK", "UK", "USA", "EIRE", None][:3 + batch]), "c",
                 random.choice([None, *range(12 + 8 * batch)]), random.choice(["A", "B", None]),
                 random.choice([None, -60, 5, 5, 40, 100])) for _ in range(size)]
        lines = spark.createDataFrame(rows, "a string, b string, c string, d string, e int, f string, g int").select(
            F.col("a").alias("ORDER_ID"), F.to_timestamp_ntz("b").alias("ORDER_DATE"), F.col("c").alias("COUNTRY"),
            F.lit("s").alias("STATE"), F.lit("t").alias("CITY"), F.col("d").alias("CATEGORY"), F.lit("u").alias("SUB_CATEGORY"),
            F.col("e").cast("string").alias("PRODUCT_ID"), F.col("f").alias("PRODUCT_NAME"), F.lit(1).cast(schemas.WHOLE).alias("QUANTITY"),
            F.col("g").cast(schemas.WHOLE).alias("SALES_AMOUNT"), F.lit(2).cast(schemas.WHOLE).alias("PROFIT"))
        merger.batches[batch] = lines
        assert keeper.refresh() and not keeper.refresh()
        assert_level(keeper, merger.lines_of(list(merger.batches)), targets)


def test_feeds_with_stops_and_resent_batches(spark, sf0001, monkeypatch):
    tables = [feeds.read_feed(spark, sf0001, f) for f in
              (feeds.INDIA_ORDERS, feeds.INDIA_ORDER_DETAILS, feeds.USA_ORDERS, feeds.UK_INVOICE_LINES)]
    # India headers arrive after their lines.
    part = lambda df, b: df.where(F.pmod(F.hash(*df.columns), F.lit(2)) == b)
    batches = [FeedBatch(b, part(tables[0], 1 - b), *[part(t, b) for t in tables[1:]]) for b in range(2)]
    root, targets = f"{spark.sparkContext.getCheckpointDir()}/marts_{uuid.uuid4().hex}", layers.target_months(spark, sf0001)
    merger = FactMerger(spark, f"{root}/fact")
    keeper = MartKeeper(merger, f"{root}/marts", targets, block_rows=50)
    merger.merge(batches[0])
    keeper.refresh()
    before = keeper.all_marts().count()

    merger.merge(batches[1])
    write = MartKeeper._write

    def stops(self, df, part, version):
        if part == "ledger":
            raise KeyboardInterrupt
        write(self, df, part, version)

    monkeypatch.setattr(incremental_marts.MartKeeper, "_write", stops)
    with pytest.raises(KeyboardInterrupt):
        keeper.refresh()
    assert keeper.version() == 1 and keeper.all_marts().count() == before
    monkeypatch.undo()
    assert keeper.refresh()
    assert not merger.merge(batches[1]) and not keeper.refresh()
    assert_level(keeper, layers.fact(spark, sf0001), targets)
