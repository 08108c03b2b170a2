"""India headers and lines that arrive in any order join like the stored tables."""

import uuid

from pyspark.sql import functions as F

from orderflow.operators import quality
from orderflow.plans import layers
from orderflow.sources import feeds
from orderflow.streaming.india_stream import IndiaOrderStream


def deliver(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def rows(df):
    return sorted(map(str, df.collect()))


def test_late_headers_join_and_orphans_leave_once(spark, sf0001):
    root = f"{spark.sparkContext.getCheckpointDir()}/stream_{uuid.uuid4().hex}"
    orders, details = (feeds.read_feed(spark, sf0001, f) for f in (feeds.INDIA_ORDERS, feeds.INDIA_ORDER_DETAILS))
    part = lambda df, b: df.where(F.pmod(F.hash(*df.columns), F.lit(2)) == b)
    stream = IndiaOrderStream(spark, f"{root}/orders/*", f"{root}/details/*", f"{root}/out")
    deliver(part(details, 0), f"{root}/details", "first")
    deliver(part(orders, 1), f"{root}/orders", "first")
    stream.run()
    early = stream.lines().count()
    deliver(part(details, 1), f"{root}/details", "second")
    deliver(part(orders, 0), f"{root}/orders", "second")
    # A new object takes the stream up from its folder, as after a restart.
    stream = IndiaOrderStream(spark, f"{root}/orders/*", f"{root}/details/*", f"{root}/out")
    stream.run(max_files=1)
    assert 0 < early < stream.lines().count() and stream.lines().where("not MATCHED").isEmpty()

    for _ in range(2):
        stream.close()
        found = stream.lines()
        matched = found.where("MATCHED").drop("MATCHED")
        expected = layers.conformed(spark, sf0001).india.select(*matched.columns)
        assert rows(matched) == rows(expected)
        orphans = found.where("not MATCHED")
        expected = quality.india_orphan_order_details(details, orders)
        assert rows(orphans.select("ORDER_ID", "CATEGORY", "SUB_CATEGORY")) == rows(expected.select("ORDER_ID", "CATEGORY", "SUB_CATEGORY"))
        assert orphans.where("ORDER_DATE is not null or STATE is not null").isEmpty()

    # After a closing, what was seen before is forgotten and new rows join each other.
    line = details.limit(1).select(F.lit("new").alias("order_id"), *details.columns[1:])
    deliver(line, f"{root}/details", "third")
    deliver(orders.where("order_date is not null").limit(1).withColumn("order_id", F.lit("new")), f"{root}/orders", "third")
    stream.run()
    assert stream.lines().where("MATCHED and ORDER_ID = 'new'").count() == 1
