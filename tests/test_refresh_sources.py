"""Refreshes answer for what they are given: the folder, the files, any batching, files of any age."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from orderflow import schemas
from orderflow.functions.parsing import try_parse_number
from orderflow.operators import baskets
from orderflow.plans import analytics, layers, sales
from orderflow.plans.incremental import FactMerger, FeedBatch
from orderflow.plans.store import TableStore
from orderflow.sources import feeds
from orderflow.sources.files import load_csv, load_csv_tolerant
from orderflow.streaming import uk_stream


def _folder(spark, name):
    return f"{spark.sparkContext.getCheckpointDir()}/{name}_{uuid.uuid4().hex}"


def test_curated_refresh_follows_its_folder(spark, sf0001, sf001):
    small = {tuple(r) for r in sales.curated_layer_refresh(spark, sf0001).collect()}
    large = {tuple(r) for r in sales.curated_layer_refresh(spark, sf001).collect()}
    assert small != large and {tuple(r) for r in sales.curated_layer_refresh(spark, sf0001).collect()} == small


def test_consistency_check_finds_an_altered_mart(spark, sf0001):
    assert all(r.SALES_AGREES and r.QUANTITY_AGREES for r in analytics.mart_totals_consistency(spark, sf0001).collect())
    sales.curated_layer_refresh(spark, sf0001)
    store = TableStore(spark)
    assert all(r.SALES_AGREES and r.QUANTITY_AGREES for r in analytics.stored_mart_consistency(store).collect())
    trend = store.read("curated", "monthly_sales_trend")
    store.replace(trend.withColumn("TOTAL_SALES", (F.col("TOTAL_SALES") + 1).cast(schemas.WHOLE)), "curated", "monthly_sales_trend")
    assert not any(r.SALES_AGREES for r in analytics.stored_mart_consistency(store).where("BY_COUNTRY is not null").collect())


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_refresh_from_files(spark, tmp_path):
    """Made-up files: quoted commas and line breaks, one malformed UK line, then one malformed India record."""
    root = str(tmp_path)
    _write(f"{root}/india/orders.csv", 'id,date,name,state,city\nIN-1,02-04-2018,"A, ""B""\nC", Goa,\n,,,,\n')
    _write(f"{root}/india/order_details.csv", 'id,a,p,q,c,s\nIN-1,"1,200.50",10,2,Furniture,""\n')
    _write(f"{root}/india/sales_targets.csv", "m,c,t\nApr-18,Furniture,100\n")
    _write(f"{root}/uk/uk_orders.csv", 'h\n1,A,"Mug, ""big""",2,1/10/2020 9:05,1.00,7,United Kingdom\n2,"open,3\n')
    columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schemas.STAGING_USA_ORDERS)
    spark.sql(f"SELECT {columns}").limit(0).write.parquet(f"{root}/usa/usa_orders.parquet")
    store = TableStore(spark, prefix="files_")
    fact = {r.ORDER_ID: r for r in layers.refresh_from_files(spark, root, store).collect()}
    assert set(fact) == {"IN-1", "1"}
    assert (fact["IN-1"].STATE, fact["IN-1"].CITY, fact["IN-1"].SUB_CATEGORY) == (" Goa", None, "")
    assert store.read("staging", "india_orders").where("ORDER_ID = 'IN-1'").first().CUSTOMER_NAME == 'A, "B"\nC'
    _write(f"{root}/india/order_details.csv", "id,a,p,q,c,s\nIN-9,5,1\n")
    _write(f"{root}/india/orders.csv", "id,date,name,state,city\n")
    with pytest.raises(Exception):
        layers.refresh_from_files(spark, root, store)
    assert store.read("staging", "india_orders").count() == 2 and store.read("transformed", "global_sales_order").count() == 2


def test_count_meets_malformed_records(spark, tmp_path):
    _write(f"{tmp_path}/x/t.csv", "a,b,c\n1,2,3\n4,5\n")
    path = f"{tmp_path}/x/t.csv"
    with pytest.raises(Exception):
        load_csv(spark, path, schemas.STAGING_INDIA_TARGETS).count()
    tolerant = load_csv_tolerant(spark, path, schemas.STAGING_INDIA_TARGETS)
    assert tolerant.count() == len(tolerant.collect()) == 1


def test_merge_takes_any_batching(spark, sf0001):
    feed = {n: feeds.read_feed(spark, sf0001, n) for n in feeds.FEEDS}
    none = {n: df.limit(0) for n, df in feed.items()}
    names = [feeds.INDIA_ORDERS, feeds.INDIA_ORDER_DETAILS, feeds.USA_ORDERS, feeds.UK_INVOICE_LINES]
    merger = FactMerger(spark, _folder(spark, "merge"))
    merger.merge(FeedBatch(0, feed[names[0]], *[none[n] for n in names[1:]]))
    assert merger.fact().count() == 0
    merger.merge(FeedBatch(1, *[none[n] for n in names]))
    merger.merge(FeedBatch(2, none[names[0]], *[feed[n] for n in names[1:]]))
    expected = layers.fact(spark, sf0001).select(*schemas.FACT_COLUMNS)
    got = merger.fact().select(*schemas.FACT_COLUMNS)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_stream_reads_files_of_any_age(spark):
    root = _folder(spark, "aged").removeprefix("file:")
    paths = uk_stream.StreamPaths(f"{root}/out")
    for i in range(2):
        spark.createDataFrame([(i, f"{i},A,Mug,2,1/10/2020 9:05,1.00,7,United Kingdom")], uk_stream.LINE_SCHEMA).coalesce(
            1).write.parquet(f"{root}/in/part_{i}")
        if i:
            for name in os.listdir(f"{root}/in/part_1"):
                os.utime(f"{root}/in/part_1/{name}", (1e9, 1e9))
        uk_stream.ingest(spark, f"{root}/in/*", paths)
    assert uk_stream.ingested_lines(spark, paths).count() == 2


def test_numbers_too_long_are_missing(spark):
    rows = spark.createDataFrame([("9" * 40,), ("12.5",)], "x string")
    assert [r[0] for r in rows.select(try_parse_number("x")).collect()] == [None, 13]
    assert rows.select(try_parse_number("x", 2)).first()[0] is None


def test_pairs_among_many_products_always_bought_together(spark):
    items = [f"p{i:02}" for i in range(25)]
    frame = spark.createDataFrame([(str(i), items) for i in range(4)], "ORDER_ID string, ITEMS array<string>")
    got = baskets.basket_product_pairs(frame).collect()
    assert len(got) == 300 and {r.INVOICES for r in got} == {4}


def test_setup_makes_typed_landing_tables(spark, sf0001):
    store = layers.provision_layers(spark, TableStore(spark, prefix="setup_"))
    columns = layers.landing_columns(store).collect()
    assert len(columns) == 41 and {r.TABLE_ROWS for r in columns} == {0}
    layers.land_feed(spark, sf0001, feeds.INDIA_SALES_TARGETS, store)
    rows = store.read("staging", "india_sales_targets").count()
    layers.provision_layers(spark, store)
    assert rows and store.read("staging", "india_sales_targets").count() == rows
