"""File loaders and landing failures, on small files written by the test (all rows made up)."""

import re
import uuid

import pytest
from pyspark.sql import functions as F

from orderflow import schemas
from orderflow.operators import raw
from orderflow.plans import layers
from orderflow.plans.store import TableStore
from orderflow.sources import feeds, landing
from orderflow.sources.files import load_csv, load_csv_dated, load_csv_tolerant, load_parquet_by_name


def _write(tmp_path, name, text):
    path = tmp_path / name
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_strict_csv_with_day_first_dates(spark, tmp_path):
    path = _write(tmp_path, "orders.csv",
                  "id,date,customer,state,city\r\nX-1,01-04-2018,Ann,Goa,Goa\r\n"
                  "X-2,13-04-2018,\"Bo, Jr\",Kerala ,Kochi\r\n,,,,\r\n")
    df = load_csv_dated(spark, path, schemas.STAGING_INDIA_ORDERS)
    rows = df.orderBy(F.col("ORDER_ID").asc_nulls_last()).collect()
    assert len(rows) == 3
    assert str(rows[0]["ORDER_DATE"]) == "2018-04-01"
    assert rows[1]["CUSTOMER_NAME"] == "Bo, Jr" and rows[1]["STATE"] == "Kerala "
    bad = _write(tmp_path, "bad.csv", "id,date,customer,state,city\nX-1,31-02-2018,Ann,Goa,Goa\n")
    with pytest.raises(Exception):
        load_csv_dated(spark, bad, schemas.STAGING_INDIA_ORDERS).collect()


def test_strict_csv_fails_on_extra_field(spark, tmp_path):
    path = _write(tmp_path, "details.csv",
                  "id,amount,profit,quantity,category,sub\nX-1,1,2,3,Furniture,Chairs,extra\n")
    with pytest.raises(Exception):
        load_csv(spark, path, schemas.STAGING_INDIA_DETAILS).collect()


def test_tolerant_csv_skips_and_keeps_rejects(spark, tmp_path):
    path = _write(tmp_path, "uk.csv",
                  "invoice,stock,description,quantity,date,price,customer,country\n"
                  '501,K1,"Mug, ""large""",6,12/1/2010 8:26,2.55,71,United Kingdom\n'
                  "506,K4,Bad,row,1,1/7/2011 13:00,1,74,France\n")
    kept = load_csv_tolerant(spark, path, schemas.STAGING_UK_ORDERS).collect()
    assert len(kept) == 1 and kept[0]["DESCRIPTION"] == 'Mug, "large"'
    with_rejects = load_csv_tolerant(spark, path, schemas.STAGING_UK_ORDERS, keep_rejects=True)
    rows = with_rejects.collect()
    assert len(rows) == 2 and sum(r["_corrupt_record"] is not None for r in rows) == 1


def test_parquet_by_name_ignores_case_and_extras(spark, tmp_path):
    src = spark.createDataFrame(
        [("U-1", "2018-04-05", "USA", "Furniture", "1,000.49", "x")],
        "`order id` string, `Order Date` string, country string, `sub-category` string, "
        "sales string, extra string")
    path = str(tmp_path / "usa.parquet")
    src.withColumnRenamed("order id", "Order_ID").write.parquet(path)
    df = load_parquet_by_name(spark, path, schemas.STAGING_USA_ORDERS)
    row = df.first()
    assert df.columns == schemas.STAGING_USA_ORDERS.fieldNames()
    assert row["ORDER_ID"] == "U-1" and str(row["ORDER_DATE"]) == "2018-04-05"
    assert row["SUB_CATEGORY"] == "Furniture" and row["SALES"] == "1,000.49" and row["ROW_ID"] is None


def test_failed_landing_keeps_previous_contents(spark, tmp_path, sf0001):
    store = TableStore(spark, prefix=f"land{uuid.uuid4().hex[:6]}_")
    first = layers.land_feed(spark, sf0001, feeds.INDIA_ORDERS, store)
    n = first.count()
    bad_dir = tmp_path / "feeds"
    # A delivery made up for the test whose only row has an impossible date.
    spark.createDataFrame([("IN-1", "31-02-2019", "Ann", "Goa", "Goa")],
                          "order_id string, order_date string, customer_name string, state string, city string"
                          ).write.parquet(str(bad_dir / "india_orders.parquet"))
    with pytest.raises(Exception, match="not a valid"):
        layers.land_feed(spark, str(bad_dir), feeds.INDIA_ORDERS, store)
    assert store.read("staging", "india_orders").count() == n


def test_invoice_lines_are_typed_by_compilable_methods(spark, capsys):
    """The JVM never compiles a method of over 8000 bytes, but interprets it for every line."""
    # This invoice line is made up for the test.
    lines = spark.createDataFrame([(1, "501,K1,Mug,6,12/1/2010 8:26,2.55,71,France")], "line_id long, line string")
    raw.raw_uk_sales_order(landing.land_uk_orders(lines)).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
