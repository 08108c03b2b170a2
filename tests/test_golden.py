"""The small hand-made fixture, run through the landing, raw, fact and mart operators.

All rows are made up for the test; they cover rounding, a duplicate line,
orphans on both sides, NULL keys, zero sales, a ranking tie, an unparseable
amount, doubled quotes, unpadded dates, a return, recoding and a bad line.
"""

from datetime import datetime

import pytest

from orderflow.operators import conform, marts, raw
from orderflow.sources import landing

RUN_TS = datetime(2024, 1, 1, 0, 0, 0)


def _rows(df, cols):
    out = []
    for r in df.select(*cols).collect():
        out.append("|".join("NULL" if v is None else str(v) for v in r))
    return sorted(out)


@pytest.fixture(scope="module")
def golden(spark):
    india_orders = spark.createDataFrame([
        ("X-1", "01-04-2018", "Ann", "Goa", "Goa"),
        ("X-2", "13-04-2018", "Bo", "Kerala ", "Kochi"),
        ("X-3", "02-05-2018", "Cy", "Goa", "Goa"),
        ("X-4", "03-05-2018", "Di", "Goa", "Goa"),
        (None, None, None, None, None),
    ], "order_id string, order_date string, customer_name string, state string, city string")
    india_details = spark.createDataFrame([
        ("X-1", "1,200.50", "-100.50", "2", "Furniture", "Chairs"),
        ("X-1", "300.00", "30.00", "1", "Clothing", "Scarf"),
        ("X-1", "300.00", "30.00", "1", "Clothing", "Scarf"),
        ("X-2", "800.00", "200.00", "4", "Furniture", "Tables"),
        ("X-3", "0.40", "5.00", "1", "Electronics", "Phones"),
        ("X-9", "999.00", "9.00", "9", "Furniture", "Chairs"),
        (None, "50.00", "5.00", "1", "Clothing", "Scarf"),
    ], "order_id string, amount string, profit string, quantity string, category string, sub_category string")
    targets = spark.createDataFrame([
        ("Apr-18", "Furniture", "1,500.00"), ("Apr-18", "Clothing", "400.00"),
        ("Jun-18", "Furniture", "900.00"),
    ], "order_month string, category string, target string")
    usa = spark.createDataFrame([
        ("U-1", "2018-04-05", "USA", "P1", "Furniture", "Stool", "1,000.49", "2", "100.5", "x"),
        ("U-2", "2018-04-06", "United States", "P2", "Furniture", "Desk", "1000", "1", "-50", "x"),
        ("U-3", "2018-05-07", "United States", "P3", "Technology", "Handset", "n/a", "1", "7", "x"),
    ], "`order id` string, `order date` string, country string, `product id` string, category string, "
       "`product name` string, sales string, quantity string, profit string, extra string")
    uk = spark.createDataFrame(list(enumerate([
        '501,K1,"Mug, ""large""",6,12/1/2010 8:26,2.55,71,United Kingdom',
        'C502,K1,"Mug, ""large""",-1,12/02/2010 09:05,2.55,71,United Kingdom',
        '503,K2,Pin,100,1/4/2011 10:00,0.42,,EIRE',
        '504,K3,Tray,2,1/5/2011 11:00,5,72,Unspecified',
        '505,K3,Tray,3,1/6/2011 12:00,5,73,European Community',
        '506,K4,Bad,row,1,1/7/2011 13:00,1,74,France',
    ], start=1)), "line_id long, line string")

    raw_orders = raw.raw_india_orders(landing.land_india_orders(india_orders), RUN_TS)
    raw_details = raw.raw_india_order_details(landing.land_india_order_details(india_details), RUN_TS)
    raw_targets = raw.raw_india_sales_targets(landing.land_india_sales_targets(targets), RUN_TS)
    raw_usa = raw.raw_usa_sales_order(landing.land_usa_orders(usa), RUN_TS)
    raw_uk = raw.raw_uk_sales_order(landing.land_uk_orders(uk), RUN_TS)
    counts = [d.count() for d in [raw_orders, raw_details, raw_targets, raw_usa, raw_uk]]
    fact = conform.global_sales_order(conform.conform_india(raw_orders, raw_details),
                                      conform.conform_usa(raw_usa), conform.conform_uk(raw_uk),
                                      run_ts=RUN_TS)
    all_lines = conform.global_sales_order(conform.conform_india(raw_orders, raw_details),
                                           conform.conform_usa(raw_usa), conform.conform_uk(raw_uk),
                                           distinct=False, run_ts=RUN_TS)
    std = marts.standardize_countries(fact)
    return {"counts": counts, "fact": fact, "all_lines": all_lines, "std": std,
            "targets": marts.parse_target_months(raw_targets)}


def test_raw_counts_and_fact_size(golden):
    assert golden["counts"] == [5, 7, 3, 3, 5]
    assert golden["fact"].count() == 12
    assert golden["all_lines"].count() == 13


def test_sales_by_country(golden):
    got = _rows(marts.sales_by_country(golden["std"], RUN_TS),
                ["COUNTRY", "TOTAL_SALES", "TOTAL_QUANTITY", "TOTAL_PROFIT"])
    assert got == sorted(["Europe|15|3|NULL", "INDIA|2301|8|134", "Ireland|0|100|NULL",
                          "United Kingdom|15|5|NULL", "United States|2000|4|58", "Unknown|10|2|NULL"])


def test_category_performance(golden):
    got = _rows(marts.category_performance(golden["std"], RUN_TS),
                ["COUNTRY", "CATEGORY", "TOTAL_SALES", "TOTAL_QUANTITY", "TOTAL_PROFIT", "PROFIT_MARGIN"])
    assert got == sorted([
        "Europe|NULL|15|3|NULL|NULL", "INDIA|Clothing|300|1|30|0.100000",
        "INDIA|Electronics|0|1|5|0.000000", "INDIA|Furniture|2001|6|99|0.049475",
        "Ireland|NULL|0|100|NULL|0.000000", "United Kingdom|NULL|15|5|NULL|NULL",
        "United States|Furniture|2000|3|51|0.025500", "United States|Technology|NULL|1|7|0.000000",
        "Unknown|NULL|10|2|NULL|NULL"])


def test_monthly_sales_trend(golden):
    got = _rows(marts.monthly_sales_trend(golden["std"], RUN_TS),
                ["YEAR", "MONTH", "COUNTRY", "TOTAL_SALES", "TOTAL_QUANTITY", "TOTAL_PROFIT"])
    assert got == sorted([
        "2010|12|United Kingdom|15|5|NULL", "2011|1|Europe|15|3|NULL", "2011|1|Ireland|0|100|NULL",
        "2011|1|Unknown|10|2|NULL", "2018|4|INDIA|2301|7|129", "2018|4|United States|2000|3|51",
        "2018|5|INDIA|0|1|5", "2018|5|United States|NULL|1|7"])


def test_sales_vs_target(golden):
    got = _rows(marts.sales_vs_target(golden["std"], golden["targets"], run_ts=RUN_TS),
                ["YEAR", "MONTH", "CATEGORY", "ACTUAL_SALES", "TARGET_AMOUNT", "VARIANCE"])
    assert got == sorted(["2018|4|Clothing|300|400|-100", "2018|4|Furniture|2001|1500|501",
                          "2018|5|Electronics|0|NULL|NULL"])


def test_top_products(golden):
    got = _rows(marts.top_products_by_revenue(golden["std"], run_ts=RUN_TS),
                ["COUNTRY", "PRODUCT_ID", "PRODUCT_NAME", "TOTAL_SALES", "TOTAL_QUANTITY",
                 "TOTAL_PROFIT", "PRODUCT_RANK"])
    assert got == sorted([
        "Europe|K3|Tray|15|3|NULL|1", "INDIA|NULL|NULL|2301|8|134|1", "Ireland|K2|Pin|0|100|NULL|1",
        'United Kingdom|K1|Mug, "large"|15|5|NULL|1', "United States|P3|Handset|NULL|1|7|1",
        "United States|P1|Stool|1000|2|101|2", "United States|P2|Desk|1000|1|-50|3",
        "Unknown|K3|Tray|10|2|NULL|1"])
    top1 = marts.top_n_products(golden["std"], 1, RUN_TS)
    assert top1.count() == 6
