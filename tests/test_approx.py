"""Approximate queries against exact answers computed here, within their error bounds."""

import math

from pyspark.sql import functions as F

from orderflow.operators import marts
from orderflow.plans import analytics, layers
from orderflow.sources import feeds


def _key(v):
    return (v is None, v or "")


def test_distinct_customers_within_bounds(spark, sf001):
    got = {r["COUNTRY"]: r for r in analytics.approx_distinct_customers_by_country(spark, sf001).collect()}
    raws = layers.raw_tables(spark, sf001)
    both = (raws[feeds.USA_ORDERS].select("COUNTRY", "CUSTOMER_ID")
            .unionByName(raws[feeds.UK_INVOICE_LINES].select("COUNTRY", "CUSTOMER_ID"))
            .withColumn("COUNTRY", marts.map_values("COUNTRY", marts.COUNTRY_RECODING)))
    exact = both.groupBy("COUNTRY").agg(F.countDistinct("CUSTOMER_ID").alias("n"),
                                        F.count("CUSTOMER_ID").alias("lines")).collect()
    assert len(exact) == len(got)
    for r in exact:
        g = got[r["COUNTRY"]]
        assert g["LINES"] == r["lines"]
        if r["n"] < 100:
            assert g["APPROX_CUSTOMERS"] == r["n"]
        else:
            assert abs(g["APPROX_CUSTOMERS"] - r["n"]) <= 0.05 * r["n"]


def test_order_value_quantiles_within_rank_error(spark, sf001):
    std = layers.standardized(spark, sf001)
    values = (std.where(F.col("ORDER_ID").isNotNull())
              .groupBy("COUNTRY", "ORDER_ID").agg(F.sum("SALES_AMOUNT").alias("v"))
              .where(F.col("v").isNotNull()).collect())
    per_country = {}
    for r in values:
        per_country.setdefault(r["COUNTRY"], []).append(r["v"])
    got = analytics.approx_order_value_quantiles(spark, sf001).collect()
    assert len(got) == len(per_country)
    for r in got:
        vals = sorted(per_country[r["COUNTRY"]])
        n = len(vals)
        assert r["ORDERS"] == n
        for q, col in [(0.5, "P50"), (0.9, "P90"), (0.99, "P99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters_bounds(spark, sf001):
    std = layers.standardized(spark, sf001).where(F.col("PRODUCT_ID").isNotNull())
    counts = std.groupBy("COUNTRY", "PRODUCT_ID").agg(F.count(F.lit(1)).alias("c")).collect()
    totals = {}
    for r in counts:
        totals[r["COUNTRY"]] = totals.get(r["COUNTRY"], 0) + r["c"]
    got = {(r["COUNTRY"], r["PRODUCT_ID"]): r["APPROX_LINES"]
           for r in analytics.approx_heavy_hitter_products(spark, sf001).collect()}
    for r in counts:
        n = totals[r["COUNTRY"]]
        key = (r["COUNTRY"], r["PRODUCT_ID"])
        if r["c"] >= 0.01 * n:
            assert key in got and abs(got[key] - r["c"]) <= 0.001 * n
        if r["c"] < 0.005 * n:
            assert key not in got


def test_distinct_customers_keeps_anonymous_only_countries(spark):
    # Lines made up for the test: one country has no customer ids at all.
    df = spark.createDataFrame([("A", "c1"), ("A", "c1"), ("A", "c2"), ("B", None), (None, "c9")],
                               "COUNTRY string, CUSTOMER_ID string")
    from orderflow.operators.approx import approx_distinct
    got = {r["COUNTRY"]: (r["APPROX_CUSTOMERS"], r["LINES"])
           for r in approx_distinct(df, ["COUNTRY"], "CUSTOMER_ID").collect()}
    assert got == {"A": (2, 3), "B": (0, 0), None: (1, 1)}
