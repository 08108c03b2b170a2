"""Properties of the queries whose output is not fixed: segments, forecasts and sampled totals."""

from pyspark.sql import functions as F

from orderflow.operators import forecast, marts
from orderflow.plans import analytics, layers


def test_segments_cover_every_scored_customer_once(spark, sf0001):
    rfm = analytics.customer_rfm_scores(spark, sf0001).select("CUSTOMER_ID").collect()
    seg = analytics.customer_segments_kmeans(spark, sf0001).collect()
    assert sorted(r["CUSTOMER_ID"] for r in seg) == sorted(r["CUSTOMER_ID"] for r in rfm)
    assert {r["SEGMENT"] for r in seg} <= set(range(4))


def test_forecast_covers_the_months_after_the_last_one_with_sales(spark, sf0001):
    trend = (marts.monthly_sales_trend(layers.standardized(spark, sf0001))
             .where(F.col("YEAR").isNotNull() & F.col("TOTAL_SALES").isNotNull()))
    last = trend.agg(F.max(F.col("YEAR") * 12 + F.col("MONTH") - 1)).first()[0]
    countries = {r["COUNTRY"] for r in trend.select("COUNTRY").distinct().collect()}
    rows = analytics.monthly_sales_forecast(spark, sf0001).collect()
    assert all(r["FORECAST_SALES"] == r["FORECAST_SALES"] for r in rows)
    assert sorted((r["COUNTRY"] or "", r["YEAR"] * 12 + r["MONTH"] - 1 - last) for r in rows) == sorted(
        (c or "", step) for c in countries for step in (1, 2, 3))


def test_forecast_continues_a_line_and_counts_missing_months_as_zero(spark):
    rows = [("A", 2020, m, 10 * m) for m in range(1, 13)] + [("B", 2020, 1, 60), (None, 2020, 12, 7)]
    trend = spark.createDataFrame(rows, "COUNTRY string, YEAR int, MONTH int, TOTAL_SALES int")
    got = {(r.COUNTRY, r.YEAR, r.MONTH): r for r in forecast.monthly_sales_forecast(trend).collect()}
    assert [round(got["A", 2021, m].FORECAST_SALES) for m in (1, 2, 3)] == [130, 140, 150]
    assert got["B", 2021, 1].HISTORY_MONTHS == 12 and got["B", 2021, 1].FORECAST_SALES < 0
    assert got[None, 2021, 3].FORECAST_SALES == 7 and len(got) == 9


def test_sampled_totals_are_close_for_large_countries(spark, sf001):
    exact = {r["COUNTRY"]: (r["n"], float(r["s"] or 0)) for r in layers.standardized(spark, sf001)
             .groupBy("COUNTRY").agg(F.count(F.lit(1)).alias("n"), F.sum("SALES_AMOUNT").alias("s"))
             .collect()}
    for r in analytics.sampled_country_totals(spark, sf001).collect():
        n, s = exact[r["COUNTRY"]]
        if n >= 2000:
            assert abs(r["EST_TOTAL_SALES"] - s) <= 4 * r["EST_SALES_STDERR"]
