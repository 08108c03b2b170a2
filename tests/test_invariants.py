"""Laws the jobs must keep on the delivered tables at scale 0.01."""

from pyspark.sql import functions as F

from orderflow.operators import marts, reports
from orderflow.plans import analytics, layers
from orderflow.sources import feeds, landing


def test_fact_law_and_marts_agree(spark, sf001):
    fact = layers.fact(spark, sf001).drop("INSERT_DTS")
    all_lines = layers.fact(spark, sf001, distinct=False)
    dup = reports.fact_duplicate_lines(all_lines.drop("INSERT_DTS"))
    extra = dup.agg(F.sum(F.col("COPIES") - 1)).first()[0] or 0
    assert fact.count() == all_lines.count() - extra
    check = analytics.mart_totals_consistency(spark, sf001).collect()
    assert check and all(r["SALES_AGREES"] and r["QUANTITY_AGREES"] for r in check)


def test_ranks_run_one_to_n(spark, sf001):
    ranked = marts.top_products_by_revenue(layers.standardized(spark, sf001))
    per = ranked.groupBy("COUNTRY").agg(F.count(F.lit(1)).alias("n"), F.max("PRODUCT_RANK").alias("m"),
                                        F.countDistinct("PRODUCT_RANK").alias("d"))
    assert per.where((F.col("n") != F.col("m")) | (F.col("n") != F.col("d"))).count() == 0


def test_uk_lines_are_landed_or_rejected(spark, sf001):
    from orderflow.plans.sales import uk_load_reconciliation
    r = uk_load_reconciliation(spark, sf001)
    lines = feeds.read_feed(spark, sf001, feeds.UK_INVOICE_LINES)
    landed = landing.land_uk_orders(lines).count()
    rejected = landing.uk_rejected_lines(lines).count()
    assert landed + rejected == lines.count()
    assert tuple(r.first()) == (lines.count(), landed, rejected)


def test_feed_reconciliation_matches_fact(spark, sf001):
    rec = {r["FEED"]: r for r in analytics.fact_feed_reconciliation(spark, sf001).collect()}
    raws = layers.raw_tables(spark, sf001)
    assert rec["USA"]["RAW_ROWS"] == rec["USA"]["INPUT_ROWS"]
    assert rec["UK"]["RAW_ROWS"] == raws[feeds.UK_INVOICE_LINES].count()
