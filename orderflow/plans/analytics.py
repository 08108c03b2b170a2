"""Reports, checks and models, each a function of ``(spark, source_dir)`` returning a DataFrame."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderflow.operators import (
    approx, baskets, customers, forecast, marts, models, periods, products, quality, recommend, reports,
)
from orderflow.operators.raw import raw_uk_sales_order
from orderflow.plans import layers
from orderflow.plans.store import TableStore
from orderflow.session import checkpointed
from orderflow.sources import feeds, landing


def _feed(spark, source_dir, name):
    return feeds.read_feed(spark, source_dir, name)


def _raw(spark, source_dir, name):
    return layers.raw_tables(spark, source_dir)[name]


def _trend(spark, source_dir):
    return marts.monthly_sales_trend(layers.standardized(spark, source_dir)).drop("INSERT_DTS")


def _uk_lines(spark, source_dir):
    return customers.uk_lines(_raw(spark, source_dir, feeds.UK_INVOICE_LINES))


# --- period and breakdown reports ------------------------------------------------

def yearly_sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals and distinct orders per calendar year and reporting country."""
    return reports.yearly_sales_by_country(layers.standardized(spark, source_dir))


def quarterly_sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals per calendar quarter and reporting country."""
    return reports.quarterly_sales_by_country(layers.standardized(spark, source_dir))


def monthly_category_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals per month, reporting country and category (the trend split by category)."""
    return reports.monthly_category_trend(layers.standardized(spark, source_dir))


def india_state_city_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """India totals and distinct orders per state and city, spellings kept apart."""
    return reports.india_state_city_sales(layers.fact(spark, source_dir))


def usa_region_state_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """USA sales, profit, customers and orders per region and state, re-deliveries counted once."""
    return reports.usa_region_state_sales(_raw(spark, source_dir, feeds.USA_ORDERS))


def india_target_attainment_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """India sales against the summed monthly targets per quarter and category."""
    return reports.india_target_attainment_by_quarter(layers.fact(spark, source_dir),
                                                      layers.target_months(spark, source_dir))


def month_over_month_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each country's monthly sales against the preceding calendar month."""
    return reports.month_over_month_growth(_trend(spark, source_dir))


def running_year_to_date_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each country's sales accumulated from January to every month of the year."""
    return reports.running_year_to_date_sales(_trend(spark, source_dir))


def category_share_of_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share of its country's total sales."""
    return reports.category_share_of_country(layers.standardized(spark, source_dir))


def product_sales_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative sales share down each country's product ranking; flags the products making 80%."""
    ranked = reports.top_products_ranked(layers.standardized(spark, source_dir))
    return reports.product_sales_pareto(ranked)


def mart_totals_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the four marts with totals by country from the order feeds, and check that they agree.

    No stored table changes; ``stored_mart_consistency`` checks those.
    """
    grain = checkpointed(marts.sales_grain(layers.standardized(spark, source_dir)))
    return reports.mart_totals_consistency(marts.sales_by_country(grain), marts.category_performance(grain),
                                           marts.monthly_sales_trend(grain), marts.top_products_by_revenue(grain))


def stored_mart_consistency(store: TableStore) -> DataFrame:
    """Whether the marts as stored agree on every country's sales and quantity totals."""
    return reports.mart_totals_consistency(*[store.read("curated", name) for name in (
        "sales_by_country", "category_performance", "monthly_sales_trend", "top_products_by_revenue")])


def usa_ship_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from order to shipment per USA ship mode."""
    return reports.usa_ship_lead_time(_feed(spark, source_dir, feeds.USA_ORDERS))


def usa_discount_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """USA sales, profit and margin at cent precision per category and discount level."""
    return reports.usa_discount_impact(_feed(spark, source_dir, feeds.USA_ORDERS))


def usa_customer_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """USA customers ranked by total sales, with orders, profit and first and last order day."""
    return reports.usa_customer_ranking(_raw(spark, source_dir, feeds.USA_ORDERS))


# --- audits and data quality -------------------------------------------------------

def country_spelling_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every country spelling of the fact with its reporting name and line count."""
    return reports.country_spelling_audit(layers.fact(spark, source_dir))


def product_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product ids sold under more than one name (the ranking counts each name separately)."""
    return reports.product_name_conflicts(layers.fact(spark, source_dir))


def india_city_state_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """India cities recorded under more than one state, ignoring stray outer blanks."""
    return reports.india_city_state_conflicts(_feed(spark, source_dir, feeds.INDIA_ORDERS))


def targets_without_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target rows the sales-versus-target mart drops because their month and category had no sales."""
    std = layers.standardized(spark, source_dir)
    return reports.targets_without_sales(layers.target_months(spark, source_dir),
                                         marts.country_monthly_actuals(std, "INDIA"))


def duplicate_target_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month and category keys that carry more than one target row."""
    return reports.duplicate_target_keys(_feed(spark, source_dir, feeds.INDIA_SALES_TARGETS))


def fact_duplicate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed lines that the fact collapses, with their number of copies."""
    return reports.fact_duplicate_lines(layers.fact(spark, source_dir, distinct=False))


def fact_feed_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed: input rows, raw rows, conformed rows, distinct rows and their sales."""
    raws = layers.raw_tables(spark, source_dir)
    c = layers.conform_raw(raws)
    inputs = {"INDIA": _feed(spark, source_dir, feeds.INDIA_ORDER_DETAILS),
              "USA": _feed(spark, source_dir, feeds.USA_ORDERS),
              "UK": _feed(spark, source_dir, feeds.UK_INVOICE_LINES)}
    raw_by_feed = {"INDIA": raws[feeds.INDIA_ORDER_DETAILS], "USA": raws[feeds.USA_ORDERS],
                   "UK": raws[feeds.UK_INVOICE_LINES]}
    return quality.fact_feed_reconciliation(inputs, raw_by_feed,
                                            {"INDIA": c.india, "USA": c.usa, "UK": c.uk})


def feed_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per input feed: rows, distinct rows and rows without an order key."""
    io = _feed(spark, source_dir, feeds.INDIA_ORDERS)
    idt = _feed(spark, source_dir, feeds.INDIA_ORDER_DETAILS)
    tg = _feed(spark, source_dir, feeds.INDIA_SALES_TARGETS)
    us = _feed(spark, source_dir, feeds.USA_ORDERS)
    uk = _feed(spark, source_dir, feeds.UK_INVOICE_LINES)
    profiles = [
        quality.feed_profile(feeds.INDIA_ORDERS, io, io.columns, F.col("order_id").isNull()),
        quality.feed_profile(feeds.INDIA_ORDER_DETAILS, idt, idt.columns, F.col("order_id").isNull()),
        quality.feed_profile(feeds.INDIA_SALES_TARGETS, tg, tg.columns, F.lit(False)),
        quality.feed_profile(feeds.USA_ORDERS, us, [c for c in us.columns if c != "row_id"],
                             F.col("order_id").isNull()),
        quality.feed_profile(feeds.UK_INVOICE_LINES, uk, ["line"], quality.uk_null_key(uk)),
    ]
    return reduce(lambda a, b: a.unionByName(b), profiles)


def feed_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per regional feed: conformed lines, undated lines and the order-time span, to spot stale deliveries."""
    c = layers.conformed(spark, source_dir)
    return quality.feed_freshness({"INDIA": c.india, "USA": c.usa, "UK": c.uk})


def india_orphan_order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """India lines that no header matches and that therefore never reach the fact."""
    return quality.india_orphan_order_details(_feed(spark, source_dir, feeds.INDIA_ORDER_DETAILS),
                                              _feed(spark, source_dir, feeds.INDIA_ORDERS))


def india_orders_without_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """India headers without lines, which contribute nothing to sales."""
    return quality.india_orders_without_details(_feed(spark, source_dir, feeds.INDIA_ORDERS),
                                                _feed(spark, source_dir, feeds.INDIA_ORDER_DETAILS))


def usa_unparseable_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """USA measure texts that the lenient parse silently turns into NULL."""
    return quality.usa_unparseable_measures(_feed(spark, source_dir, feeds.USA_ORDERS))


def uk_typed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Well-formed UK lines with their line id, typed like the raw layer (no stamp)."""
    lines = _feed(spark, source_dir, feeds.UK_INVOICE_LINES)
    return raw_uk_sales_order(landing.land_uk_orders(lines, keep_line_id=True)).drop("INSERT_DTS")


def uk_late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """UK lines dated more than a week before the latest earlier-arrived line, to size stream lateness."""
    return quality.uk_late_arrivals(uk_typed_lines(spark, source_dir))


# --- records and periods -------------------------------------------------------------

def product_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """One master record for each product id of any feed, with its other names."""
    return products.product_master(layers.fact(spark, source_dir))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals and order counts at every level of year, reporting country and category."""
    return reports.sales_cube(layers.standardized(spark, source_dir))


def usa_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment and address of each USA customer with the days on which they were valid."""
    return periods.customer_history(_feed(spark, source_dir, feeds.USA_ORDERS))


# --- UK customers and products -------------------------------------------------------

def uk_customer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UK customer: invoices, returns, spend and first and last purchase time."""
    return customers.uk_customer_totals(_uk_lines(spark, source_dir))


def uk_returns_to_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each UK return with the purchase it most likely reverses and the days between them."""
    return customers.uk_returns_to_purchases(_uk_lines(spark, source_dir))


def uk_product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products for each UK customer that they have not bought yet, learned from what all customers buy."""
    return recommend.recommend_products(recommend.purchases(_uk_lines(spark, source_dir)))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 of UK customers, for targeting."""
    return customers.customer_rfm_scores(_uk_lines(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each monthly first-purchase cohort of UK customers active in later months."""
    return customers.customer_cohort_retention(_uk_lines(spark, source_dir))


def new_vs_returning_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, UK customers buying for the first time versus again."""
    return customers.new_vs_returning_customers_monthly(_uk_lines(spark, source_dir))


def hourly_sales_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """UK lines, invoices and sales by weekday and hour, for staffing and campaign timing."""
    return customers.hourly_sales_profile(layers.conformed(spark, source_dir).uk)


def uk_returns_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold and returned per UK product, with the return rate."""
    return customers.uk_returns_by_product(_uk_lines(spark, source_dir))


def uk_invoice_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UK invoice: time, lines, distinct products, units and value."""
    return customers.uk_invoice_sizes(layers.conformed(spark, source_dir).uk)


def uk_product_price_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UK stock code, the range and number of distinct unit prices, to spot price changes."""
    return customers.uk_product_price_range(layers.landed(spark, source_dir)[feeds.UK_INVOICE_LINES])


def customer_segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    """K-means segments of UK customers from recency, frequency and spend."""
    return models.customer_segments(checkpointed(customers.customer_rfm_scores(_uk_lines(spark, source_dir))))


# --- baskets -------------------------------------------------------------------------

def _baskets(spark, source_dir):
    return baskets.baskets(layers.conformed(spark, source_dir).uk)


def basket_product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of UK products bought together on at least 0.5% of invoices, for cross-selling."""
    return baskets.basket_product_pairs(_baskets(spark, source_dir))


def frequent_itemsets_uk(spark: SparkSession, source_dir: str) -> DataFrame:
    """All UK product sets bought together on at least 5% of invoices, of every size."""
    return baskets.frequent_itemsets_uk(_baskets(spark, source_dir))


def product_association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rules 'buyers of these also buy that' with confidence of at least one half."""
    return baskets.association_rules(baskets.frequent_itemsets_uk(_baskets(spark, source_dir)))


# --- approximate, sampled and learned -------------------------------------------------

def approx_distinct_customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct USA and UK customers per reporting country (HyperLogLog)."""
    usa = _raw(spark, source_dir, feeds.USA_ORDERS).select("COUNTRY", "CUSTOMER_ID")
    uk = _raw(spark, source_dir, feeds.UK_INVOICE_LINES).select("COUNTRY", "CUSTOMER_ID")
    both = usa.unionByName(uk).withColumn(
        "COUNTRY", marts.map_values("COUNTRY", marts.COUNTRY_RECODING))
    return approx.approx_distinct(both, ["COUNTRY"], "CUSTOMER_ID")


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per reporting country."""
    return approx.order_value_quantiles(layers.standardized(spark, source_dir))


def approx_heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products carrying at least 1% of their country's fact lines."""
    return approx.heavy_hitter_products(layers.standardized(spark, source_dir))


def sampled_country_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country sales estimated from a 10% sample of fact lines, with standard errors."""
    lines = layers.fact(spark, source_dir, distinct=False)
    return approx.sampled_country_totals(marts.standardize_countries(approx.sample_lines(lines)),
                                         marts.standardize_countries(lines))


def usa_profit_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted profit of held-out USA lines from a model trained on the other lines."""
    return models.usa_profit_model(models.usa_model_lines(_feed(spark, source_dir, feeds.USA_ORDERS)))


def usa_loss_line_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that held-out USA lines are sold at a loss, from a model trained on the rest."""
    return models.usa_loss_line_classifier(
        models.usa_model_lines(_feed(spark, source_dir, feeds.USA_ORDERS)))


def monthly_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each reporting country's sales forecast for the next three months."""
    return forecast.monthly_sales_forecast(_trend(spark, source_dir))
