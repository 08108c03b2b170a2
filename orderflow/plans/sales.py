"""Runnable sales jobs and views, each a function of ``(spark, source_dir)``.

Jobs that maintain a layer table write it through :class:`TableStore` (the
old table survives a failed write) and return the stored table; views return
a lazy DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderflow.functions.csvline import is_well_formed
from orderflow.operators import marts
from orderflow.plans import layers
from orderflow.plans.store import TableStore
from orderflow.sources import feeds, landing

QUARANTINE_TABLE = "uk_sales_order_rejects"


# --- landing -----------------------------------------------------------------

def land_india_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strictly load the India headers, day-first dates parsed; a bad date fails the load."""
    return layers.land_feed(spark, source_dir, feeds.INDIA_ORDERS)


def land_india_order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the India order lines as text."""
    return layers.land_feed(spark, source_dir, feeds.INDIA_ORDER_DETAILS)


def land_india_sales_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the India monthly targets as text."""
    return layers.land_feed(spark, source_dir, feeds.INDIA_SALES_TARGETS)


def land_usa_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the USA Parquet delivery, matching columns by name."""
    return layers.land_feed(spark, source_dir, feeds.USA_ORDERS)


def land_uk_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tolerantly load the UK invoice lines: malformed lines are skipped, not fatal."""
    return layers.land_feed(spark, source_dir, feeds.UK_INVOICE_LINES)


def uk_rejected_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the UK lines the tolerant load skips to a quarantine table and return it."""
    lines = feeds.read_feed(spark, source_dir, feeds.UK_INVOICE_LINES)
    return TableStore(spark).replace(landing.uk_rejected_lines(lines), "staging", QUARANTINE_TABLE)


def uk_load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Input lines, landed lines and rejected lines of the UK feed, in one scan."""
    lines = feeds.read_feed(spark, source_dir, feeds.UK_INVOICE_LINES)
    ok = is_well_formed("line", landing.UK_FIELDS)
    return lines.agg(
        F.count(F.lit(1)).alias("INPUT_LINES"),
        F.count(F.when(ok, 1)).alias("LANDED_ROWS"),
        F.count(F.when(~ok, 1)).alias("REJECTED_LINES"),
    )


# --- raw -----------------------------------------------------------------------

def raw_india_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the landed India headers into raw.india_orders with a load stamp; blank rows stay."""
    return layers.raw_feed(spark, source_dir, feeds.INDIA_ORDERS)


def raw_india_order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type the India lines (strict whole-unit amount, profit, quantity) into raw.india_order_details."""
    return layers.raw_feed(spark, source_dir, feeds.INDIA_ORDER_DETAILS)


def raw_india_sales_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type the India targets (strict whole-unit target) into raw.india_sales_targets."""
    return layers.raw_feed(spark, source_dir, feeds.INDIA_SALES_TARGETS)


def raw_usa_sales_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rename the USA columns and parse its measures leniently into raw.usa_sales_order."""
    return layers.raw_feed(spark, source_dir, feeds.USA_ORDERS)


def raw_uk_sales_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type the UK invoice lines (lenient quantity and price, strict time) into raw.uk_sales_order."""
    return layers.raw_feed(spark, source_dir, feeds.UK_INVOICE_LINES)


def raw_layer_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the five landing tables, then the five raw tables; one row count per table written."""
    return layers.raw_layer_load(spark, source_dir)


def provision_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the layer databases; returns the list of layer databases."""
    store = layers.provision_layers(spark)
    rows = [(layer, store.database(layer)) for layer in ("staging", "raw", "transformed", "curated")]
    return spark.createDataFrame(rows, "LAYER string, DATABASE string")


# --- transformed -------------------------------------------------------------

def conform_india_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """India headers joined to their lines and fitted to the order-line schema."""
    return layers.conformed(spark, source_dir).india


def conform_usa_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """USA lines fitted to the order-line schema (sales taken as is, discount not applied)."""
    return layers.conformed(spark, source_dir).usa


def conform_uk_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """UK lines fitted to the order-line schema, with amount = quantity x unit price."""
    return layers.conformed(spark, source_dir).uk


def global_sales_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact from the feeds and replace ``transformed.global_sales_order``."""
    fact = layers.fact(spark, source_dir).sortWithinPartitions("COUNTRY", "ORDER_DATE")
    return TableStore(spark).replace(fact, "transformed", layers.FACT_TABLE)


def global_sales_order_all_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact with every conformed line kept, repeats included."""
    return layers.fact(spark, source_dir, distinct=False)


def global_sales_order_cents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact with money kept to the cent instead of whole units."""
    return layers.fact(spark, source_dir, money_scale=2)


def standardize_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines with country spellings recoded to the reporting names the marts use."""
    return layers.standardized(spark, source_dir)


def parse_target_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Targets with their Mon-YY labels read as calendar months (two-digit years pivot at 1970)."""
    return layers.target_months(spark, source_dir)


# --- curated -------------------------------------------------------------------

def _write_mart(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return TableStore(spark).replace(df, "curated", name)


def sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart: total sales, quantity and profit per reporting country, written to curated."""
    std = layers.standardized(spark, source_dir)
    return _write_mart(spark, "sales_by_country", marts.sales_by_country(std))


def category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart: totals and profit margin per country and category, written to curated."""
    std = layers.standardized(spark, source_dir)
    return _write_mart(spark, "category_performance", marts.category_performance(std))


def monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart: totals per year, month and country, written to curated."""
    std = layers.standardized(spark, source_dir)
    return _write_mart(spark, "monthly_sales_trend", marts.monthly_sales_trend(std))


def india_sales_vs_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart: India monthly sales per category against target, with variance, written to curated."""
    std = layers.standardized(spark, source_dir)
    targets = layers.target_months(spark, source_dir)
    return _write_mart(spark, "india_sales_vs_target", marts.sales_vs_target(std, targets))


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart: every product ranked within its country by sales, written to curated."""
    std = layers.standardized(spark, source_dir)
    return _write_mart(spark, "top_products_by_revenue", marts.top_products_by_revenue(std))


def top_products_top_n(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ten best-selling products of each country."""
    return marts.top_n_products(layers.standardized(spark, source_dir), n)


def provision_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set up the layers, land the feeds and set up again; returns the landing tables' columns and rows."""
    store = layers.provision_layers(spark)
    for feed in feeds.FEEDS:
        layers.land_feed(spark, source_dir, feed, store)
    return layers.landing_columns(layers.provision_layers(spark, store))


def curated_layer_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the five marts from the stored fact and raw targets, which are first brought up to ``source_dir``.

    For marts over what is stored already, whatever it came from, call
    ``layers.curated_refresh_from_store``.
    """
    store = layers.provision_layers(spark)
    layers.raw_layer_load(spark, source_dir, store)
    layers.transformed_layer_load(spark, store)
    return layers.curated_refresh_from_store(spark, store)


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild all sixteen layer tables from the five feeds; returns every table's row count."""
    return layers.full_refresh(spark, source_dir)


def layer_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full refresh, then count the rows of every table of every layer."""
    return layers.full_refresh(spark, source_dir)


def refresh_restart_after_failure(spark: SparkSession, source_dir: str,
                                  stop_after: str = "transformed") -> DataFrame:
    """Rehearse a refresh that stops part-way, then run it again to completion."""
    try:
        layers.full_refresh(spark, source_dir, stop_after=stop_after)
    except layers.RefreshStopped:
        pass
    return layers.full_refresh(spark, source_dir)
