"""The layer jobs: files to raw, raw to transformed, transformed to curated, full refresh.

Every public function takes ``(spark, source_dir)`` where ``source_dir`` holds
the five delivered feed tables.  Lazy builders (``landed``, ``raw_tables``,
``conformed``, ``fact``, ``standardized``) give the plan of each layer without
writing; the jobs write tables through :class:`TableStore` and return the
stored result.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderflow import schemas
from orderflow.operators import conform, marts, raw
from orderflow.plans.store import TableStore
from orderflow.session import checkpointed
from orderflow.sources import feeds, landing

# (staging table, raw table) per feed, as the layers name them.
STAGING_TABLES = {
    feeds.INDIA_ORDERS: "india_orders",
    feeds.INDIA_ORDER_DETAILS: "india_order_details",
    feeds.INDIA_SALES_TARGETS: "india_sales_targets",
    feeds.USA_ORDERS: "usa_sales_order_cp",
    feeds.UK_INVOICE_LINES: "uk_sales_order_cp",
}
RAW_TABLES = {
    feeds.INDIA_ORDERS: "india_orders",
    feeds.INDIA_ORDER_DETAILS: "india_order_details",
    feeds.INDIA_SALES_TARGETS: "india_sales_targets",
    feeds.USA_ORDERS: "usa_sales_order",
    feeds.UK_INVOICE_LINES: "uk_sales_order",
}
FACT_TABLE = "global_sales_order"
MART_TABLES = ["sales_by_country", "category_performance", "monthly_sales_trend",
               "india_sales_vs_target", "top_products_by_revenue"]

LANDING_SCHEMAS = {
    feeds.INDIA_ORDERS: schemas.STAGING_INDIA_ORDERS,
    feeds.INDIA_ORDER_DETAILS: schemas.STAGING_INDIA_DETAILS,
    feeds.INDIA_SALES_TARGETS: schemas.STAGING_INDIA_TARGETS,
    feeds.USA_ORDERS: schemas.STAGING_USA_ORDERS,
    feeds.UK_INVOICE_LINES: schemas.STAGING_UK_ORDERS,
}

_LANDERS = {
    feeds.INDIA_ORDERS: landing.land_india_orders,
    feeds.INDIA_ORDER_DETAILS: landing.land_india_order_details,
    feeds.INDIA_SALES_TARGETS: landing.land_india_sales_targets,
    feeds.USA_ORDERS: landing.land_usa_orders,
    feeds.UK_INVOICE_LINES: landing.land_uk_orders,
}


def _typers(money_scale: int):
    return {
        feeds.INDIA_ORDERS: lambda df, ts: raw.raw_india_orders(df, ts),
        feeds.INDIA_ORDER_DETAILS: lambda df, ts: raw.raw_india_order_details(df, ts, money_scale),
        feeds.INDIA_SALES_TARGETS: lambda df, ts: raw.raw_india_sales_targets(df, ts),
        feeds.USA_ORDERS: lambda df, ts: raw.raw_usa_sales_order(df, ts, money_scale),
        feeds.UK_INVOICE_LINES: lambda df, ts: raw.raw_uk_sales_order(df, ts, money_scale),
    }


# --- lazy layer plans -------------------------------------------------------

def landed(spark: SparkSession, source_dir: str) -> dict:
    """Landing frames of the five feeds, keyed by feed name."""
    return {name: _LANDERS[name](feeds.read_feed(spark, source_dir, name)) for name in feeds.FEEDS}


def raw_tables(spark: SparkSession, source_dir: str, run_ts=None, money_scale: int = 0) -> dict:
    """Typed raw frames of the five feeds, keyed by feed name."""
    typers = _typers(money_scale)
    return {name: typers[name](df, run_ts) for name, df in landed(spark, source_dir).items()}


@dataclass
class Conformed:
    india: DataFrame
    usa: DataFrame
    uk: DataFrame

    def frames(self):
        return [self.india, self.usa, self.uk]


def conform_raw(raw_frames: dict) -> Conformed:
    return Conformed(
        india=conform.conform_india(raw_frames[feeds.INDIA_ORDERS],
                                    raw_frames[feeds.INDIA_ORDER_DETAILS]),
        usa=conform.conform_usa(raw_frames[feeds.USA_ORDERS]),
        uk=conform.conform_uk(raw_frames[feeds.UK_INVOICE_LINES]),
    )


def conformed(spark: SparkSession, source_dir: str, money_scale: int = 0) -> Conformed:
    """The three regional feeds fitted to the order-line schema."""
    return conform_raw(raw_tables(spark, source_dir, money_scale=money_scale))


def fact(spark: SparkSession, source_dir: str, distinct: bool = True, money_scale: int = 0,
         run_ts=None) -> DataFrame:
    """The unified order-line fact, stamped, as a lazy plan."""
    c = conformed(spark, source_dir, money_scale)
    return conform.global_sales_order(c.india, c.usa, c.uk, distinct=distinct, run_ts=run_ts)


def standardized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines with reporting country names, as every mart sees them."""
    return marts.standardize_countries(fact(spark, source_dir))


def target_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed targets with their month labels read as calendar months."""
    return marts.parse_target_months(raw_tables(spark, source_dir)[feeds.INDIA_SALES_TARGETS])


# --- jobs that write tables -------------------------------------------------

def provision_layers(spark: SparkSession, store: TableStore | None = None) -> TableStore:
    """Create the four layer databases and the empty typed landing tables; what exists stays as it is."""
    store = store or TableStore(spark)
    store.provision()
    for feed, schema in LANDING_SCHEMAS.items():
        if not store.exists("staging", STAGING_TABLES[feed]):
            store.replace(spark.createDataFrame([], schema), "staging", STAGING_TABLES[feed])
    return store


def landing_columns(store: TableStore) -> DataFrame:
    """One row for each column of the landing tables, with the table's number of rows."""
    frames = []
    for name in STAGING_TABLES.values():
        table = store.read("staging", name)
        columns = F.array(*[F.struct(F.lit(i).alias("POSITION"), F.lit(f.name).alias("COLUMN_NAME"),
                                     F.lit(f.dataType.simpleString()).alias("DATA_TYPE"))
                            for i, f in enumerate(table.schema.fields, 1)])
        frames.append(table.agg(F.count(F.lit(1)).alias("TABLE_ROWS")).select(
            F.lit(name).alias("TABLE_NAME"), F.inline(columns), "TABLE_ROWS"))
    return reduce(DataFrame.unionByName, frames).select("TABLE_NAME", "POSITION", "COLUMN_NAME", "DATA_TYPE", "TABLE_ROWS")


def land_feed(spark: SparkSession, source_dir: str, feed: str,
              store: TableStore | None = None, read=feeds.read_feed) -> DataFrame:
    """Empty and refill one landing table from its feed; a failed load keeps the old contents."""
    store = store or TableStore(spark)
    df = _LANDERS[feed](read(spark, source_dir, feed))
    return store.replace(df, "staging", STAGING_TABLES[feed])


def raw_feed(spark: SparkSession, source_dir: str, feed: str, store: TableStore | None = None,
             from_staging: bool = False, run_ts=None) -> DataFrame:
    """Write one typed raw table, from the stored landing table or straight from the feed."""
    store = store or TableStore(spark)
    staged = (store.read("staging", STAGING_TABLES[feed]) if from_staging
              else _LANDERS[feed](feeds.read_feed(spark, source_dir, feed)))
    return store.replace(_typers(0)[feed](staged, run_ts), "raw", RAW_TABLES[feed])


def raw_layer_load(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                   run_ts=None, read=feeds.read_feed) -> DataFrame:
    """Reload the five landing tables, then rebuild the five raw tables from them.

    ``read`` reads a feed from ``source_dir``: from tables by default, from
    delivered files with ``feeds.read_delivered_file``.

    Any strict parse failure stops the job; tables written before it keep
    their new contents and later ones keep their old contents.  Returns one
    ``(LAYER, TABLE_NAME, ROW_COUNT)`` row per written table.
    """
    store = provision_layers(spark, store)
    for feed in feeds.FEEDS:
        land_feed(spark, source_dir, feed, store, read)
    for feed in feeds.FEEDS:
        raw_feed(spark, source_dir, feed, store, from_staging=True, run_ts=run_ts)
    return store.row_counts([("staging", STAGING_TABLES[f]) for f in feeds.FEEDS]
                            + [("raw", RAW_TABLES[f]) for f in feeds.FEEDS])


def _stored_raw(store: TableStore) -> dict:
    return {feed: store.read("raw", RAW_TABLES[feed]) for feed in feeds.FEEDS}


def transformed_layer_load(spark: SparkSession, store: TableStore, run_ts=None) -> DataFrame:
    """Build the fact table from the stored raw tables and replace it."""
    c = conform_raw(_stored_raw(store))
    df = conform.global_sales_order(c.india, c.usa, c.uk, distinct=True, run_ts=run_ts,
                                    num_partitions=int(spark.conf.get("spark.sql.shuffle.partitions")))
    # A local sort (no shuffle) gives each Parquet row group narrow country and date ranges,
    # so readers filtering on them skip row groups.
    return store.replace(df.sortWithinPartitions("COUNTRY", "ORDER_DATE"), "transformed", FACT_TABLE)


def mart_frames(std: DataFrame, targets: DataFrame, run_ts=None) -> dict:
    """The five marts as lazy plans over standardised fact lines and parsed targets."""
    return {
        "sales_by_country": marts.sales_by_country(std, run_ts),
        "category_performance": marts.category_performance(std, run_ts),
        "monthly_sales_trend": marts.monthly_sales_trend(std, run_ts),
        "india_sales_vs_target": marts.sales_vs_target(std, targets, "INDIA", run_ts),
        "top_products_by_revenue": marts.top_products_by_revenue(std, run_ts=run_ts),
    }


def curated_refresh_from_store(spark: SparkSession, store: TableStore, run_ts=None) -> DataFrame:
    """Rebuild the five marts from the stored fact and raw targets, each replacing its table.

    The fact is read once: it is summed to the marts' finest grain, which is
    checkpointed, and each mart aggregates that grain further.
    """
    std = marts.standardize_countries(store.read("transformed", FACT_TABLE))
    # One pass over the fact: the marts are all sums over this checkpointed grain.
    grain = checkpointed(marts.sales_grain(std))
    targets = marts.parse_target_months(store.read("raw", RAW_TABLES[feeds.INDIA_SALES_TARGETS]))
    for name, df in mart_frames(grain, targets, run_ts).items():
        store.replace(df, "curated", name)
    return store.row_counts([("curated", m) for m in MART_TABLES]).select("TABLE_NAME", "ROW_COUNT")


ALL_TABLES = ([("staging", STAGING_TABLES[f]) for f in feeds.FEEDS]
              + [("raw", RAW_TABLES[f]) for f in feeds.FEEDS]
              + [("transformed", FACT_TABLE)]
              + [("curated", m) for m in MART_TABLES])


class RefreshStopped(RuntimeError):
    """Raised when a refresh is asked to stop part-way (used to rehearse restarts)."""


def full_refresh(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                 run_ts=None, stop_after: str | None = None, read=feeds.read_feed) -> DataFrame:
    """Rebuild all sixteen tables from the five feeds, stopping at the first failure.

    Steps: provision the layers, files to raw, raw to transformed, transformed
    to curated.  ``stop_after`` names a step after which to stop, to rehearse
    a restart.  Returns the row count of every table.
    """
    store = provision_layers(spark, store)
    steps = [
        ("raw", lambda: raw_layer_load(spark, source_dir, store, run_ts, read)),
        ("transformed", lambda: transformed_layer_load(spark, store, run_ts)),
        ("curated", lambda: curated_refresh_from_store(spark, store, run_ts)),
    ]
    for name, step in steps:
        step()
        if stop_after == name:
            raise RefreshStopped(f"refresh stopped after the {name} step")
    return layer_row_counts(store)


def refresh_from_files(spark: SparkSession, delivery_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rebuild all sixteen tables from four CSV files and one Parquet file; returns the stored fact.

    See ``feeds.FILES`` for their places.  India files are read through before any
    table changes, so that a malformed record leaves all of them as they were.
    """
    store = store or TableStore(spark)
    for feed in (feeds.INDIA_ORDERS, feeds.INDIA_ORDER_DETAILS, feeds.INDIA_SALES_TARGETS):
        feeds.read_delivered_file(spark, delivery_dir, feed).count()
    full_refresh(spark, delivery_dir, store, read=feeds.read_delivered_file)
    return store.read("transformed", FACT_TABLE)


def layer_row_counts(store: TableStore) -> DataFrame:
    """Row count of every table of every layer."""
    return store.row_counts(ALL_TABLES)
