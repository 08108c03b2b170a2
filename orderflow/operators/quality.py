"""Data-quality checks: what each load keeps, drops or silently changes."""

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from orderflow import schemas
from orderflow.functions.csvline import field_value, is_well_formed, record_parts
from orderflow.functions.parsing import strip_separators, try_parse_number
from orderflow.sources.landing import UK_FIELDS


def feed_profile(feed_name: str, df: DataFrame, compare_cols, null_key: F.Column) -> DataFrame:
    """Rows, distinct rows over ``compare_cols`` (NULLs equal) and rows without an order key."""
    per_row = df.groupBy(*compare_cols).agg(F.count(F.lit(1)).alias("__n"),
                                             F.sum(null_key.cast("long")).alias("__nk"))
    return per_row.agg(
        F.sum("__n").cast("bigint").alias("INPUT_ROWS"),
        F.count(F.lit(1)).cast("bigint").alias("DISTINCT_ROWS"),
        F.coalesce(F.sum("__nk"), F.lit(0)).cast("bigint").alias("NULL_KEY_ROWS"),
    ).select(F.lit(feed_name).alias("FEED"), "INPUT_ROWS", "DISTINCT_ROWS", "NULL_KEY_ROWS")


def uk_null_key(lines: DataFrame) -> F.Column:
    """Malformed UK lines plus well-formed lines whose invoice number is empty or missing."""
    ok = is_well_formed("line", UK_FIELDS)
    invoice = field_value(F.when(ok, record_parts("line")), 0)
    return (~ok) | invoice.isNull() | (invoice == "")


def india_orphan_order_details(details_feed: DataFrame, orders_feed: DataFrame) -> DataFrame:
    """India lines with a NULL order id or one that matches no header (exact text)."""
    headers = orders_feed.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    orphans = details_feed.join(headers, "order_id", "left_anti")
    return orphans.select(*[F.col(c).alias(c.upper()) for c in schemas.INDIA_DETAILS_INPUT])


def india_orders_without_details(orders_feed: DataFrame, details_feed: DataFrame) -> DataFrame:
    """India headers whose order id has no lines, with their number of header rows."""
    lines = details_feed.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    return (orders_feed.where(F.col("order_id").isNotNull())
            .join(lines, "order_id", "left_anti")
            .groupBy(F.col("order_id").alias("ORDER_ID"))
            .agg(F.count(F.lit(1)).alias("HEADER_ROWS")))


USA_MEASURE_NAMES = {"sales": "Sales", "quantity": "Quantity", "discount": "Discount",
                     "profit": "Profit"}


def usa_unparseable_measures(usa_feed: DataFrame) -> DataFrame:
    """USA measure texts that the lenient parse turns into NULL, one row per line and measure."""
    stacked = usa_feed.select(
        F.col("row_id").alias("ROW_ID"),
        F.explode(F.array(*[F.struct(F.lit(label).alias("MEASURE"), F.col(c).alias("RAW_TEXT"))
                            for c, label in USA_MEASURE_NAMES.items()])).alias("m"))
    rows = stacked.select("ROW_ID", "m.MEASURE", "m.RAW_TEXT")
    parsed = try_parse_number(strip_separators("RAW_TEXT"))
    return rows.where(F.col("RAW_TEXT").isNotNull() & parsed.isNull())


def fact_feed_reconciliation(inputs: dict, raws: dict, conformed: dict) -> DataFrame:
    """Per feed: input rows, raw rows, conformed rows, distinct conformed rows and their sales."""
    frames = []
    for feed in ["INDIA", "USA", "UK"]:
        c = conformed[feed]
        distinct = (c.groupBy(*schemas.FACT_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
                    .agg(F.sum("__copies").cast("bigint").alias("CONFORMED_ROWS"),
                         F.count(F.lit(1)).cast("bigint").alias("DISTINCT_ROWS"),
                         F.sum("SALES_AMOUNT").cast(schemas.WHOLE).alias("SALES_AMOUNT")))
        # The input and raw counts are scalar subqueries attached to the one-row summary.
        frames.append(distinct.select(
            F.lit(feed).alias("FEED"),
            inputs[feed].agg(F.count(F.lit(1))).scalar().cast("bigint").alias("INPUT_ROWS"),
            raws[feed].agg(F.count(F.lit(1))).scalar().cast("bigint").alias("RAW_ROWS"),
            F.coalesce("CONFORMED_ROWS", F.lit(0)).cast("bigint").alias("CONFORMED_ROWS"),
            "DISTINCT_ROWS", "SALES_AMOUNT"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def uk_late_arrivals(typed: DataFrame, lateness_hours: int = 168,
                     block_size: int = 1_000_000) -> DataFrame:
    """UK lines dated more than ``lateness_hours`` before the latest earlier-arrived line.

    ``typed`` holds LINE_ID, ORDER_ID and ORDER_DATE of well-formed lines.  The
    running maximum in arrival order is computed per block of ``block_size``
    consecutive line ids and combined with the maxima of earlier blocks, so no
    task holds more than one block.
    """
    rows = typed.select("LINE_ID", "ORDER_ID", "ORDER_DATE").withColumn(
        "__block", F.floor(F.col("LINE_ID") / block_size))
    within = Window.partitionBy("__block").orderBy("LINE_ID").rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumn("__in_block", F.max("ORDER_DATE").over(within))
    block_max = rows.groupBy("__block").agg(F.max("ORDER_DATE").alias("__bmax"))
    earlier = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    block_max = block_max.select(F.col("__block").alias("__b"),
                                 F.max("__bmax").over(earlier).alias("__before"))
    joined = rows.join(block_max, rows["__block"] == block_max["__b"], "left")
    seen = F.greatest(F.col("__in_block"), F.col("__before"))
    seen_secs = F.expr("timestampdiff(SECOND, ORDER_DATE, greatest(__in_block, __before))")
    return (joined.withColumn("SEEN_MAX", seen)
            .where(seen_secs > lateness_hours * 3600)
            .select("LINE_ID", "ORDER_ID", "ORDER_DATE", "SEEN_MAX",
                    F.floor(seen_secs / 86400).cast("int").alias("DAYS_LATE")))


def feed_freshness(conformed: dict) -> DataFrame:
    """Per regional feed: conformed lines, lines without a date, and the first and last order time.

    A feed whose last order time lags the others, or whose line count drops,
    points at a late or truncated delivery before the fact is rebuilt.
    """
    frames = [df.agg(
        F.count(F.lit(1)).cast("bigint").alias("LINES"),
        F.count(F.when(F.col("ORDER_DATE").isNull(), 1)).cast("bigint").alias("UNDATED_LINES"),
        F.min("ORDER_DATE").alias("FIRST_ORDER"),
        F.max("ORDER_DATE").alias("LAST_ORDER"),
    ).select(F.lit(feed).alias("FEED"), "LINES", "UNDATED_LINES", "FIRST_ORDER", "LAST_ORDER")
        for feed, df in conformed.items()]
    return reduce(lambda a, b: a.unionByName(b), frames)
