"""Raw layer: typed copies of the landing tables, each with a load stamp.

India numbers are parsed strictly (bad text fails the job); USA measures and
UK quantity and price leniently (bad text becomes NULL); the UK invoice time
strictly.  Numbers are rounded to ``money_scale`` decimals, halves away from
zero; the default 0 keeps whole units as the warehouse tables declare them.
"""

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from orderflow.functions.parsing import (
    parse_number, require_parsed, strip_separators, try_parse_invoice_time, try_parse_number,
)
from orderflow.operators.relational import stamp_load_time


def raw_india_orders(staged: DataFrame, run_ts=None) -> DataFrame:
    """Landed India headers copied as they are; blank rows stay."""
    cols = ["ORDER_ID", "ORDER_DATE", "CUSTOMER_NAME", "STATE", "CITY"]
    return stamp_load_time(staged.select(*cols), run_ts)


def raw_india_order_details(staged: DataFrame, run_ts=None, money_scale: int = 0) -> DataFrame:
    """Strict numbers: commas removed from amount and profit, but not from quantity."""
    return stamp_load_time(staged.select(
        "ORDER_ID",
        parse_number(strip_separators("AMOUNT"), money_scale, "India amount").alias("AMOUNT"),
        parse_number(strip_separators("PROFIT"), money_scale, "India profit").alias("PROFIT"),
        parse_number("QUANTITY", 0, "India quantity").alias("QUANTITY"),
        "CATEGORY",
        "SUB_CATEGORY",
    ), run_ts)


def raw_india_sales_targets(staged: DataFrame, run_ts=None) -> DataFrame:
    """Strict whole-number target amount; the month label stays text."""
    return stamp_load_time(staged.select(
        "ORDER_MONTH",
        "CATEGORY",
        parse_number(strip_separators("TARGET"), 0, "India target").alias("TARGET_AMOUNT"),
    ), run_ts)


USA_KEPT = ["ROW_ID", "ORDER_ID", "ORDER_DATE", "SHIP_DATE", "SHIP_MODE", "CUSTOMER_ID",
            "COUNTRY", "CITY", "STATE", "POSTAL_CODE", "REGION", "PRODUCT_ID", "CATEGORY",
            "SUB_CATEGORY", "PRODUCT_NAME"]
USA_MEASURES = ["SALES", "QUANTITY", "DISCOUNT", "PROFIT"]


def raw_usa_sales_order(staged: DataFrame, run_ts=None, money_scale: int = 0) -> DataFrame:
    """USA lines with lenient measures: commas removed, plain numbers rounded, anything else NULL."""
    scales = {"SALES": money_scale, "QUANTITY": 0, "DISCOUNT": 0, "PROFIT": money_scale}
    return stamp_load_time(staged.select(
        *USA_KEPT,
        *[try_parse_number(strip_separators(m), scales[m]).alias(m) for m in USA_MEASURES],
    ), run_ts)


def raw_uk_sales_order(staged: DataFrame, run_ts=None, money_scale: int = 0) -> DataFrame:
    """UK invoice lines: lenient quantity (commas kept, so ``1,200`` is NULL) and price, strict time."""
    extra = [c for c in ["LINE_ID"] if c in staged.columns]
    # The time is parsed in its own projection so the strict check reuses it.
    with_time = staged.withColumn("__time", try_parse_invoice_time("INVOICE_DATE"))
    return stamp_load_time(with_time.select(
        *extra,
        F.col("INVOICE_NO").alias("ORDER_ID"),
        F.col("STOCK_CODE").alias("PRODUCT_ID"),
        F.col("DESCRIPTION").alias("PRODUCT_DESCRIPTION"),
        try_parse_number("QUANTITY", 0).alias("QUANTITY"),
        require_parsed("INVOICE_DATE", "__time", "UK invoice date",
                       T.TimestampNTZType()).alias("ORDER_DATE"),
        try_parse_number(strip_separators("UNIT_PRICE"), money_scale).alias("UNIT_PRICE"),
        "CUSTOMER_ID",
        "COUNTRY",
    ), run_ts)
