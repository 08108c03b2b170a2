"""Transformed layer: each regional feed fitted to the shared order-line schema, then unified."""

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from orderflow import schemas
from orderflow.functions.parsing import line_amount
from orderflow.operators.relational import (
    conform_schema, join_header_detail, stamp_load_time, union_feeds,
)


def _money(raw: DataFrame, column: str) -> T.DecimalType:
    return raw.schema[column].dataType


def conform_india(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Headers joined to their lines on ORDER_ID; country fixed to ``INDIA``, product columns NULL.

    The inner join drops NULL keys on both sides before the shuffle, and a
    repeated header or line repeats the pair.
    """
    money = _money(details, "AMOUNT")
    header = orders.select("ORDER_ID", "ORDER_DATE", "STATE", "CITY")
    lines = details.select("ORDER_ID", "AMOUNT", "PROFIT", "QUANTITY", "CATEGORY", "SUB_CATEGORY")
    joined = join_header_detail(header, lines, "ORDER_ID")
    shaped = joined.select(
        "ORDER_ID",
        F.col("ORDER_DATE").cast(T.TimestampNTZType()).alias("ORDER_DATE"),
        "STATE", "CITY", "CATEGORY", "SUB_CATEGORY", "QUANTITY",
        F.col("AMOUNT").alias("SALES_AMOUNT"),
        "PROFIT",
    )
    return conform_schema(shaped, schemas.fact_schema(money), constants={"COUNTRY": "INDIA"})


def conform_usa(raw: DataFrame) -> DataFrame:
    """Twelve of the USA columns; SALES becomes SALES_AMOUNT and the discount is not applied."""
    money = _money(raw, "SALES")
    shaped = raw.select(
        "ORDER_ID",
        F.col("ORDER_DATE").cast(T.TimestampNTZType()).alias("ORDER_DATE"),
        "COUNTRY", "STATE", "CITY", "CATEGORY", "SUB_CATEGORY", "PRODUCT_ID", "PRODUCT_NAME",
        "QUANTITY",
        F.col("SALES").alias("SALES_AMOUNT"),
        "PROFIT",
    )
    return conform_schema(shaped, schemas.fact_schema(money))


def conform_uk(raw: DataFrame) -> DataFrame:
    """UK lines with amount = quantity x unit price; returns keep their negative quantities."""
    money = _money(raw, "UNIT_PRICE")
    shaped = raw.select(
        "ORDER_ID", "ORDER_DATE", "COUNTRY", "PRODUCT_ID",
        F.col("PRODUCT_DESCRIPTION").alias("PRODUCT_NAME"),
        "QUANTITY",
        line_amount("QUANTITY", "UNIT_PRICE", money.scale).alias("SALES_AMOUNT"),
    )
    return conform_schema(shaped, schemas.fact_schema(money))


def global_sales_order(india: DataFrame, usa: DataFrame, uk: DataFrame,
                       distinct: bool = True, run_ts=None, num_partitions: int | None = None) -> DataFrame:
    """The unified fact: the three feeds by column name, repeated lines kept once, stamped.

    The de-duplication is a hash aggregate on all twelve columns with a
    map-side partial step, so many copies of one line shrink to one row per
    task before the shuffle.  ``num_partitions`` leaves that step out, which
    suits large feeds with few repeats (see :func:`union_feeds`).
    """
    return stamp_load_time(union_feeds([india, usa, uk], distinct, num_partitions), run_ts)
