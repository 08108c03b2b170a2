"""Landing (staging) operators: each feed as its landing table expects it.

Landing copies text unchanged; only the India order date is parsed here, as
the landing table declares it a date.  The UK feed arrives as raw CSV lines:
well-formed lines are split into the eight landing fields and malformed ones
are set aside for quarantine instead of failing the load.
"""

from pyspark.sql import DataFrame, functions as F, types as T

from orderflow import schemas
from orderflow.functions.csvline import is_well_formed, with_record_fields
from orderflow.functions.parsing import parse_day_first_date
from orderflow.operators.relational import project_rename
from orderflow.sources.files import select_by_name

UK_FIELDS = len(schemas.STAGING_UK_ORDERS.fields)


def land_india_orders(feed: DataFrame) -> DataFrame:
    """India order headers; a day-first date is parsed strictly unless the reader did so, all text kept as is."""
    parsed = feed.schema["order_date"].dataType == T.DateType()
    date = F.col("order_date") if parsed else parse_day_first_date("order_date", "India order date")
    return feed.select(
        F.col("order_id").alias("ORDER_ID"),
        date.alias("ORDER_DATE"),
        F.col("customer_name").alias("CUSTOMER_NAME"),
        F.col("state").alias("STATE"),
        F.col("city").alias("CITY"),
    )


def land_india_order_details(feed: DataFrame) -> DataFrame:
    """India order lines, all six fields as text."""
    return project_rename(feed, list(zip(schemas.INDIA_DETAILS_INPUT,
                                         schemas.STAGING_INDIA_DETAILS.fieldNames())))


def land_india_sales_targets(feed: DataFrame) -> DataFrame:
    """India monthly targets, all three fields as text."""
    return project_rename(feed, list(zip(schemas.INDIA_TARGETS_INPUT,
                                         schemas.STAGING_INDIA_TARGETS.fieldNames())))


def land_usa_orders(feed: DataFrame) -> DataFrame:
    """USA lines matched to the landing columns by name; extra columns ignored, missing ones NULL."""
    return select_by_name(feed, schemas.STAGING_USA_ORDERS)


def land_uk_orders(lines: DataFrame, keep_line_id: bool = False) -> DataFrame:
    """Well-formed UK lines split into the eight landing fields; malformed lines skipped."""
    if keep_line_id:
        lines = lines.withColumnRenamed("line_id", "LINE_ID")
    return with_record_fields(lines, "line", schemas.STAGING_UK_ORDERS.fieldNames(), ["LINE_ID"] if keep_line_id else [])


def uk_rejected_lines(lines: DataFrame) -> DataFrame:
    """UK lines that are not well-formed records, with their id and text unchanged."""
    ok = is_well_formed("line", UK_FIELDS)
    return lines.where(~ok).select(F.col("line_id").alias("LINE_ID"), F.col("line").alias("LINE"))
