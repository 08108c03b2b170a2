"""The five feeds, read from a folder of tables or of files as delivered.

As tables, each feed is one Parquet table named after it.  Reads are lazy, so
Spark prunes columns and pushes filters into the scan for every query.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderflow import schemas
from orderflow.sources.files import load_csv, load_csv_dated

INDIA_ORDERS = "india_orders"
INDIA_ORDER_DETAILS = "india_order_details"
INDIA_SALES_TARGETS = "india_sales_targets"
USA_ORDERS = "usa_orders"
UK_INVOICE_LINES = "uk_invoice_lines"

FEEDS = [INDIA_ORDERS, INDIA_ORDER_DETAILS, INDIA_SALES_TARGETS, USA_ORDERS, UK_INVOICE_LINES]


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One delivered feed table from ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


#: Where each feed's file (or folder of files) lies in a delivery.
FILES = {
    INDIA_ORDERS: "india/orders.csv",
    INDIA_ORDER_DETAILS: "india/order_details.csv",
    INDIA_SALES_TARGETS: "india/sales_targets.csv",
    USA_ORDERS: "usa/usa_orders.parquet",
    UK_INVOICE_LINES: "uk/uk_orders.csv",
}
_INDIA_COLUMNS = {
    INDIA_ORDER_DETAILS: schemas.INDIA_DETAILS_INPUT,
    INDIA_SALES_TARGETS: schemas.INDIA_TARGETS_INPUT,
}


def read_delivered_file(spark: SparkSession, delivery_dir: str, name: str) -> DataFrame:
    """One feed from its delivered file, with the columns of its table; order dates are read as dates.

    CSV files have one header line.  India records are read strictly: one with
    too many or too few fields fails the job that reads it.  UK lines are kept
    whole, for the landing step to split or set aside; they have no line id.
    """
    path = f"{delivery_dir.rstrip('/')}/{FILES[name]}"
    if name == USA_ORDERS:
        return spark.read.parquet(path)
    if name == UK_INVOICE_LINES:
        # No separator, quote or escape can occur in the text, so each line is one field.
        return (spark.read.schema("line string").option("header", True).option("sep", "\x01")
                .option("quote", "").option("escape", "\x02").csv(path))
    if name == INDIA_ORDERS:
        dated = [T.StructField(c, T.DateType() if c == "order_date" else T.StringType()) for c in schemas.INDIA_ORDERS_INPUT]
        return load_csv_dated(spark, path, T.StructType(dated))
    fields = [T.StructField(column, T.StringType()) for column in _INDIA_COLUMNS[name]]
    return load_csv(spark, path, T.StructType(fields))
