"""Column layouts of every table, layer by layer."""

from pyspark.sql import types as T

WHOLE = T.DecimalType(38, 0)
CENTS = T.DecimalType(38, 2)
RATIO = T.DecimalType(38, 6)

# Input tables as delivered (all text except the USA Parquet feed).
INDIA_ORDERS_INPUT = ["order_id", "order_date", "customer_name", "state", "city"]
INDIA_DETAILS_INPUT = ["order_id", "amount", "profit", "quantity", "category", "sub_category"]
INDIA_TARGETS_INPUT = ["order_month", "category", "target"]

# Landing (staging) layer.
STAGING_INDIA_ORDERS = T.StructType([
    T.StructField("ORDER_ID", T.StringType()),
    T.StructField("ORDER_DATE", T.DateType()),
    T.StructField("CUSTOMER_NAME", T.StringType()),
    T.StructField("STATE", T.StringType()),
    T.StructField("CITY", T.StringType()),
])
STAGING_INDIA_DETAILS = T.StructType([
    T.StructField(n, T.StringType())
    for n in ["ORDER_ID", "AMOUNT", "PROFIT", "QUANTITY", "CATEGORY", "SUB_CATEGORY"]
])
STAGING_INDIA_TARGETS = T.StructType([
    T.StructField(n, T.StringType()) for n in ["ORDER_MONTH", "CATEGORY", "TARGET"]
])
STAGING_USA_ORDERS = T.StructType([
    T.StructField("ROW_ID", WHOLE),
    T.StructField("ORDER_ID", T.StringType()),
    T.StructField("ORDER_DATE", T.DateType()),
    T.StructField("SHIP_DATE", T.DateType()),
    T.StructField("SHIP_MODE", T.StringType()),
    T.StructField("CUSTOMER_ID", T.StringType()),
    T.StructField("COUNTRY", T.StringType()),
    T.StructField("CITY", T.StringType()),
    T.StructField("STATE", T.StringType()),
    T.StructField("POSTAL_CODE", T.StringType()),
    T.StructField("REGION", T.StringType()),
    T.StructField("PRODUCT_ID", T.StringType()),
    T.StructField("CATEGORY", T.StringType()),
    T.StructField("SUB_CATEGORY", T.StringType()),
    T.StructField("PRODUCT_NAME", T.StringType()),
    T.StructField("SALES", T.StringType()),
    T.StructField("QUANTITY", T.StringType()),
    T.StructField("DISCOUNT", T.StringType()),
    T.StructField("PROFIT", T.StringType()),
])
STAGING_UK_ORDERS = T.StructType([
    T.StructField(n, T.StringType())
    for n in ["INVOICE_NO", "STOCK_CODE", "DESCRIPTION", "QUANTITY",
              "INVOICE_DATE", "UNIT_PRICE", "CUSTOMER_ID", "COUNTRY"]
])

# The unified order-line fact: twelve data columns, then the load stamp.
FACT_COLUMNS = [
    "ORDER_ID", "ORDER_DATE", "COUNTRY", "STATE", "CITY", "CATEGORY",
    "SUB_CATEGORY", "PRODUCT_ID", "PRODUCT_NAME", "QUANTITY", "SALES_AMOUNT", "PROFIT",
]


def fact_schema(money=WHOLE):
    """The fact's twelve data columns; ``money`` types the sales and profit."""
    return T.StructType([
        T.StructField("ORDER_ID", T.StringType()),
        T.StructField("ORDER_DATE", T.TimestampNTZType()),
        T.StructField("COUNTRY", T.StringType()),
        T.StructField("STATE", T.StringType()),
        T.StructField("CITY", T.StringType()),
        T.StructField("CATEGORY", T.StringType()),
        T.StructField("SUB_CATEGORY", T.StringType()),
        T.StructField("PRODUCT_ID", T.StringType()),
        T.StructField("PRODUCT_NAME", T.StringType()),
        T.StructField("QUANTITY", WHOLE),
        T.StructField("SALES_AMOUNT", money),
        T.StructField("PROFIT", money),
    ])


FACT = fact_schema()
