"""Questions about time spans: what was open on a day, and which values were valid when."""

from pyspark.sql import DataFrame, Window, functions as F

VERSION = ["SEGMENT", "REGION", "STATE", "CITY", "POSTAL_CODE"]


def open_orders_by_day(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Orders opened, closed and open on each day from the first order day to the last order or ship day.

    An order is open from its order day until the day its last line ships, and
    for ever while a line has no ship date; one that is fully shipped by its
    order day, or has no lines, never opens.  Orders without a date are left out.

    Each order counts once where it opens and once where it closes.  These
    events are summed by day before the running total, which has one row a day.
    """
    placed = orders.where(F.col("o_orderdate").isNotNull()).select(F.col("o_orderkey").alias("key"), F.to_date("o_orderdate").alias("placed"))
    shipped = F.to_date("l_shipdate")
    lines = lineitem.groupBy(F.col("l_orderkey").alias("key")).agg(
        F.max(shipped).alias("shipped"), F.max(shipped.isNull()).alias("waiting"))
    spans = placed.join(lines, "key", "left").select(
        "placed", "shipped", F.coalesce("waiting", F.lit(False)).alias("waiting"))
    opens = F.col("waiting") | F.coalesce(F.col("shipped") > F.col("placed"), F.lit(False))
    event = lambda day, opened, closed: F.struct(
        F.col(day).alias("DAY"), opened.cast("int").alias("OPENED"), closed.cast("int").alias("CLOSED"))
    events = event("placed", opens, F.lit(0)), event("shipped", F.lit(0), opens & ~F.col("waiting"))
    changes = (spans.select(F.inline(F.array(*events))).where(F.col("DAY").isNotNull())
               .groupBy("DAY").agg(F.sum("OPENED").alias("OPENED"), F.sum("CLOSED").alias("CLOSED")))
    calendar = (spans.agg(F.min("placed").alias("first"), F.greatest(F.max("placed"), F.max("shipped")).alias("last"))
                .where(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("DAY")))
    daily = calendar.join(changes, "DAY", "left").select("DAY", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("OPENED", "CLOSED")])
    so_far = Window.orderBy("DAY").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("OPEN_ORDERS", F.sum(F.col("OPENED") - F.col("CLOSED")).over(so_far))


def customer_history(usa_feed: DataFrame) -> DataFrame:
    """Periods in which a USA customer's segment and address stayed the same.

    A customer's values on an order day are those of the day's greatest row
    id.  A period begins on the first of successive order days with equal
    values (NULL equals NULL) and ends the day before the next one, or never.
    Rows are cut to one for each customer and order day before they are put in order.
    """
    version = F.struct(*[F.col(c.lower()).alias(c) for c in VERSION])
    days = (usa_feed.where("customer_id is not null and order_date is not null")
            .groupBy(F.col("customer_id").alias("CUSTOMER_ID"), F.to_date("order_date").alias("VALID_FROM"))
            .agg(F.max_by(version, "row_id").alias("version")))
    in_order = Window.partitionBy("CUSTOMER_ID").orderBy("VALID_FROM")
    changed = ~F.col("version").eqNullSafe(F.lag("version").over(in_order))
    starts = days.withColumn("changed", changed).where("changed")
    return starts.select("CUSTOMER_ID", "VALID_FROM", F.date_sub(F.lead("VALID_FROM").over(in_order), 1).alias("VALID_TO"), "version.*")
