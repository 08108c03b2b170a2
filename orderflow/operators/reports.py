"""Reports over the fact and the typed feeds: period totals, breakdowns, shares and growth.

All are grouped aggregates with map-side partial aggregation; windows are
only used over groups whose size is bounded by the calendar (months of a
year) or by a handful of categories.
"""

from pyspark.sql import DataFrame, Window, functions as F

from orderflow import schemas
from orderflow.functions.parsing import strip_separators, try_parse_number
from orderflow.operators.marts import (
    TOTALS, product_order, COUNTRY_RECODING, product_totals, with_year_month,
)
from orderflow.operators.ranking import rank_in_group, running_sum_in_group
from orderflow.operators.relational import grouped_totals, map_values, null_safe_join

#: Sketches of distinct orders hold up to two to this power of ids.
_SKETCH_SIZE = 14


def _ratio(num, den) -> F.Column:
    """num / den as a double; NULL when either is NULL or den is 0."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _totals_with_orders(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[F.sum(src).alias(out) for out, src in TOTALS.items()],
        F.countDistinct("ORDER_ID").alias("ORDERS"),
    )


def yearly_sales_by_country(std: DataFrame) -> DataFrame:
    """Totals and distinct orders per calendar year and reporting country."""
    df = std.withColumn("YEAR", F.year("ORDER_DATE").cast("int"))
    return _totals_with_orders(df, ["YEAR", "COUNTRY"])


def quarterly_sales_by_country(std: DataFrame) -> DataFrame:
    """Totals per calendar quarter and reporting country."""
    df = std.withColumns({"YEAR": F.year("ORDER_DATE").cast("int"),
                          "QUARTER": F.quarter("ORDER_DATE").cast("int")})
    return grouped_totals(df, ["YEAR", "QUARTER", "COUNTRY"], TOTALS)


def monthly_category_trend(std: DataFrame) -> DataFrame:
    """Totals per year, month, reporting country and category."""
    return grouped_totals(with_year_month(std), ["YEAR", "MONTH", "COUNTRY", "CATEGORY"], TOTALS)


def india_state_city_sales(fact: DataFrame) -> DataFrame:
    """India totals and distinct orders per state and city, compared exactly."""
    india = fact.where(F.col("COUNTRY") == "INDIA")
    return _totals_with_orders(india, ["STATE", "CITY"])


def usa_distinct_lines(raw_usa: DataFrame) -> DataFrame:
    """USA lines with re-delivered copies (same line under a new row id) counted once."""
    return raw_usa.drop("ROW_ID", "INSERT_DTS").distinct()


def usa_region_state_sales(raw_usa: DataFrame) -> DataFrame:
    """USA sales, profit, customers and orders per region and state."""
    return usa_distinct_lines(raw_usa).groupBy("REGION", "STATE").agg(
        F.sum("SALES").alias("TOTAL_SALES"),
        F.sum("PROFIT").alias("TOTAL_PROFIT"),
        F.countDistinct("CUSTOMER_ID").alias("CUSTOMERS"),
        F.countDistinct("ORDER_ID").alias("ORDERS"),
    )


def india_target_attainment_by_quarter(fact: DataFrame, targets: DataFrame) -> DataFrame:
    """India sales against the summed monthly targets per calendar quarter and category."""
    india = fact.where(F.col("COUNTRY") == "INDIA").withColumns({
        "YEAR": F.year("ORDER_DATE").cast("int"), "QUARTER": F.quarter("ORDER_DATE").cast("int")})
    actual = india.groupBy("YEAR", "QUARTER", "CATEGORY").agg(
        F.sum("SALES_AMOUNT").alias("ACTUAL_SALES"))
    target = (targets.where(F.col("TARGET_DATE").isNotNull())
              .withColumn("QUARTER", F.quarter("TARGET_DATE").cast("int"))
              .groupBy("YEAR", "QUARTER", "CATEGORY")
              .agg(F.sum("TARGET_AMOUNT").alias("TARGET_AMOUNT"), F.count(F.lit(1)).alias("__rows")))
    joined = actual.join(target, ["YEAR", "QUARTER", "CATEGORY"], "left")
    return joined.select(
        "YEAR", "QUARTER", "CATEGORY", "ACTUAL_SALES",
        F.col("TARGET_AMOUNT").cast(schemas.WHOLE).alias("TARGET_AMOUNT"),
        _ratio("ACTUAL_SALES", "TARGET_AMOUNT").alias("ATTAINMENT"),
    )


def month_over_month_growth(trend: DataFrame) -> DataFrame:
    """Each country's monthly sales against the immediately preceding calendar month."""
    months = (trend.where(F.col("YEAR").isNotNull())
              .select("COUNTRY", "YEAR", "MONTH", "TOTAL_SALES")
              .withColumn("__idx", F.col("YEAR") * 12 + F.col("MONTH") - 1))
    prev = months.select(F.col("COUNTRY"), (F.col("__idx") + 1).alias("__idx"),
                         F.col("TOTAL_SALES").alias("PREV_SALES"))
    joined = null_safe_join(months, prev, ["COUNTRY", "__idx"], "left")
    return joined.select(
        "COUNTRY", "YEAR", "MONTH", "TOTAL_SALES", "PREV_SALES",
        _ratio(F.col("TOTAL_SALES") - F.col("PREV_SALES"), F.col("PREV_SALES")).alias("GROWTH"),
    )


def running_year_to_date_sales(trend: DataFrame) -> DataFrame:
    """Per country, sales summed from January to each month of the same year."""
    w = Window.partitionBy("COUNTRY", "YEAR").orderBy("MONTH").rowsBetween(
        Window.unboundedPreceding, 0)
    return (trend.where(F.col("YEAR").isNotNull())
            .select("COUNTRY", "YEAR", "MONTH", "TOTAL_SALES",
                    F.sum("TOTAL_SALES").over(w).alias("YTD_SALES")))


def category_share_of_country(std: DataFrame) -> DataFrame:
    """Each category's share of its country's total sales."""
    cat = std.groupBy("COUNTRY", "CATEGORY").agg(F.sum("SALES_AMOUNT").alias("TOTAL_SALES"))
    country = std.groupBy("COUNTRY").agg(F.sum("SALES_AMOUNT").alias("COUNTRY_SALES"))
    joined = null_safe_join(cat, country, ["COUNTRY"], "inner")
    return joined.select("COUNTRY", "CATEGORY", "TOTAL_SALES", "COUNTRY_SALES",
                         _ratio("TOTAL_SALES", "COUNTRY_SALES").alias("SHARE"))


def product_sales_pareto(ranked: DataFrame, core_share: float = 0.8) -> DataFrame:
    """Cumulative sales share down each country's product ranking, flagging the core products.

    A product is core while the share reached before it is below
    ``core_share``, so the core products together make the first 80 percent.
    """
    cum = running_sum_in_group(ranked, ["COUNTRY"], "PRODUCT_RANK", "TOTAL_SALES", "CUM_SALES")
    totals = ranked.groupBy("COUNTRY").agg(
        F.sum(F.coalesce(F.col("TOTAL_SALES"), F.lit(0))).alias("__total"))
    joined = null_safe_join(cum, totals, ["COUNTRY"], "inner")
    share = _ratio("CUM_SALES", "__total")
    prev_share = _ratio(F.col("CUM_SALES") - F.coalesce(F.col("TOTAL_SALES"), F.lit(0)), F.col("__total"))
    core = F.when(F.col("PRODUCT_RANK") == 1, F.lit(True)).otherwise(
        F.coalesce(prev_share < core_share, F.lit(False)))
    return joined.select(
        "COUNTRY", "PRODUCT_RANK", "PRODUCT_ID", "PRODUCT_NAME", "TOTAL_SALES",
        F.col("CUM_SALES").cast(schemas.WHOLE).alias("CUM_SALES"),
        share.alias("CUM_SHARE"), core.alias("CORE"),
    )


def country_spelling_audit(fact: DataFrame, mapping: dict = COUNTRY_RECODING) -> DataFrame:
    """Every country spelling of the fact with its reporting name and line count."""
    counts = fact.groupBy(F.col("COUNTRY").alias("SOURCE_COUNTRY")).agg(
        F.count(F.lit(1)).alias("LINES"))
    reporting = map_values("SOURCE_COUNTRY", mapping)
    return counts.select(
        "SOURCE_COUNTRY", reporting.alias("REPORTING_COUNTRY"), "LINES",
        F.coalesce(reporting != F.col("SOURCE_COUNTRY"), F.lit(False)).alias("MAPPED"),
    )


def product_name_conflicts(fact: DataFrame) -> DataFrame:
    """Product ids sold under two or more names, with their name and line counts."""
    per_name = (fact.where(F.col("PRODUCT_ID").isNotNull())
                .groupBy("PRODUCT_ID", "PRODUCT_NAME").agg(F.count(F.lit(1)).alias("__n")))
    return (per_name.groupBy("PRODUCT_ID")
            .agg(F.count("PRODUCT_NAME").alias("NAME_COUNT"), F.sum("__n").alias("LINES"))
            .where(F.col("NAME_COUNT") >= 2)
            .select("PRODUCT_ID", "NAME_COUNT", F.col("LINES").cast("bigint").alias("LINES")))


def india_city_state_conflicts(orders_feed: DataFrame) -> DataFrame:
    """City names recorded under two or more states (states compared without outer blanks)."""
    rows = orders_feed.where(F.col("city").isNotNull() & F.col("state").isNotNull())
    per_state = rows.groupBy(F.col("city").alias("CITY"), F.trim("state").alias("__state")).agg(
        F.count(F.lit(1)).alias("__n"))
    return (per_state.groupBy("CITY")
            .agg(F.count(F.lit(1)).alias("STATE_COUNT"), F.sum("__n").alias("ORDER_ROWS"))
            .where(F.col("STATE_COUNT") >= 2)
            .select("CITY", "STATE_COUNT", F.col("ORDER_ROWS").cast("bigint").alias("ORDER_ROWS")))


def targets_without_sales(targets: DataFrame, actuals: DataFrame) -> DataFrame:
    """Target rows whose month and category have no sales; NULL keys never match."""
    keys = actuals.select("YEAR", "MONTH", "CATEGORY").distinct()
    return (targets.join(keys, ["YEAR", "MONTH", "CATEGORY"], "left_anti")
            .select("ORDER_MONTH", "CATEGORY", "TARGET_AMOUNT"))


def duplicate_target_keys(targets_feed: DataFrame) -> DataFrame:
    """Month and category keys carried by more than one target row."""
    return (targets_feed.groupBy(F.col("order_month").alias("ORDER_MONTH"),
                                 F.col("category").alias("CATEGORY"))
            .agg(F.count(F.lit(1)).alias("TARGET_ROWS"),
                 F.countDistinct("target").alias("DISTINCT_TARGETS"))
            .where(F.col("TARGET_ROWS") >= 2))


def usa_ship_lead_time(usa_feed: DataFrame) -> DataFrame:
    """Days from order to shipment per ship mode."""
    lines = (usa_feed.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
             .withColumn("__days", F.datediff("ship_date", "order_date")))
    return lines.groupBy(F.col("ship_mode").alias("SHIP_MODE")).agg(
        F.count(F.lit(1)).alias("LINES"),
        F.countDistinct("order_id").alias("ORDERS"),
        F.avg("__days").cast("double").alias("AVG_DAYS"),
        F.max("__days").cast("int").alias("MAX_DAYS"),
        F.count(F.when(F.col("__days") == 0, 1)).alias("SAME_DAY_LINES"),
    )


def usa_discount_impact(usa_feed: DataFrame) -> DataFrame:
    """USA sales and profit at cent precision per category and discount level."""
    lines = usa_feed.select(
        F.col("category").alias("CATEGORY"),
        try_parse_number(strip_separators("discount"), 2).alias("DISCOUNT"),
        try_parse_number(strip_separators("sales"), 2).alias("__sales"),
        try_parse_number(strip_separators("profit"), 2).alias("__profit"),
    )
    agg = lines.groupBy("CATEGORY", "DISCOUNT").agg(
        F.count(F.lit(1)).alias("LINES"),
        F.sum("__sales").cast(schemas.CENTS).alias("TOTAL_SALES"),
        F.sum("__profit").cast(schemas.CENTS).alias("TOTAL_PROFIT"),
    )
    return agg.withColumn("MARGIN", _ratio("TOTAL_PROFIT", "TOTAL_SALES"))


def usa_customer_ranking(raw_usa: DataFrame) -> DataFrame:
    """USA customers ranked by total sales (NULL totals last, ties by customer id)."""
    per_customer = (usa_distinct_lines(raw_usa).where(F.col("CUSTOMER_ID").isNotNull())
                    .groupBy("CUSTOMER_ID").agg(
                        F.countDistinct("ORDER_ID").alias("ORDERS"),
                        F.sum("SALES").alias("TOTAL_SALES"),
                        F.sum("PROFIT").alias("TOTAL_PROFIT"),
                        F.min("ORDER_DATE").alias("FIRST_ORDER"),
                        F.max("ORDER_DATE").alias("LAST_ORDER")))
    order = [F.col("TOTAL_SALES").desc_nulls_last(), F.col("CUSTOMER_ID").asc()]
    return rank_in_group(per_customer, [], order, "CUSTOMER_RANK")


def fact_duplicate_lines(all_lines: DataFrame) -> DataFrame:
    """Distinct fact lines that occur two or more times, with their number of copies."""
    return (all_lines.groupBy(*schemas.FACT_COLUMNS).agg(F.count(F.lit(1)).alias("COPIES"))
            .where(F.col("COPIES") >= 2))


def mart_totals_consistency(sales: DataFrame, category: DataFrame, monthly: DataFrame,
                            products: DataFrame) -> DataFrame:
    """Check that the marts agree on every country's sales and quantity totals."""
    def per_country(df, sales_name, qty_name):
        return df.groupBy("COUNTRY").agg(F.sum("TOTAL_SALES").alias(sales_name),
                                         F.sum("TOTAL_QUANTITY").alias(qty_name))
    base = sales.select("COUNTRY", F.col("TOTAL_SALES").alias("BY_COUNTRY"),
                        F.col("TOTAL_QUANTITY").alias("__q0"))
    joined = base
    for df, s, q in [(category, "BY_CATEGORY", "__q1"), (monthly, "BY_MONTH", "__q2"),
                     (products, "BY_PRODUCT", "__q3")]:
        joined = null_safe_join(joined, per_country(df, s, q), ["COUNTRY"], "left")

    def agree(cols):
        return F.coalesce(
            F.col(cols[0]).eqNullSafe(F.col(cols[1])) & F.col(cols[0]).eqNullSafe(F.col(cols[2]))
            & F.col(cols[0]).eqNullSafe(F.col(cols[3])), F.lit(False))
    return joined.select(
        "COUNTRY",
        *[F.col(c).cast(schemas.WHOLE).alias(c)
          for c in ["BY_COUNTRY", "BY_CATEGORY", "BY_MONTH", "BY_PRODUCT"]],
        agree(["BY_COUNTRY", "BY_CATEGORY", "BY_MONTH", "BY_PRODUCT"]).alias("SALES_AGREES"),
        agree(["__q0", "__q1", "__q2", "__q3"]).alias("QUANTITY_AGREES"),
    )


def top_products_ranked(std: DataFrame) -> DataFrame:
    """Product totals ranked within country (the mart's ranking, without the stamp)."""
    return rank_in_group(product_totals(std), ["COUNTRY"], product_order(), "PRODUCT_RANK")



def sales_cube(std: DataFrame) -> DataFrame:
    """Lines, totals and an estimate of distinct orders for every subset of year, country and category.

    BY_YEAR, BY_COUNTRY and BY_CATEGORY tell what a row is grouped by, as NULL is
    a value of these columns too.  Lines are read once, for the finest level;
    the others add up its totals and merge its sketches, which count up to some
    16,000 orders exactly and are within 5% beyond that.
    """
    levels = ["YEAR", "COUNTRY", "CATEGORY"]
    finest = std.groupBy(F.year("ORDER_DATE").alias("YEAR"), "COUNTRY", "CATEGORY").agg(
        F.count(F.lit(1)).alias("LINES"), *[F.sum(c).alias(t) for t, c in TOTALS.items()],
        F.theta_sketch_agg("ORDER_ID", _SKETCH_SIZE).alias("orders"))
    flags = [(F.grouping(c) == 0).alias(f"BY_{c}") for c in levels]
    cube = finest.cube(*levels).agg(
        *flags, F.sum("LINES").alias("LINES"), *[F.sum(t).cast(schemas.WHOLE).alias(t) for t in TOTALS],
        F.theta_sketch_estimate(F.theta_union_agg("orders", _SKETCH_SIZE)).alias("APPROX_ORDERS"))
    # Without any line, the grand total would still have a row.
    return cube.where("LINES > 0").select(*[f"BY_{c}" for c in levels], *levels, "LINES", *TOTALS, "APPROX_ORDERS")
