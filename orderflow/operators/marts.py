"""Curated layer: the reporting marts over the fact table."""

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql import types as T

from orderflow import schemas
from orderflow.functions.parsing import parse_month_label, target_variance, year_month
from orderflow.operators.ranking import rank_in_group
from orderflow.operators.relational import (
    derive_columns, filter_equals, grouped_totals, join_left_multikey, map_values, stamp_load_time,
)

# Country spellings recoded to reporting names (exact, case-sensitive matches).
COUNTRY_RECODING = {
    "USA": "United States",
    "EIRE": "Ireland",
    "Unspecified": "Unknown",
    "European Community": "Europe",
}

TOTALS = {"TOTAL_SALES": "SALES_AMOUNT", "TOTAL_QUANTITY": "QUANTITY", "TOTAL_PROFIT": "PROFIT"}


def standardize_countries(fact: DataFrame, mapping: dict = COUNTRY_RECODING) -> DataFrame:
    """The fact's twelve data columns with COUNTRY recoded to reporting names."""
    return fact.select(*[map_values("COUNTRY", mapping).alias("COUNTRY") if c == "COUNTRY"
                         else F.col(c) for c in schemas.FACT_COLUMNS])


def sales_grain(std: DataFrame) -> DataFrame:
    """Fact lines summed to the finest grain any mart reports on.

    One row per order month (as its first day), reporting country, category,
    product id and product name, with SALES_AMOUNT, QUANTITY and PROFIT summed
    (NULL when every value is NULL).  Every mart of this module gives the same
    result over this grain as over the lines, since sums of partial sums are
    exact, and the grain is bounded by products x months x countries rather
    than by lines.
    """
    month = F.trunc(F.col("ORDER_DATE").cast("date"), "month").cast("timestamp_ntz")
    return std.groupBy(month.alias("ORDER_DATE"), "COUNTRY", "CATEGORY", "PRODUCT_ID",
                       "PRODUCT_NAME").agg(*[F.sum(c).alias(c) for c in
                                             ["SALES_AMOUNT", "QUANTITY", "PROFIT"]])


def sales_by_country(std: DataFrame, run_ts=None) -> DataFrame:
    """Total sales, quantity and profit per reporting country; a NULL-only sum stays NULL."""
    return stamp_load_time(grouped_totals(std, ["COUNTRY"], TOTALS), run_ts)


def profit_margin(profit, sales) -> F.Column:
    """Total profit over total sales at six decimals; 0 when sales are zero or NULL."""
    ratio = (F.col(profit) / F.col(sales)).cast(schemas.RATIO)
    return F.when(F.col(sales) != 0, ratio).otherwise(F.lit(0).cast(schemas.RATIO))


def category_performance(std: DataFrame, run_ts=None) -> DataFrame:
    """Totals per country and category with the profit margin (a ratio, not a percentage)."""
    totals = grouped_totals(std, ["COUNTRY", "CATEGORY"], TOTALS)
    return stamp_load_time(
        totals.withColumn("PROFIT_MARGIN", profit_margin("TOTAL_PROFIT", "TOTAL_SALES")), run_ts)


def with_year_month(df: DataFrame, column: str = "ORDER_DATE") -> DataFrame:
    year, month = year_month(column)
    return derive_columns(df, {"YEAR": year, "MONTH": month})


def monthly_sales_trend(std: DataFrame, run_ts=None) -> DataFrame:
    """Totals per calendar year, month and country; months without sales are absent."""
    totals = grouped_totals(with_year_month(std), ["YEAR", "MONTH", "COUNTRY"], TOTALS)
    return stamp_load_time(totals, run_ts)


def parse_target_months(raw_targets: DataFrame, century_start: int = 1970) -> DataFrame:
    """Targets with their month label turned into TARGET_DATE, YEAR and MONTH."""
    date = parse_month_label("ORDER_MONTH", century_start)
    year, month = year_month(date)
    return raw_targets.select("ORDER_MONTH", "CATEGORY", "TARGET_AMOUNT",
                              date.alias("TARGET_DATE"), year.alias("YEAR"), month.alias("MONTH"))


def country_monthly_actuals(std: DataFrame, country: str = "INDIA") -> DataFrame:
    """One country's sales per year, month and category (NULL category a group)."""
    lines = filter_equals(std, "COUNTRY", country)
    return grouped_totals(with_year_month(lines), ["YEAR", "MONTH", "CATEGORY"],
                          {"ACTUAL_SALES": "SALES_AMOUNT"})


def sales_vs_target(std: DataFrame, targets: DataFrame, country: str = "INDIA",
                    run_ts=None) -> DataFrame:
    """Monthly sales per category against target, with variance = actual - target.

    Aggregates first and joins after, so the join sees one row per month and
    category instead of every order line.  Actuals are the left side: a target
    without sales disappears, and a repeated target repeats the actual row.
    """
    actuals = country_monthly_actuals(std, country)
    target_rows = targets.select("YEAR", "MONTH", "CATEGORY", "TARGET_AMOUNT")
    joined = join_left_multikey(actuals, target_rows, ["YEAR", "MONTH", "CATEGORY"])
    return stamp_load_time(joined.select(
        "YEAR", "MONTH", "CATEGORY", "ACTUAL_SALES",
        F.col("TARGET_AMOUNT").cast(schemas.WHOLE).alias("TARGET_AMOUNT"),
        target_variance("ACTUAL_SALES", "TARGET_AMOUNT").alias("VARIANCE"),
    ), run_ts)


def product_order():
    """Ranking order of products: sales descending with NULL first, then id and name ascending, NULLs last."""
    return [
        F.col("TOTAL_SALES").desc_nulls_first(),
        F.col("PRODUCT_ID").asc_nulls_last(),
        F.col("PRODUCT_NAME").asc_nulls_last(),
    ]


def product_totals(std: DataFrame) -> DataFrame:
    """Totals per country, product id and product name (an id with two names is two products)."""
    return grouped_totals(std, ["COUNTRY", "PRODUCT_ID", "PRODUCT_NAME"], TOTALS)


def top_products_by_revenue(std: DataFrame, top_n: int | None = None, run_ts=None) -> DataFrame:
    """Every product ranked within its country by total sales (NULL totals first).

    Ties go to the product id, then the name, ascending with NULLs last, so
    ranks are 1..n without gaps.  ``top_n`` keeps only the first n per country.
    """
    ranked = rank_in_group(product_totals(std), ["COUNTRY"], product_order(), "PRODUCT_RANK")
    if top_n is not None:
        ranked = ranked.where(F.col("PRODUCT_RANK") <= top_n)
    cols = ["COUNTRY", "PRODUCT_ID", "PRODUCT_NAME", "TOTAL_SALES", "TOTAL_QUANTITY",
            "TOTAL_PROFIT", "PRODUCT_RANK"]
    return stamp_load_time(ranked.select(*cols), run_ts)


def top_n_products(std: DataFrame, n: int, run_ts=None) -> DataFrame:
    """The n best-selling products of each country, cut before ranking rows are gathered.

    Each country's products are first cut to the top ``n`` with a window
    group limit (Spark keeps at most n rows per group and task before the
    shuffle), then ranked.
    """
    totals = product_totals(std)
    w = Window.partitionBy("COUNTRY").orderBy(*product_order())
    ranked = totals.withColumn("PRODUCT_RANK", F.row_number().over(w).cast(T.IntegerType()))
    cols = ["COUNTRY", "PRODUCT_ID", "PRODUCT_NAME", "TOTAL_SALES", "TOTAL_QUANTITY",
            "TOTAL_PROFIT", "PRODUCT_RANK"]
    return stamp_load_time(ranked.where(F.col("PRODUCT_RANK") <= n).select(*cols), run_ts)
