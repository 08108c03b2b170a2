"""Approximate and sampled aggregates for fast previews at any scale.

Distinct counts use mergeable HyperLogLog sketches (Apache DataSketches, as
built into Spark), quantiles Spark's ``percentile_approx``; both aggregate
partially in every task, so a hot country costs one small sketch per task.
"""

from pyspark.sql import DataFrame, functions as F

from orderflow import schemas
from orderflow.operators.relational import null_safe_join


def approx_distinct(df: DataFrame, group_cols, value_col: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL values of ``value_col`` per group, and the rows holding one.

    Every group of ``df`` gets a row, with 0 where no row holds a value.
    """
    return (df.groupBy(*group_cols)
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value_col, lg_config_k)),
                            F.lit(0)).cast("bigint").alias("APPROX_CUSTOMERS"),
                 F.count(value_col).alias("LINES")))


def order_value_quantiles(std: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per reporting country.

    Rank error is at most n / accuracy per country.
    """
    orders = (std.where(F.col("ORDER_ID").isNotNull())
              .groupBy("COUNTRY", "ORDER_ID").agg(F.sum("SALES_AMOUNT").alias("__value"))
              .where(F.col("__value").isNotNull()))
    q = F.percentile_approx("__value", [0.5, 0.9, 0.99], accuracy)
    agg = orders.groupBy("COUNTRY").agg(F.count(F.lit(1)).alias("ORDERS"), q.alias("__q"))
    return agg.select("COUNTRY", "ORDERS",
                      *[F.col("__q")[i].cast(schemas.WHOLE).alias(n)
                        for i, n in enumerate(["P50", "P90", "P99"])])


def heavy_hitter_products(std: DataFrame, share: float = 0.01) -> DataFrame:
    """Products carrying at least ``share`` of their country's lines with a product id.

    Counts come from a partial-then-final aggregate per (country, product),
    which is as cheap as a sketch here and exact.
    """
    per_product = (std.where(F.col("PRODUCT_ID").isNotNull())
                   .groupBy("COUNTRY", "PRODUCT_ID").agg(F.count(F.lit(1)).alias("APPROX_LINES")))
    per_country = per_product.groupBy("COUNTRY").agg(F.sum("APPROX_LINES").alias("__n"))
    return (null_safe_join(per_product, per_country, ["COUNTRY"])
            .where(F.col("APPROX_LINES") >= F.lit(share) * F.col("__n"))
            .select("COUNTRY", "PRODUCT_ID", "APPROX_LINES"))


def sample_lines(lines: DataFrame, fraction: float = 0.1) -> DataFrame:
    """About ``fraction`` of the different fact lines, chosen by a hash of their data columns.

    Repeats share the hash, so they are dropped from the sample alone instead
    of from all lines.
    """
    place = F.pmod(F.xxhash64(*schemas.FACT_COLUMNS), F.lit(1_000_000))
    return lines.where(place < round(fraction * 1_000_000)).dropDuplicates(schemas.FACT_COLUMNS)


def sampled_country_totals(sample: DataFrame, countries: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Sales of each of ``countries``, estimated from a ``sample`` of fact lines, with standard errors.

    Estimates scale sample sums by 1/fraction (Horvitz-Thompson); the standard
    error of the sales estimate is sqrt((1 - f) * sum(x^2)) / f over the sample.
    A country without sampled lines has estimates of 0.
    """
    x = F.col("SALES_AMOUNT").cast("double")
    totals = sample.groupBy("COUNTRY").agg(
        F.count(F.lit(1)).alias("SAMPLED_LINES"),
        (F.count(F.lit(1)) / F.lit(fraction)).alias("EST_LINES"),
        (F.sum(x) / F.lit(fraction)).alias("EST_TOTAL_SALES"),
        (F.sqrt(F.lit(1 - fraction) * F.sum(x * x)) / F.lit(fraction)).alias("EST_SALES_STDERR"),
    )
    every = null_safe_join(countries.select("COUNTRY").distinct(), totals, ["COUNTRY"], "left")
    return every.select("COUNTRY", *[F.coalesce(c, F.lit(0).cast(totals.schema[c].dataType)).alias(c) for c in totals.columns[1:]],
                        F.lit(fraction).alias("SAMPLE_FRACTION"))
