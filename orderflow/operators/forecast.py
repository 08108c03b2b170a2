"""Monthly sales forecast per reporting country.

Every country's months are fitted by a least-squares line plus, with two or
more years of history, the mean deviation of each calendar month.  There is a
row for each country and month, so the calendar bounds what one fit reads.
"""

from pyspark.sql import DataFrame, functions as F

from orderflow.operators.relational import null_safe_join


def monthly_sales_forecast(trend: DataFrame, horizon: int = 3) -> DataFrame:
    """Sales forecast for the ``horizon`` months after the last month in which any country had sales.

    A country's history begins with its first month; months without sales
    count as zero, up to that same last month.
    """
    sales = (trend.where(F.col("YEAR").isNotNull() & F.col("TOTAL_SALES").isNotNull())
             .select("COUNTRY", (F.col("YEAR") * 12 + F.col("MONTH") - 1).alias("__month"),
                     F.col("TOTAL_SALES").cast("double").alias("__sales")))
    last = sales.agg(F.max("__month")).scalar()
    months = sales.groupBy("COUNTRY").agg(F.min("__month").alias("__first")).select(
        "COUNTRY", F.explode(F.sequence("__first", last)).alias("__month"), F.lit(0.0).alias("__sales"))
    series = sales.unionByName(months).groupBy("COUNTRY", "__month").agg(F.sum("__sales").alias("__sales"))
    fits = series.groupBy("COUNTRY").agg(
        F.count(F.lit(1)).cast("int").alias("HISTORY_MONTHS"),
        F.coalesce(F.regr_slope("__sales", "__month"), F.lit(0.0)).alias("__slope"),
        F.coalesce(F.regr_intercept("__sales", "__month"), F.avg("__sales")).alias("__start"))
    line = F.col("__start") + F.col("__slope") * F.col("__month")
    seasons = null_safe_join(series, fits, ["COUNTRY"]).groupBy("COUNTRY", (F.col("__month") % 12).alias("__season")).agg(
        F.avg(F.col("__sales") - line).alias("__deviation"))
    ahead = fits.withColumn("__month", F.explode(F.sequence(last + 1, last + horizon))).withColumn(
        "__season", F.col("__month") % 12)
    seasonal = F.col("HISTORY_MONTHS") >= 24
    return null_safe_join(ahead, seasons, ["COUNTRY", "__season"], "left").select(
        "COUNTRY", F.floor(F.col("__month") / 12).cast("int").alias("YEAR"),
        (F.col("__month") % 12 + 1).cast("int").alias("MONTH"),
        (line + F.when(seasonal, F.coalesce("__deviation", F.lit(0.0))).otherwise(0.0)).alias("FORECAST_SALES"),
        "HISTORY_MONTHS",
        F.when(seasonal, "linear trend + monthly seasonality").otherwise("linear trend").alias("METHOD"))
