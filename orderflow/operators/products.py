"""One master record for each product, whatever names it was sold under."""

from pyspark.sql import DataFrame, functions as F

_CHOSEN = ["PRODUCT_NAME", "CATEGORY", "SUB_CATEGORY"]


def product_master(fact: DataFrame) -> DataFrame:
    """Most frequent name, category and sub-category of each product id, its other names, and its first and last order.

    Each value is chosen on its own from those that aren't NULL; on a tie, the
    first in code-point order counts.  Values are compared exactly.

    Lines are counted by product and value before anything is gathered, so a
    product costs a row for each of its different values, however often it is sold.
    """
    lines = fact.where(F.col("PRODUCT_ID").isNotNull()).groupBy("PRODUCT_ID", *_CHOSEN).agg(
        F.count(F.lit(1)).alias("n"), F.min("ORDER_DATE").alias("first"), F.max("ORDER_DATE").alias("last"))
    kinds = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in _CHOSEN])
    counted = (lines.select("PRODUCT_ID", "n", "first", "last", F.inline(kinds))
               .groupBy("PRODUCT_ID", "kind", "value").agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last")))
    # The least struct is the value on most lines, and of these the first one.
    best = lambda c: F.min(F.when((F.col("kind") == c) & F.col("value").isNotNull(), F.struct(-F.col("n"), "value")))["value"]
    names = F.sort_array(F.collect_list(F.when(F.col("kind") == "PRODUCT_NAME", F.col("value"))))
    chosen = counted.groupBy("PRODUCT_ID").agg(*[best(c).alias(c) for c in _CHOSEN], names.alias("names"),
                                               F.min("first").alias("FIRST_ORDER"), F.max("last").alias("LAST_ORDER"))
    others = F.filter("names", lambda name: name != F.col("PRODUCT_NAME"))
    return chosen.select("PRODUCT_ID", *_CHOSEN, others.alias("OTHER_NAMES"), "FIRST_ORDER", "LAST_ORDER")
