"""Product recommendations learned from what all customers buy.

Purchases are implicit feedback: buying a product often is a stronger sign, and
not buying it says little.  Alternating least squares turns both customers and
products into short vectors whose products rank what a customer may want.
"""

import math
from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window, functions as F

from orderflow.operators.ranking import rank_in_group
from orderflow.session import checkpointed

#: Purchases in one block of the factorisation.
BLOCK_PURCHASES = 500_000


def purchases(lines: DataFrame) -> DataFrame:
    """``(CUSTOMER_ID, PRODUCT_ID, TIMES)``: on how many invoices a customer bought a product, returns left out."""
    return (lines.where("not IS_RETURN and CUSTOMER_ID is not null and PRODUCT_ID is not null")
            .groupBy("CUSTOMER_ID", "PRODUCT_ID").agg(F.countDistinct(F.coalesce("ORDER_ID", F.lit(""))).alias("TIMES")))


def _numbered(bought: DataFrame, column: str, number: str) -> DataFrame:
    """The different values of a column with numbers from 1, as the factorisation needs them."""
    return rank_in_group(bought.select(column).distinct(), [], [F.col(column).asc()], number)


def recommend_products(bought: DataFrame, count: int = 10, factors: int = 8, rounds: int = 10,
                       weight: float = 1.0, smoothing: float = 1.0, seed: int = 1) -> DataFrame:
    """``(CUSTOMER_ID, RANK, PRODUCT_ID, SCORE)``: the ``count`` best products that each customer has not bought.

    ``bought`` is the result of :func:`purchases`.  Strong ``smoothing`` keeps to
    what most customers buy where the purchases show no tastes beyond that.  Equal scores are ranked by
    product id.  A customer who has bought nearly everything gets fewer.

    Vectors of customers and products are multiplied in blocks that keep only
    the best products for each customer.  To have ``count`` left after a customer's own
    products are taken out, as many more are asked for; customers are grouped
    by that number, so that a few with very many products don't lengthen
    everyone's list.  Every block of customers meets every block of products in a
    task of its own, so there are as many blocks as the purchases need, whatever the
    number of shuffle partitions.
    """
    customers = checkpointed(_numbered(bought, "CUSTOMER_ID", "customer"))
    products = checkpointed(_numbered(bought, "PRODUCT_ID", "product"))
    rated = checkpointed(bought.join(customers, "CUSTOMER_ID").join(products, "PRODUCT_ID").select(
        "customer", "product", F.log1p("TIMES").cast("float").alias("rating")))
    blocks = 1 + rated.count() // BLOCK_PURCHASES
    model = ALS(userCol="customer", itemCol="product", ratingCol="rating", implicitPrefs=True, rank=factors, maxIter=rounds,
                alpha=weight, regParam=smoothing, seed=seed, numUserBlocks=blocks, numItemBlocks=blocks).fit(rated)

    owned = rated.groupBy("customer").agg(F.count(F.lit(1)).alias("n"))
    most = owned.agg(F.max("n")).first()[0] or 0
    lists = []
    for level in range(1, 2 + math.ceil(math.log(most + 1, 8))):
        some = owned.where((F.col("n") >= 8 ** (level - 1)) & (F.col("n") < 8 ** level))
        lists.append(model.recommendForUserSubset(some, count + min(8 ** level - 1, most)))
    listed = reduce(DataFrame.union, lists).select("customer", F.inline("recommendations"))
    fresh = listed.join(rated, ["customer", "product"], "left_anti").select("customer", "product", F.col("rating").alias("SCORE"))
    named = fresh.join(products, "product")
    order = Window.partitionBy("customer").orderBy(F.desc("SCORE"), "PRODUCT_ID")
    best = named.withColumn("RANK", F.row_number().over(order)).where(F.col("RANK") <= count)
    return best.join(customers, "customer").select("CUSTOMER_ID", "RANK", "PRODUCT_ID", F.col("SCORE").cast("double").alias("SCORE"))


def hit_rate(recommended: DataFrame, held_out: DataFrame) -> float:
    """Share of held-out ``(CUSTOMER_ID, PRODUCT_ID)`` rows whose customer was recommended that product."""
    hits = held_out.join(recommended.select("CUSTOMER_ID", "PRODUCT_ID", F.lit(1).alias("hit")), ["CUSTOMER_ID", "PRODUCT_ID"], "left")
    return hits.agg(F.avg(F.coalesce("hit", F.lit(0)))).first()[0]


def most_popular(bought: DataFrame, count: int = 10) -> DataFrame:
    """The products with most buyers that each customer has not bought, as a yardstick for recommendations.

    Only products that can be among a customer's first are compared: ``count``
    more than the most that anyone has bought.
    """
    most = bought.groupBy("CUSTOMER_ID").count().agg(F.max("count")).first()[0] or 0
    popular = bought.groupBy("PRODUCT_ID").agg(F.count(F.lit(1)).alias("BUYERS")).orderBy(F.desc("BUYERS"), "PRODUCT_ID").limit(most + count)
    open_ones = (bought.select("CUSTOMER_ID").distinct().join(F.broadcast(popular))
                 .join(bought, ["CUSTOMER_ID", "PRODUCT_ID"], "left_anti"))
    order = Window.partitionBy("CUSTOMER_ID").orderBy(F.desc("BUYERS"), "PRODUCT_ID")
    return open_ones.withColumn("RANK", F.row_number().over(order)).where(F.col("RANK") <= count).select("CUSTOMER_ID", "RANK", "PRODUCT_ID")
