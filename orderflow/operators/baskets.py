"""Market-basket analysis of UK invoices: frequent product sets and association rules.

Baskets are the distinct products of each non-return invoice.  Frequent sets
are mined with Spark ML's parallel FP-growth, which splits the work by item
into conditional databases rather than enumerating product pairs per
invoice; rules are then derived from the frequent sets with joins.
"""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, functions as F

from orderflow.session import checkpointed


def baskets(conformed_uk: DataFrame) -> DataFrame:
    """One row per non-return invoice: ORDER_ID and ITEMS, its distinct non-NULL products."""
    invoices = conformed_uk.where(F.col("ORDER_ID").isNotNull() & ~F.col("ORDER_ID").startswith("C"))
    return invoices.groupBy("ORDER_ID").agg(F.array_sort(F.collect_set("PRODUCT_ID")).alias("ITEMS"))


def frequent_itemsets(basket_df: DataFrame, min_count) -> tuple:
    """All product sets contained in at least ``min_count(N)`` baskets, with N.

    ``min_count`` maps the number of baskets N to the integer threshold.
    Returns ``(itemsets, N)`` where itemsets has ITEMS (ascending), SIZE and
    INVOICES.
    """
    sizes = basket_df.agg(F.count(F.lit(1)).alias("n"),
                          F.count(F.when(F.size("ITEMS") > 0, 1)).alias("mined")).first()
    n_baskets, n_mined = sizes["n"], sizes["mined"]
    min_count = min_count(n_baskets)
    non_empty = basket_df.where(F.size("ITEMS") > 0).select("ITEMS")
    if n_mined == 0:
        empty = basket_df.sparkSession.createDataFrame(
            [], "ITEMS array<string>, SIZE int, INVOICES bigint")
        return empty, n_baskets
    # FP-growth keeps sets with count >= ceil(minSupport * n); half a basket below the
    # integer threshold makes that exactly min_count.
    support = max(min_count - 0.5, 0.5) / n_mined
    model = FPGrowth(itemsCol="ITEMS", minSupport=min(support, 1.0)).fit(checkpointed(non_empty))
    sets = (model.freqItemsets
            .where(F.col("freq") >= min_count)
            .select(F.array_sort("items").alias("ITEMS"),
                    F.size("items").cast("int").alias("SIZE"),
                    F.col("freq").cast("bigint").alias("INVOICES")))
    return sets, n_baskets


def frequent_itemsets_uk(basket_df: DataFrame, min_support: float = 0.05) -> DataFrame:
    """Sets bought together on at least ``min_support`` of all baskets, of every size."""
    sets, n = frequent_itemsets(basket_df, lambda n: max(1, math.ceil(min_support * n - 1e-9)))
    return sets.withColumn("SUPPORT", (F.col("INVOICES") / F.lit(n)).cast("double"))


def basket_product_pairs(basket_df: DataFrame, min_share: float = 0.005,
                         min_baskets: int = 2) -> DataFrame:
    """Product pairs bought together on at least max(2, ceil(0.5% of invoices)) invoices.

    Only products that are frequent alone can be in a frequent pair, so the
    others leave the baskets before pairs are formed.
    """
    basket_df = checkpointed(basket_df.select("ORDER_ID", "ITEMS"))
    n = basket_df.count()
    least = max(min_baskets, math.ceil(min_share * n - 1e-9))
    items = basket_df.select("ORDER_ID", F.explode("ITEMS").alias("ITEM"))
    frequent = items.groupBy("ITEM").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).select("ITEM")
    kept = items.join(frequent, "ITEM").groupBy("ORDER_ID").agg(F.array_sort(F.collect_set("ITEM")).alias("ITEMS"))
    first = kept.select("ITEMS", F.posexplode("ITEMS").alias("place", "PRODUCT_A"))
    pairs = first.select("PRODUCT_A", F.explode(F.expr("slice(ITEMS, place + 2, size(ITEMS))")).alias("PRODUCT_B"))
    return (pairs.groupBy("PRODUCT_A", "PRODUCT_B").agg(F.count(F.lit(1)).alias("INVOICES"))
            .where(F.col("INVOICES") >= least)
            .withColumn("SUPPORT", (F.col("INVOICES") / F.lit(n)).cast("double")))


def association_rules(itemsets: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Rules X -> y from frequent sets S = X + {y}, with confidence and lift.

    Every subset of a frequent set is frequent, so INVOICES of X and of {y}
    come from the same itemset table by joins on the sorted item arrays.
    """
    itemsets = checkpointed(itemsets)
    candidates = (itemsets.where(F.col("SIZE") >= 2)
                  .select("ITEMS", "INVOICES", "SUPPORT", F.explode("ITEMS").alias("CONSEQUENT"))
                  .withColumn("ANTECEDENT",
                              F.array_sort(F.array_except("ITEMS", F.array("CONSEQUENT")))))
    antecedents = itemsets.select(F.col("ITEMS").alias("ANTECEDENT"),
                                  F.col("INVOICES").alias("__x_invoices"))
    singles = itemsets.where(F.col("SIZE") == 1).select(
        F.col("ITEMS")[0].alias("CONSEQUENT"), F.col("SUPPORT").alias("__y_support"))
    rules = candidates.join(antecedents, "ANTECEDENT").join(singles, "CONSEQUENT")
    confidence = (F.col("INVOICES") / F.col("__x_invoices")).cast("double")
    return (rules.where(F.col("INVOICES") >= F.lit(min_confidence) * F.col("__x_invoices"))
            .select("ANTECEDENT", "CONSEQUENT", "SUPPORT", confidence.alias("CONFIDENCE"),
                    (confidence / F.col("__y_support")).alias("LIFT")))
