"""The five marts kept current as batches of feed rows arrive.

The lines that batches added to the fact are summed once, and the sums are
merged into what is stored; earlier lines are never read again.

Four marts are sums over month, country and category.  Their number of rows is
bounded by the calendar and the catalogue, so each version holds them whole.
Product ranks have no such bound.  Products are stored in blocks, each a
stretch of one country's ranking, with ranks counted inside the block; a small
index lists the blocks in order with their sizes, which gives the rank of a
block's first product.  So only blocks that gain, lose or change a product are
written again, and all products behind them move in the index alone.

Layout under ``root`` (shared storage):

* ``<mart>/version=<n>`` and ``totals/version=<n>``: small tables, whole;
* ``products/version=<n>/block=<m>``: products whose block was made in that version;
* ``index/version=<n>``: every block that is live in that version;
* ``ledger/version=<n>``: the batches in that version, written last as one file.

A version counts once its ledger entry is there, with all five marts at once.
A stop before that leaves the last version as it was, and the next refresh
writes the same folders anew.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from orderflow import schemas
from orderflow.operators import marts
from orderflow.operators.ranking import rank_in_group
from orderflow.operators.relational import null_safe_join
from orderflow.plans.incremental import FactMerger
from orderflow.session import path_exists

SMALL_MARTS = ["sales_by_country", "category_performance", "monthly_sales_trend", "india_sales_vs_target"]
PRODUCT_MART = "top_products_by_revenue"

_MEASURES = ["TOTAL_SALES", "TOTAL_QUANTITY", "TOTAL_PROFIT"]
_PRODUCT = ["COUNTRY", "PRODUCT_ID", "PRODUCT_NAME"]
_TOTALS = ["ORDER_DATE", "COUNTRY", "CATEGORY"]
_LINE_MEASURES = ["SALES_AMOUNT", "QUANTITY", "PROFIT"]


def _fields(names, kind):
    return [T.StructField(n, kind) for n in names]


_PRODUCT_SCHEMA = T.StructType(_fields(_PRODUCT, T.StringType()) + _fields(_MEASURES, schemas.WHOLE) + [
    T.StructField("BLOCK_RANK", T.IntegerType()), T.StructField("version", T.LongType()), T.StructField("block", T.LongType())])
_FIRST = T.StructType([
    T.StructField("has_sales", T.BooleanType()), T.StructField("less_sales", schemas.WHOLE),
    T.StructField("no_id", T.BooleanType()), T.StructField("id", T.StringType()),
    T.StructField("no_name", T.BooleanType()), T.StructField("name", T.StringType())])
_INDEX_SCHEMA = T.StructType([
    T.StructField("made", T.LongType()), T.StructField("block", T.LongType()), T.StructField("COUNTRY", T.StringType()),
    T.StructField("first", _FIRST), T.StructField("n", T.LongType())])


def _place() -> Column:
    """Place of a product in its country's ranking, as a value that sorts like ``marts.product_order``."""
    return F.struct(F.col("TOTAL_SALES").isNotNull().alias("has_sales"), (-F.col("TOTAL_SALES")).cast(schemas.WHOLE).alias("less_sales"),
                    F.col("PRODUCT_ID").isNull().alias("no_id"), F.col("PRODUCT_ID").alias("id"),
                    F.col("PRODUCT_NAME").isNull().alias("no_name"), F.col("PRODUCT_NAME").alias("name"))


class MartKeeper:
    """Keeps the marts under ``root`` level with the fact of ``merger``.

    ``targets`` are the typed targets with their months, and are read anew for
    each version.  A block holds about ``block_rows`` products.
    """

    def __init__(self, merger: FactMerger, root: str, targets: DataFrame, block_rows: int = 100_000):
        self.spark: SparkSession = merger.spark
        self.merger, self.root, self.targets, self.block_rows = merger, root.rstrip("/"), targets, block_rows

    def _read(self, part: str, schema) -> DataFrame:
        """A part with all its versions; without rows where nothing was written yet."""
        if not path_exists(self.spark, f"{self.root}/{part}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{part}")

    def _write(self, df: DataFrame, part: str, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{part}/version={version}")

    def _ledger(self) -> DataFrame:
        return self._read("ledger", "batch bigint, version bigint")

    def version(self) -> int:
        """Number of the current version, 0 before the first."""
        return self._ledger().agg(F.max("version")).first()[0] or 0

    def refresh(self) -> bool:
        """Bring all marts up to the committed batches of the fact; False when they are there already."""
        waiting = [r.batch for r in self.merger.committed().join(self._ledger(), "batch", "left_anti").collect()]
        if not waiting:
            return False
        before = self.version()
        added = marts.sales_grain(marts.standardize_countries(self.merger.lines_of(waiting))).persist()
        self._merge_totals(added, before)
        self._merge_products(added, before)
        added.unpersist()
        entry = self.spark.createDataFrame([(b,) for b in waiting], "batch bigint")
        self._write(entry.coalesce(1), "ledger", before + 1)
        return True

    # --- marts over month, country and category ---------------------------------

    def _merge_totals(self, added: DataFrame, before: int) -> None:
        schema = T.StructType([T.StructField("ORDER_DATE", T.TimestampNTZType()), *_fields(_TOTALS[1:], T.StringType()),
                               *_fields(_LINE_MEASURES, schemas.WHOLE), T.StructField("version", T.LongType())])
        stored = self._read("totals", schema).where(F.col("version") == before).drop("version")
        merged = (stored.unionByName(added.select(*_TOTALS, *_LINE_MEASURES))
                  .groupBy(*_TOTALS).agg(*[F.sum(c).alias(c) for c in _LINE_MEASURES]))
        self._write(merged, "totals", before + 1)
        totals = self._read("totals", schema).where(F.col("version") == before + 1).drop("version")
        frames = [marts.sales_by_country(totals), marts.category_performance(totals), marts.monthly_sales_trend(totals),
                  marts.sales_vs_target(totals, self.targets)]
        for name, df in zip(SMALL_MARTS, frames):
            self._write(df, name, before + 1)

    # --- ranked products ---------------------------------------------------------

    def _live(self, version: int) -> DataFrame:
        """The blocks of a version; ``made`` is the version that wrote them."""
        schema = T.StructType(_INDEX_SCHEMA.fields + [T.StructField("version", T.LongType())])
        return self._read("index", schema).where(F.col("version") == version).drop("version")

    def _products(self, blocks: DataFrame, version: int) -> DataFrame:
        """Products of some blocks that are live in a version, with the columns of ``blocks``.

        Later folders are left out by name, as a refresh may be writing them.
        """
        return self._read("products", _PRODUCT_SCHEMA).where(F.col("version") <= version).join(blocks, ["version", "block"])

    def _merge_products(self, added: DataFrame, before: int) -> None:
        index = self._live(before)
        changes = marts.product_totals(added)
        live = index.select(F.col("made").alias("version"), "block")
        old = null_safe_join(self._products(live, before), changes.select(*_PRODUCT), _PRODUCT).persist()
        changed = (old.select(*_PRODUCT, *_MEASURES).unionByName(changes)
                   .groupBy(*_PRODUCT).agg(*[F.sum(c).alias(c) for c in _MEASURES]))

        # A product belongs to the last block that does not begin behind it, or to its country's first one.
        in_order = Window.partitionBy("COUNTRY").orderBy("first")
        ranges = index.select(F.col("COUNTRY").alias("of"), F.col("made").alias("version"), "block", "first",
                              F.row_number().over(in_order).alias("number"), F.lead("first").over(in_order).alias("next"))
        inside = (F.col("COUNTRY").eqNullSafe(F.col("of")) & ((F.col("number") == 1) | (_place() >= F.col("first")))
                  & (F.col("next").isNull() | (_place() < F.col("next"))))
        placed = changed.join(ranges, inside, "left").select(*_PRODUCT, *_MEASURES, "version", "block").persist()

        touched = (placed.select("version", "block").union(old.select("version", "block"))
                   .where("block is not null").distinct().persist())
        rest = null_safe_join(self._products(touched, before), changes.select(*_PRODUCT), _PRODUCT, "left_anti")
        rows = rest.select(placed.columns).unionByName(placed)
        stretch = ["COUNTRY", "version", "block"]
        ranked = rank_in_group(rows, stretch, marts.product_order(), "RANK")
        sizes = ranked.groupBy(*stretch).agg(F.count(F.lit(1)).alias("size"))
        # A stretch that has outgrown two blocks is cut into even ones.
        pieces = F.when(F.col("size") > 2 * self.block_rows, F.ceil(F.col("size") / self.block_rows)).otherwise(1)
        cut = (null_safe_join(ranked, sizes, stretch).withColumn("pieces", pieces)
               .withColumn("piece", F.expr("(RANK - 1) * pieces div size"))
               .withColumn("BLOCK_RANK", F.expr("cast(RANK - (piece * size + pieces - 1) div pieces as int)")))
        blocks = (cut.groupBy(*stretch, "piece").agg(F.min(_place()).alias("first"), F.count(F.lit(1)).alias("n"))
                  .withColumn("number", F.row_number().over(Window.orderBy(*stretch, "piece")).cast("bigint")).persist())
        numbered = null_safe_join(cut, blocks.select(*stretch, "piece", "number"), [*stretch, "piece"])
        (numbered.select(*_PRODUCT, *_MEASURES, "BLOCK_RANK", F.col("number").alias("block"))
         .repartition("block").write.mode("overwrite").partitionBy("block").parquet(f"{self.root}/products/version={before + 1}"))
        made = blocks.select(F.lit(before + 1).cast("bigint").alias("made"), F.col("number").alias("block"), "COUNTRY", "first", "n")
        kept = index.join(touched.withColumnRenamed("version", "made"), ["made", "block"], "left_anti")
        self._write(kept.select(made.columns).union(made), "index", before + 1)
        for df in (old, placed, touched, blocks):
            df.unpersist()

    # --- reading ------------------------------------------------------------------

    def read(self, mart: str) -> DataFrame:
        """The current version of one of the five marts."""
        version = self.version()
        if mart in SMALL_MARTS:
            return self.spark.read.parquet(f"{self.root}/{mart}/version={version}")
        index = self._live(version)
        earlier = Window.partitionBy("COUNTRY").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
        starts = index.select(F.col("made").alias("version"), "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
        return self._products(starts, version).select(
            *_PRODUCT, *_MEASURES, (F.col("before") + F.col("BLOCK_RANK")).cast("int").alias("PRODUCT_RANK"))

    def all_marts(self) -> DataFrame:
        """The rows of all five marts, each with its name in MART and NULL in columns that it lacks."""
        frames = [self.read(name).drop("INSERT_DTS").withColumn("MART", F.lit(name)) for name in [*SMALL_MARTS, PRODUCT_MART]]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames).select(
            "MART", "COUNTRY", "CATEGORY", "YEAR", "MONTH", "PRODUCT_ID", "PRODUCT_NAME", "PRODUCT_RANK", *_MEASURES,
            "PROFIT_MARGIN", "ACTUAL_SALES", "TARGET_AMOUNT", "VARIANCE")
