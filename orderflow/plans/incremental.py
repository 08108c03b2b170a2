"""Incremental maintenance of the fact table: merge batches of newly arrived feed rows.

Instead of rebuilding the fact from every delivery, each batch is typed,
conformed and merged: a line equal on all twelve data columns to a stored
line is not added again.  India lines may arrive before or after their
header, so typed India headers and lines are kept per batch and every new
header is joined to all lines seen so far (and every new line to all earlier
headers).

Layout under ``root`` (shared storage), one folder per batch in each part:

* ``fact/batch=<id>/ORDER_MONTH=<yyyy-mm>``: lines first stored by that batch,
  with INSERT_DTS, by order month;
* ``india_headers/batch=<id>``, ``india_lines/batch=<id>``: typed India rows;
* ``ledger/batch=<id>``: written last; a batch counts only once it is here.

Looking up which lines of a batch are already stored reads only the order
months the batch touches (partition pruning), and shuffles hashes of lines
instead of the stored fact.

A stop at any point leaves the batch uncommitted; its folders are ignored
by readers and overwritten when the batch is merged again, so a resumed run
neither loses nor duplicates lines, and re-merging a committed batch is a
no-op.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from orderflow import schemas
from orderflow.operators import conform, raw
from orderflow.operators.relational import stamp_load_time, union_feeds
from orderflow.session import path_exists
from orderflow.sources import landing


@dataclass
class FeedBatch:
    """Rows of the four order feeds that arrived together (any may be empty)."""

    batch_id: int
    india_orders: DataFrame
    india_order_details: DataFrame
    usa_orders: DataFrame
    uk_invoice_lines: DataFrame


def without_stored(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """``lines`` without those that equal a row of ``stored`` in all columns of ``stored`` (NULLs equal).

    Hashes are matched first.  A line whose hash is not stored is new; only stored
    rows whose hash a line has are compared with it in full.
    """
    columns = stored.columns
    hashed = lambda df: df.withColumn("__hash", F.xxhash64(*columns))
    lines, stored = hashed(lines), hashed(stored)
    seen = lines.select("__hash").join(stored.select("__hash"), "__hash", "left_semi").distinct()
    same = stored.join(seen, "__hash").select("__hash", F.struct(*columns).alias("__row"))
    # Structs are equal where their fields are, NULL fields too.
    return (lines.withColumn("__row", F.struct(*columns)).join(same, ["__hash", "__row"], "left_anti")
            .drop("__hash", "__row"))


class FactMerger:
    """Merges feed batches into an incrementally maintained fact stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, part: str, batch_id: int | None = None) -> str:
        base = f"{self.root}/{part}"
        return base if batch_id is None else f"{base}/batch={batch_id}"

    def committed(self) -> DataFrame:
        """Ids of committed batches."""
        if not path_exists(self.spark, self._path("ledger")):
            return self.spark.createDataFrame([], "batch bigint")
        # The schema is given, as a stop in the first write leaves the ledger without a file.
        return self.spark.read.schema("batch bigint").parquet(self._path("ledger"))

    def is_committed(self, batch_id: int) -> bool:
        return path_exists(self.spark, f"{self._path('ledger', batch_id)}/_SUCCESS")

    def _committed_part(self, part: str, schema_df: DataFrame, exclude: int,
                        months=None) -> DataFrame:
        if not path_exists(self.spark, self._path(part)):
            return schema_df.limit(0)
        # The schema is given, as a part may hold no file yet: a batch can be without rows of one kind.
        keys = T.StructType([T.StructField("batch", T.LongType()), T.StructField("ORDER_MONTH", T.StringType())])
        fields = schema_df.schema.fields + keys.fields[:2 if part == "fact" else 1]
        stored = self.spark.read.schema(T.StructType(fields)).parquet(self._path(part))
        if months is not None:
            stored = stored.where(F.col("ORDER_MONTH").isin(months) | F.col("ORDER_MONTH").isNull())
        live = stored.join(self.committed(), "batch", "left_semi").where(F.col("batch") != exclude)
        return live.drop("batch", "ORDER_MONTH")

    def _empty_fact(self) -> DataFrame:
        return self.spark.createDataFrame([], schemas.FACT).withColumn(
            "INSERT_DTS", F.lit(None).cast("timestamp"))

    def fact(self) -> DataFrame:
        """The merged fact: twelve data columns and the instant each line was first stored."""
        return self._committed_part("fact", self._empty_fact(), exclude=-1).select(
            *schemas.FACT_COLUMNS, "INSERT_DTS")

    def lines_of(self, batches: list[int]) -> DataFrame:
        """The lines that the given committed batches added to the fact."""
        schema = T.StructType(schemas.FACT.fields + [T.StructField("batch", T.LongType()),
                                                     T.StructField("ORDER_MONTH", T.StringType())])
        stored = self.spark.read.schema(schema).parquet(self._path("fact"))
        return stored.where(F.col("batch").isin(batches)).select(*schemas.FACT_COLUMNS)

    def merge(self, batch: FeedBatch) -> bool:
        """Merge one batch; returns False when it was already committed (nothing changes)."""
        if self.is_committed(batch.batch_id):
            return False
        b = batch.batch_id
        headers = raw.raw_india_orders(landing.land_india_orders(batch.india_orders)).drop("INSERT_DTS")
        lines = raw.raw_india_order_details(
            landing.land_india_order_details(batch.india_order_details)).drop("INSERT_DTS")
        headers.write.mode("overwrite").parquet(self._path("india_headers", b))
        lines.write.mode("overwrite").parquet(self._path("india_lines", b))
        new_headers = self.spark.read.schema(headers.schema).parquet(self._path("india_headers", b))
        new_lines = self.spark.read.schema(lines.schema).parquet(self._path("india_lines", b))
        old_headers = self._committed_part("india_headers", new_headers, exclude=b)
        old_lines = self._committed_part("india_lines", new_lines, exclude=b)

        india = conform.conform_india(new_headers, old_lines.unionByName(new_lines)).unionByName(
            conform.conform_india(old_headers, new_lines))
        usa = conform.conform_usa(raw.raw_usa_sales_order(landing.land_usa_orders(batch.usa_orders)))
        uk = conform.conform_uk(raw.raw_uk_sales_order(landing.land_uk_orders(batch.uk_invoice_lines)))
        candidates = (union_feeds([india, usa, uk])
                      .withColumn("ORDER_MONTH", F.date_format("ORDER_DATE", "yyyy-MM"))).persist()
        # The months of one batch are bounded by the calendar.
        months = [r[0] for r in candidates.select("ORDER_MONTH").distinct().collect()
                  if r[0] is not None]
        stored = self._committed_part("fact", self._empty_fact(), exclude=b, months=months)
        fresh = without_stored(candidates, stored.select(*schemas.FACT_COLUMNS))
        # The lines of a month are brought together first: else each task would write a file for every month.
        # Rebalancing still splits a month with very many lines over several tasks.
        (stamp_load_time(fresh).hint("rebalance", "ORDER_MONTH").write.mode("overwrite").partitionBy("ORDER_MONTH")
         .parquet(self._path("fact", b)))
        candidates.unpersist()
        (self.spark.createDataFrame([(b,)], "batch bigint")
         .write.mode("overwrite").parquet(self._path("ledger", b)))
        return True
