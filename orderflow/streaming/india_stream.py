"""India order headers and lines joined while both keep arriving.

Both feeds are file streams.  A header may come before or after its lines, so
Spark keeps the rows of both sides as state until their allowance is over.  A
line that has found no header by then is set aside, once.

Rows carry the time at which they were first seen, and that clock is the watermark.
It only moves when rows arrive.  When a delivery is complete, ``close``
moves it past everybody's allowance with a row of its own, which lets waiting
lines go; rows that arrive later are counted from there.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from orderflow import schemas
from orderflow.operators.raw import raw_india_order_details
from orderflow.session import path_exists
from orderflow.sources.landing import land_india_order_details, land_india_orders

_LINE = ["CATEGORY", "SUB_CATEGORY", "QUANTITY", "SALES_AMOUNT", "PROFIT"]
RESULT = T.StructType(
    [f for f in schemas.FACT.fields if f.name in ("ORDER_ID", "ORDER_DATE", "STATE", "CITY")]
    + [f for n in _LINE for f in schemas.FACT.fields if f.name == n] + [T.StructField("MATCHED", T.BooleanType())])


def _texts(names) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


@dataclass
class IndiaOrderStream:
    """The join of two sources (file patterns), kept under ``root`` on shared storage.

    A row waits ``allowance_days`` for its counterpart.
    """

    spark: SparkSession
    orders: str
    details: str
    root: str
    allowance_days: int = 7

    def _closings(self) -> int:
        path = f"{self.root}/closings"
        return self.spark.read.schema("SEEN timestamp").parquet(path).count() if path_exists(self.spark, path) else 0

    def _now(self, closings: int):
        """The clock: each closing has moved it by more than any row waits."""
        return F.current_timestamp() + F.expr(f"make_dt_interval({closings * (self.allowance_days + 1)})")

    def _arriving(self, source: str, columns, typed, closings: int, max_files: int | None) -> DataFrame:
        """Rows of a feed with their KEY and the time they were SEEN, and those that closings have left.

        KEY is never NULL, as Spark may drop such rows before it looks at their
        time.  Rows without an order id get keys that no header has, spread by their content.
        """
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        limited = reader.option("maxFilesPerTrigger", max_files) if max_files else reader
        rows = typed(limited.schema(_texts(columns)).parquet(source))
        unknown = F.concat(F.lit("none "), F.xxhash64(*rows.columns).cast("string"))
        rows = rows.withColumns({"KEY": F.coalesce(F.concat(F.lit("="), "ORDER_ID"), unknown), "SEEN": self._now(closings)})
        marks = reader.schema("SEEN timestamp").parquet(f"{self.root}/closings").withColumns(
            {"KEY": F.lit("closing"), "MARK": F.lit(True)})
        return rows.unionByName(marks, allowMissingColumns=True).withWatermark("SEEN", "1 minute")

    def run(self, max_files: int | None = None) -> None:
        """Join what has arrived since the last run; a stopped run is taken up where it was."""
        closings = self._closings()
        if not closings:
            self.spark.createDataFrame([], "SEEN timestamp").write.mode("overwrite").parquet(f"{self.root}/closings")
        named = lambda feed: land_india_orders(feed).where(F.col("ORDER_ID").isNotNull())
        headers = self._arriving(self.orders, schemas.INDIA_ORDERS_INPUT, named, closings, max_files).select(
            F.col("KEY").alias("HEADER_KEY"), F.col("ORDER_DATE").cast("timestamp_ntz"), "STATE", "CITY", F.col("SEEN").alias("HEADER_SEEN"))
        typed = lambda feed: raw_india_order_details(land_india_order_details(feed)).withColumnRenamed("AMOUNT", "SALES_AMOUNT").drop("INSERT_DTS")
        lines = self._arriving(self.details, schemas.INDIA_DETAILS_INPUT, typed, closings, max_files)
        wait = f"interval {self.allowance_days} days"
        joined = lines.join(headers, F.expr(
            f"KEY = HEADER_KEY and HEADER_SEEN >= SEEN - {wait} and HEADER_SEEN <= SEEN + {wait}"), "left")

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            # A batch that is run again after a stop replaces what it had written.
            (batch.where("MARK is null").withColumn("MATCHED", F.col("HEADER_KEY").isNotNull()).select(*RESULT.fieldNames())
             .write.mode("overwrite").partitionBy("MATCHED").parquet(f"{self.root}/lines/batch_id={batch_id}"))

        query = (joined.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{self.root}/_checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def close(self) -> None:
        """Set aside the lines that still wait, as no header will come for them, and forget all that was seen."""
        mark = self.spark.range(1).select(self._now(self._closings() + 1).alias("SEEN"))
        mark.write.mode("append").parquet(f"{self.root}/closings")
        self.run()

    def lines(self) -> DataFrame:
        """Lines with their header's columns where MATCHED, and those set aside."""
        stored = self.spark.read.schema(RESULT).parquet(f"{self.root}/lines")
        return stored.select(*RESULT.fieldNames())
