"""Continuous ingestion and aggregation of the UK invoice lines.

The source is a file stream over the folder (or file pattern) where invoice
line files arrive; each micro-batch is typed with the same rules as the raw
layer.  Writes go through ``foreachBatch`` into one folder per batch id, and
the batch is overwritten if Spark replays it after a restart, so together
with the checkpoint every line lands exactly once.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from orderflow.functions.csvline import is_well_formed
from orderflow.operators.marts import COUNTRY_RECODING
from orderflow.operators.raw import raw_uk_sales_order
from orderflow.operators.relational import map_values
from orderflow.sources.landing import UK_FIELDS, land_uk_orders

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

INGEST_COLUMNS = ["LINE_ID", "ORDER_ID", "PRODUCT_ID", "PRODUCT_DESCRIPTION", "QUANTITY",
                  "ORDER_DATE", "UNIT_PRICE", "CUSTOMER_ID", "COUNTRY", "INSERT_DTS"]


@dataclass
class StreamPaths:
    """Where a stream keeps its checkpoint and outputs (shared storage on a cluster)."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def lines(self) -> str:
        return f"{self.root}/lines"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def results(self) -> str:
        return f"{self.root}/results"


def read_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None):
    """Stream of (line_id, line) rows from Parquet files arriving at ``source``.

    Files count whatever their age: by default Spark skips those modified more
    than a week before the newest one it has seen.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def type_lines(lines: DataFrame) -> DataFrame:
    """Well-formed lines typed like the raw UK table, keeping LINE_ID and a batch stamp."""
    return raw_uk_sales_order(land_uk_orders(lines, keep_line_id=True)).select(*INGEST_COLUMNS)


def reject_lines(lines: DataFrame) -> DataFrame:
    return lines.where(~is_well_formed("line", UK_FIELDS)).select(
        F.col("line_id").alias("LINE_ID"), F.col("line").alias("LINE"))


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def ingest(spark: SparkSession, source: str, paths: StreamPaths,
           max_files_per_trigger: int | None = None) -> None:
    """Type arriving lines into ``paths.lines`` and quarantine malformed ones in ``paths.rejects``.

    Runs until the lines available now are processed; a later call resumes
    from the last committed batch.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            type_lines(batch).write.mode("overwrite").parquet(f"{paths.lines}/batch_id={batch_id}")
            reject_lines(batch).write.mode("overwrite").parquet(f"{paths.rejects}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    query = (read_line_stream(spark, source, max_files_per_trigger).writeStream
             .foreachBatch(write_batch)
             .option("checkpointLocation", f"{paths.checkpoint}/ingest")
             .trigger(availableNow=True)
             .start())
    _run(query)


def ingested_lines(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.lines).select(*INGEST_COLUMNS)


def quarantined_lines(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.rejects).select("LINE_ID", "LINE")


def country_totals(spark: SparkSession, source: str, paths: StreamPaths,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Running UK totals per reporting country, kept in the state store across restarts.

    The complete result is rewritten by each micro-batch into its own
    folder; the latest committed folder is the current answer.
    """
    typed = type_lines(read_line_stream(spark, source, max_files_per_trigger))
    totals = (typed.withColumn("COUNTRY", map_values("COUNTRY", COUNTRY_RECODING))
              .groupBy("COUNTRY").agg(
                  F.count(F.lit(1)).alias("LINES"),
                  F.sum("QUANTITY").cast("decimal(38,0)").alias("TOTAL_QUANTITY"),
                  F.sum(F.col("QUANTITY") * F.col("UNIT_PRICE")).cast("decimal(38,0)")
                  .alias("TOTAL_SALES")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{paths.results}/batch_id={batch_id:012d}")

    query = (totals.writeStream.outputMode("complete")
             .foreachBatch(write_batch)
             .option("checkpointLocation", f"{paths.checkpoint}/country_totals")
             .trigger(availableNow=True)
             .start())
    _run(query)
    latest = (spark.read.parquet(paths.results)
              .agg(F.max("batch_id").alias("__latest")))
    results = spark.read.parquet(paths.results)
    return (results.join(latest, results["batch_id"] == latest["__latest"])
            .select("COUNTRY", "LINES", "TOTAL_QUANTITY", "TOTAL_SALES"))


_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def hourly_windows(spark: SparkSession, source: str, paths: StreamPaths,
                   lateness: str = "168 hours", max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly UK sales windows, each emitted once the watermark passes its end.

    The watermark trails the latest invoice time seen by ``lateness``.  A line
    whose time is behind the watermark committed by the previous micro-batch
    is dropped instead of reopening a closed window (a line that arrives in the
    same micro-batch that moves the watermark past it may still be counted, as
    Spark only guarantees to keep lines within the allowance).  Windows still
    open at the end of the available input are emitted by a later run.
    """
    typed = type_lines(read_line_stream(spark, source, max_files_per_trigger))
    event = typed.withColumn(
        "EVENT_TIME", F.timestamp_seconds(F.expr(f"timestampdiff(SECOND, {_EPOCH}, ORDER_DATE)")))
    windows = (event.where(F.col("EVENT_TIME").isNotNull())
               .withWatermark("EVENT_TIME", lateness)
               .groupBy(F.window("EVENT_TIME", "1 hour").alias("w"))
               .agg(F.count(F.lit(1)).alias("LINES"),
                    F.sum("QUANTITY").cast("decimal(38,0)").alias("TOTAL_QUANTITY"),
                    F.sum(F.col("QUANTITY") * F.col("UNIT_PRICE")).cast("decimal(38,0)")
                    .alias("TOTAL_SALES")))
    shaped = windows.select(
        F.expr(f"timestampadd(SECOND, unix_seconds(w.start), {_EPOCH})").alias("WINDOW_START"),
        F.expr(f"timestampadd(SECOND, unix_seconds(w.end), {_EPOCH})").alias("WINDOW_END"),
        "LINES", "TOTAL_QUANTITY", "TOTAL_SALES")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{paths.results}/batch_id={batch_id}")

    query = (shaped.writeStream.outputMode("append")
             .foreachBatch(write_batch)
             .option("checkpointLocation", f"{paths.checkpoint}/hourly_windows")
             .trigger(availableNow=True)
             .start())
    _run(query)
    return spark.read.parquet(paths.results).drop("batch_id")
