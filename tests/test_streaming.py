"""The UK stream: arriving files are ingested exactly once across stops and restarts."""

import uuid

from pyspark.sql import functions as F

from orderflow.operators.marts import COUNTRY_RECODING
from orderflow.operators.relational import map_values
from orderflow.sources import feeds
from orderflow.streaming import uk_stream


def _arrivals(spark, src, root, n):
    lines = feeds.read_feed(spark, src, feeds.UK_INVOICE_LINES)
    lo, hi = lines.agg(F.min("line_id"), F.max("line_id")).first()
    width = (hi - lo + 1) / n
    for b in range(n):
        part = lines.where(F.floor((F.col("line_id") - lo) / width) == b)
        part.coalesce(1).write.parquet(f"{root}/incoming/part_{b}")
    return lines


def test_ingest_resumes_without_loss_or_duplicates(spark, sf0001):
    root = spark.sparkContext.getCheckpointDir() + f"/stream_{uuid.uuid4().hex}"
    lines = _arrivals(spark, sf0001, root, 3)
    paths = uk_stream.StreamPaths(f"{root}/out")
    source = f"{root}/incoming/part_0"
    uk_stream.ingest(spark, source, paths)
    first = uk_stream.ingested_lines(spark, paths).count()
    # Restart over all arrival folders: earlier files are not read again.
    uk_stream.ingest(spark, f"{root}/incoming/*", paths, max_files_per_trigger=1)
    uk_stream.ingest(spark, f"{root}/incoming/*", paths)
    got = uk_stream.ingested_lines(spark, paths)
    rejects = uk_stream.quarantined_lines(spark, paths)
    assert first > 0
    ids = got.select("LINE_ID").unionByName(rejects.select("LINE_ID"))
    assert ids.count() == lines.count()
    assert ids.distinct().count() == lines.count()


def test_country_totals_match_batch(spark, sf0001):
    root = spark.sparkContext.getCheckpointDir() + f"/stream_{uuid.uuid4().hex}"
    lines = _arrivals(spark, sf0001, root, 2)
    paths = uk_stream.StreamPaths(f"{root}/totals")
    got = uk_stream.country_totals(spark, f"{root}/incoming/*", paths, max_files_per_trigger=1)
    typed = uk_stream.type_lines(lines).withColumn("COUNTRY", map_values("COUNTRY", COUNTRY_RECODING))
    expected = typed.groupBy("COUNTRY").agg(
        F.count(F.lit(1)).alias("LINES"),
        F.sum("QUANTITY").cast("decimal(38,0)").alias("TOTAL_QUANTITY"),
        F.sum(F.col("QUANTITY") * F.col("UNIT_PRICE")).cast("decimal(38,0)").alias("TOTAL_SALES"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_hourly_windows_drop_lines_behind_the_watermark(spark):
    # Invoice lines made up for the test, arriving in three files one after the other.
    root = spark.sparkContext.getCheckpointDir() + f"/stream_{uuid.uuid4().hex}"
    arrivals = [
        [(1, "1,A,Mug,2,1/10/2020 9:05,1.00,7,United Kingdom"),
         (2, "2,B,Pin,3,1/20/2020 10:15,2.00,7,United Kingdom")],
        [(3, "3,D,Jar,1,1/25/2020 11:00,4.00,8,United Kingdom")],
        # Fifteen days behind the latest time seen, beyond a one-day allowance: dropped.
        [(4, "4,C,Cup,5,1/10/2020 9:30,1.00,8,United Kingdom")],
    ]
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, "line_id long, line string").coalesce(1).write.parquet(
            f"{root}/incoming/part_{i}")
    paths = uk_stream.StreamPaths(f"{root}/windows")
    out = uk_stream.hourly_windows(spark, f"{root}/incoming/*", paths, lateness="24 hours",
                                   max_files_per_trigger=1)
    rows = {str(r["WINDOW_START"]): (r["LINES"], int(r["TOTAL_QUANTITY"])) for r in out.collect()}
    assert rows["2020-01-10 09:00:00"] == (1, 2)
    assert rows["2020-01-20 10:00:00"] == (1, 3)
    # Still open: its end is within the allowance of the latest time seen.
    assert "2020-01-25 11:00:00" not in rows


def test_country_totals_carry_over_a_restart(spark, sf0001):
    root = spark.sparkContext.getCheckpointDir() + f"/stream_{uuid.uuid4().hex}"
    lines = feeds.read_feed(spark, sf0001, feeds.UK_INVOICE_LINES)
    half = lines.agg(F.percentile_approx("line_id", 0.5)).first()[0]
    lines.where(F.col("line_id") <= half).coalesce(1).write.parquet(f"{root}/incoming/part_0")
    paths = uk_stream.StreamPaths(f"{root}/totals")
    uk_stream.country_totals(spark, f"{root}/incoming/*", paths)
    # The stream stops; more lines arrive; it restarts from its checkpoint.
    lines.where(F.col("line_id") > half).coalesce(1).write.parquet(f"{root}/incoming/part_1")
    got = uk_stream.country_totals(spark, f"{root}/incoming/*", paths)
    typed = uk_stream.type_lines(lines).withColumn("COUNTRY", map_values("COUNTRY", COUNTRY_RECODING))
    expected = typed.groupBy("COUNTRY").agg(
        F.count(F.lit(1)).alias("LINES"),
        F.sum("QUANTITY").cast("decimal(38,0)").alias("TOTAL_QUANTITY"),
        F.sum(F.col("QUANTITY") * F.col("UNIT_PRICE")).cast("decimal(38,0)").alias("TOTAL_SALES"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
