"""The streaming jobs run over a source folder, with state kept beside the layer tables.

Each job keeps its checkpoint and outputs under the ``raw`` layer's database
location, in a folder named for the job and the source, so a rerun over the
same source resumes where the last run stopped instead of starting over.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from orderflow.plans.store import TableStore
from orderflow.sources import feeds
from orderflow.streaming import uk_stream
from orderflow.streaming.india_stream import IndiaOrderStream


def stream_paths(spark: SparkSession, job: str, source: str) -> uk_stream.StreamPaths:
    """Checkpoint and output folders of one streaming job over one source."""
    store = TableStore(spark)
    store.provision(["raw"])
    location = spark.catalog.getDatabase(store.database("raw")).locationUri.rstrip("/")
    key = hashlib.sha1(source.encode()).hexdigest()[:12]
    return uk_stream.StreamPaths(f"{location}/_streams/{job}_{key}")


def _source(source_dir: str, feed: str = feeds.UK_INVOICE_LINES) -> str:
    # A pattern matching the delivered file, so new files of the feed are picked up too.
    return f"{source_dir.rstrip('/')}/{feed}*.parquet"


def uk_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the UK lines as a stream; returns every typed line ingested so far."""
    source = _source(source_dir)
    paths = stream_paths(spark, "uk_stream_ingest", source)
    uk_stream.ingest(spark, source, paths)
    return uk_stream.ingested_lines(spark, paths)


def uk_stream_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarantine of the UK stream: malformed lines with their line id."""
    source = _source(source_dir)
    paths = stream_paths(spark, "uk_stream_ingest", source)
    uk_stream.ingest(spark, source, paths)
    return uk_stream.quarantined_lines(spark, paths)


def uk_stream_country_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running UK totals per reporting country, kept in the stream's state across restarts."""
    source = _source(source_dir)
    return uk_stream.country_totals(spark, source, stream_paths(spark, "uk_country_totals", source))


def uk_stream_hourly_windows_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly UK sales windows, closed a week after the latest invoice time seen."""
    source = _source(source_dir)
    return uk_stream.hourly_windows(spark, source, stream_paths(spark, "uk_hourly_windows", source))


def india_order_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """India lines joined to headers as both arrive, and the lines left without one once the feeds are read."""
    orders, details = _source(source_dir, feeds.INDIA_ORDERS), _source(source_dir, feeds.INDIA_ORDER_DETAILS)
    stream = IndiaOrderStream(spark, orders, details, stream_paths(spark, "india_order_stream", orders).root)
    stream.run()
    stream.close()
    return stream.lines()
