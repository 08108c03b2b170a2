"""File loaders for feeds that arrive as CSV or Parquet files.

* ``load_csv`` reads by position under a fixed schema, skipping one header
  line; any malformed record fails the load.
* ``load_csv_tolerant`` skips malformed records and can hand them back for
  quarantine.
* ``load_parquet_by_name`` matches file columns to a schema by name,
  ignoring case, spaces, hyphens and underscores; extra columns are ignored
  and missing ones are NULL.

Readers parse every column of every record, whatever a query asks for, so that
a count or a narrow selection meets malformed records as well.  An empty field
is NULL, a quoted empty one is empty text.
"""

import re

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T


def _csv_reader(spark: SparkSession, schema: T.StructType, mode: str, **options):
    reader = (spark.read.schema(schema)
              .option("header", True)
              .option("quote", '"')
              .option("escape", '"')
              .option("multiLine", True)
              .option("nullValue", "\x01")
              .option("columnPruning", False)
              .option("mode", mode))
    for key, value in options.items():
        if value is not None:
            reader = reader.option(key, value)
    return reader


def load_csv(spark: SparkSession, path: str, schema: T.StructType,
             date_format: str | None = None, encoding: str = "UTF-8") -> DataFrame:
    """Strict CSV load: header skipped, ``"`` quoting, fields bound by position; bad rows fail."""
    return _csv_reader(spark, schema, "FAILFAST", dateFormat=date_format,
                       encoding=encoding).csv(path)


def load_csv_dated(spark: SparkSession, path: str, schema: T.StructType,
                   date_format: str = "dd-MM-yyyy") -> DataFrame:
    """Strict CSV load with day-first dates parsed while reading."""
    return load_csv(spark, path, schema, date_format=date_format)


def load_csv_tolerant(spark: SparkSession, path: str, schema: T.StructType,
                      encoding: str = "UTF-8", keep_rejects: bool = False) -> DataFrame:
    """Tolerant CSV load: malformed records are skipped and the rest are kept.

    With ``keep_rejects`` every record is returned with a ``_corrupt_record``
    column holding the text of malformed records, for a quarantine table.
    """
    if keep_rejects:
        with_corrupt = T.StructType(schema.fields + [T.StructField("_corrupt_record", T.StringType())])
        return _csv_reader(spark, with_corrupt, "PERMISSIVE", encoding=encoding,
                           columnNameOfCorruptRecord="_corrupt_record").csv(path)
    return _csv_reader(spark, schema, "DROPMALFORMED", encoding=encoding).csv(path)


def normalized_name(name: str) -> str:
    """Name used for matching columns: lower case, runs of blanks, hyphens and underscores as one ``_``."""
    return re.sub(r"[\s\-_]+", "_", name.strip().lower())


def select_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fit ``df`` to ``schema`` by normalised column name, casting each column to its field type."""
    available = {normalized_name(c): c for c in df.columns}
    cols = []
    for field in schema.fields:
        source = available.get(normalized_name(field.name))
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{source}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


def load_parquet_by_name(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet files and match their columns to ``schema`` by name (see :func:`select_by_name`)."""
    return select_by_name(spark.read.parquet(path), schema)
