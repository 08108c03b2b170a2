"""Layer tables in the session catalog, replaced without ever losing the old contents.

Each layer is a database (``staging``, ``raw``, ``transformed``, ``curated``,
optionally with a prefix).  A table is an external Parquet table whose data
lives in a versioned folder under the database location.  Replacing a table
writes a complete new version first and only then points the catalog entry at
it, so a failed or interrupted write leaves the previous table readable, and
readers see either the old or the new contents, never a mix.

A table whose columns change needs a new catalog entry.  It is made under a
side name and takes the old entry's place in two steps; should a job stop between
them, the store completes the second one when the table is next used.
"""

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderflow.operators.relational import count_rows

LAYERS = ("staging", "raw", "transformed", "curated")
#: Ending of the name under which a table with new columns waits for its place.
_SIDE = "__next"


def _same_columns(a, b) -> bool:
    return [(f.name, f.dataType.simpleString()) for f in a.fields] == \
        [(f.name, f.dataType.simpleString()) for f in b.fields]


class TableStore:
    """Layer databases and the tables in them."""

    def __init__(self, spark: SparkSession, prefix: str = ""):
        self.spark = spark
        self.prefix = prefix

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, layer: str, name: str) -> str:
        return f"`{self.database(layer)}`.`{name}`"

    def provision(self, layers=LAYERS) -> None:
        """Create the layer databases if they do not exist; safe to repeat."""
        for layer in layers:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}`")

    def exists(self, layer: str, name: str) -> bool:
        there = lambda table: self.spark.catalog.tableExists(f"{self.database(layer)}.{table}")
        if there(name):
            return True
        if not there(f"{name}{_SIDE}"):
            return False
        self._rename(layer, f"{name}{_SIDE}", name)
        return True

    def _rename(self, layer: str, name: str, to: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(layer, name)} RENAME TO {self.qualified(layer, to)}")

    def read(self, layer: str, name: str) -> DataFrame:
        self.exists(layer, name)
        return self.spark.table(self.qualified(layer, name))

    def _version_path(self, layer: str, name: str) -> str:
        location = self.spark.catalog.getDatabase(self.database(layer)).locationUri.rstrip("/")
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return f"{location}/{name}/v{stamp}_{uuid.uuid4().hex[:12]}"

    def replace(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Write ``df`` as the new contents of ``layer.name`` and return the stored table."""
        self.provision([layer])
        path = self._version_path(layer, name)
        df.write.mode("errorifexists").parquet(path)
        table = self.qualified(layer, name)
        if not self.exists(layer, name):
            self._create(table, path, df.schema)
        elif _same_columns(df.schema, self.spark.table(table).schema):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        else:
            side = self.qualified(layer, f"{name}{_SIDE}")
            self.spark.sql(f"DROP TABLE IF EXISTS {side}")
            self._create(side, path, df.schema)
            self.spark.sql(f"DROP TABLE {table}")
            self._rename(layer, f"{name}{_SIDE}", name)
        self.spark.catalog.refreshTable(table)
        return self.spark.table(table)

    def _create(self, table: str, path: str, schema) -> None:
        # The schema comes from the query, so an empty result still makes a typed table.
        self.spark.catalog.createTable(table.replace("`", ""), path=path, source="parquet",
                                       schema=schema)

    def row_counts(self, tables) -> DataFrame:
        """One ``(LAYER, TABLE_NAME, ROW_COUNT)`` row per stored ``(layer, name)``."""
        frames = [count_rows(self.read(layer, name))
                  .select(F.lit(layer).alias("LAYER"), F.lit(name).alias("TABLE_NAME"),
                          F.col("ROW_COUNT").cast("bigint").alias("ROW_COUNT"))
                  for layer, name in tables]
        return reduce(lambda a, b: a.unionByName(b), frames)
