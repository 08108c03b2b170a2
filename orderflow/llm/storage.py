"""Intermediate tables in the shared folder that the cluster names for checkpoints."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderflow.session import ensure_checkpoint_dir

#: Makes Spark remove the shuffle files of a query when it ends, not when the driver next collects garbage.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The lightest level of zstd takes half the time of the usual one for texts and an eighth more space.
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


class Workspace:
    """Parquet tables of one job, below ``spark.checkpoint.dir``.

    A stored table cuts the lineage of what was computed and survives the loss
    of executors, like a checkpoint, but is compressed and written in one pass.
    What was shuffled for it is not needed again, so the disks of the executors
    hold the shuffles of one step at a time.  A workspace used in a ``with``
    statement removes its tables at the end.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{ensure_checkpoint_dir(spark)}/{uuid4().hex}"
        self._made = 0

    def store(self, df: DataFrame) -> DataFrame:
        """``df`` written once and read back."""
        self._made += 1
        path = f"{self.root}/{self._made}"
        before = self.spark.conf.get(_CLEAN_UP)
        self.spark.conf.set(_CLEAN_UP, "true")
        try:
            df.write.options(**_COMPRESSION).parquet(path)
        finally:
            self.spark.conf.set(_CLEAN_UP, before)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *failure) -> None:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.root)
        folder.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
