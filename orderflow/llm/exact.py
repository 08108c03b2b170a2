"""Groups of equal texts by Grace hash deduplication."""

import hashlib
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F, types as T

from orderflow.llm.storage import Workspace

#: Bytes of different texts that one hash table holds.
TABLE_BYTES = 64 << 20
#: Each bucket too large for a table is split into so many.
_FAN_OUT = 16


def exact_copies(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after lower-casing A to Z only;
    NULL counts as empty.  Of a group of equal texts exactly one row is
    ``kept``: one with the greatest ``doc_id``, which is every member's
    ``keep_id`` (NULL ids come last, so it is NULL only where all ids are).
    ``group_size`` counts rows, repeated ones too.  ``text_sha256`` is the
    lower-case hex digest of the lower-cased text.  Input columns of these
    names are replaced.

    Each task first folds the copies it meets, so a text with very many copies
    leaves a task about once.  The texts that are left are dealt to buckets by
    hash.  Buckets whose different texts don't fit ``table_bytes`` are split
    again by another hash until all fit or hold one hash only; only then do
    texts move, once, to the files of the shuffle.  A hash table for each
    bucket compares whole texts.
    """
    added = ["keep_id", "group_size", "kept", "text_sha256"]
    workspace = Workspace(docs.sparkSession)
    folded = workspace.store(_fold(docs.drop(*added), table_bytes))
    firsts = folded.where("__row = __first")
    same = workspace.store(_compare(firsts, table_bytes, workspace))
    best = F.max(F.struct(F.col("doc_id").isNotNull().alias("named"), "doc_id", "__row"))
    counted = folded.groupBy("__first").agg(F.count(F.lit(1)).alias("n"), best.alias("best")).join(same, "__first")
    groups = counted.groupBy("__group").agg(F.sum("n").alias("group_size"), F.max("best").alias("best"))
    # A first row stands for the copies of one task only, so this join has no key with very many rows.
    found = same.join(groups, "__group").drop("__group")
    return folded.join(found, "__first").select(
        *[c for c in docs.columns if c not in added], F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("__row") == F.col("best.__row")).alias("kept"), F.lower(F.hex("__digest")).alias("text_sha256"))


def _fold(rows: DataFrame, table_bytes: int) -> DataFrame:
    """``rows`` numbered by ``__row``, with the first row of the same task and text, and the text's digest and size."""
    schema = T.StructType(rows.schema.fields + [T.StructField("__row", T.LongType()), T.StructField("__first", T.LongType()),
                                                T.StructField("__digest", T.BinaryType()), T.StructField("__bytes", T.LongType())])

    def fold(batches):
        numbers = count(TaskContext.get().partitionId() << 33)
        table, held = {}, 0
        for batch in batches:
            added = []
            for text in batch.column("text").cast(pa.large_binary()):
                text, row = (text.as_py() or b"").lower(), next(numbers)
                first = table.get(text)
                if first is None:
                    if held > table_bytes:
                        table, held = {}, 0
                    first = table[text] = row, hashlib.sha256(text).digest()
                    held += len(text) + 200
                added.append((row, *first, len(text)))
            kinds = pa.int64(), pa.int64(), pa.binary(), pa.int64()
            columns = [pa.array([values[i] for values in added], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(batch.columns + columns, names=schema.names)

    return rows.mapInArrow(fold, schema)


def buckets_that_fit(texts: DataFrame, table_bytes: int, workspace: Workspace) -> DataFrame:
    """``texts`` (with ``__digest`` and ``__bytes``) dealt to ``__bucket``s that each fit a table.

    A bucket with one digest is never split.  Sizes are those of different
    digests; only these short columns are read to find the buckets.
    """
    total = texts.agg(F.sum("__bytes")).first()[0] or 0
    # Several buckets for each partition of the shuffle keep partitions of one size.
    least = 16 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.xxhash64("__digest")
    dealt = texts.withColumn("__bucket", F.pmod(key, F.lit(max(least, 2 * total // table_bytes))))
    for level in count(1):
        sizes = (dealt.groupBy("__bucket", "__digest").agg(F.max("__bytes").alias("size"))
                 .groupBy("__bucket").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")))
        large = workspace.store(sizes.where((F.col("size") > table_bytes) & (F.col("n") > 1)).select(
            "__bucket", F.lit(True).alias("__large")))
        if large.isEmpty():
            return dealt
        part = F.xxhash64("__bucket", F.pmod(F.xxhash64(key, F.lit(level)), F.lit(_FAN_OUT)))
        dealt = (dealt.join(large, "__bucket", "left")
                 .withColumn("__bucket", F.when(F.col("__large"), part).otherwise(F.col("__bucket"))).drop("__large"))


def _compare(firsts: DataFrame, table_bytes: int, workspace: Workspace) -> DataFrame:
    """``(__first, __group)``: rows of equal texts share a group, found by comparing whole texts bucket by bucket."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    dealt = buckets_that_fit(firsts.select("__first", "__digest", "__bytes", text), table_bytes, workspace)

    def compare(batches):
        # A dict is an open-addressing table; equal hashes make it compare the whole keys.
        current, table = None, {}
        for batch in batches:
            groups, (buckets, rows) = [], (batch.column(c).to_pylist() for c in ("__bucket", "__first"))
            for bucket, row, text in zip(buckets, rows, batch.column("text")):
                if bucket != current:
                    current, table = bucket, {}
                groups.append(table.setdefault(text.as_py().lower(), row))
            yield pa.RecordBatch.from_arrays([batch.column("__first"), pa.array(groups, pa.int64())],
                                             names=["__first", "__group"])

    partitions = int(firsts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (dealt.select("__bucket", "__first", "text").repartition(partitions, "__bucket")
            .sortWithinPartitions("__bucket").mapInArrow(compare, "__first bigint, __group bigint"))
