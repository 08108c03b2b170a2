"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from orderflow.llm.components import connected_components
from orderflow.llm.storage import Workspace

SEED = 42
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """64-bit SimHash of the word shingles of ``text``, as a signed integer.

    ASCII letters are lower-cased and words are runs of anything but ASCII
    white space.  A text with fewer words than a shingle is one shingle; one
    without words has fingerprint 0.  A bit is set if over half of the
    shingles' XXH64 values have it.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    size = min(shingle_words, len(words))
    starts = (ends - lengths)[: len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for i in range(0, len(starts), _HASHES_AT_ONCE):
        hashes = [digest(joined[s:e], SEED) for s, e in
                  zip(starts[i:i + _HASHES_AT_ONCE], ends[i:i + _HASHES_AT_ONCE])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * counts > len(starts))
    return int(majority.view(">i8")[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprints as a bigint column; NULL text counts as empty."""

    @F.pandas_udf("bigint")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_texts(F.coalesce(text, F.lit("")))


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct values in ``fingerprint`` that differ in 1 to ``max_bits`` bits.

    A table holds both 32-bit halves of every fingerprint.  If two fingerprints
    differ in at most ``max_bits`` bits, their high halves differ in at most
    ``max_bits // 2`` or their low halves in fewer than the rest, so looking up
    all values in these two small Hamming balls finds every pair.  The complete
    distance is checked in the join.
    """
    high = max_bits // 2
    low = max_bits - high - 1
    half = F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(0xFFFFFFFF)
    key = lambda which, value: value.bitwiseOR(F.lit(which << 32))
    table = fingerprints.select(F.col("fingerprint").alias("b"),
                                F.explode(F.array(key(0, half[0]), key(1, half[1]))).alias("half"))
    masks = F.array(*[F.lit(m) for m in _ball(high)]), F.array(*[F.lit(m) for m in _ball(low)])
    probes = fingerprints.select(
        F.col("fingerprint").alias("a"),
        F.explode(F.concat(F.transform(masks[0], lambda m: key(0, half[0].bitwiseXOR(m))),
                           F.transform(masks[1], lambda m: key(1, half[1].bitwiseXOR(m))))).alias("half"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return probes.join(table, (probes.half == table.half) & (F.col("a") < F.col("b")) & close).select("a", "b")


def _ball(radius: int) -> list[int]:
    """32-bit masks with at most ``radius`` bits set; none for a negative radius."""
    masks = {0} if radius >= 0 else set()
    for _ in range(radius):
        masks |= {m | 1 << i for m in masks for i in range(32)}
    return sorted(masks)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with ``fingerprint`` (bigint), ``component_id`` and ``representative``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` that links reach, and
    exactly one row of each group, repeated rows included, is its
    ``representative``.  ``component_id`` is NULL for a group in which every
    ``doc_id`` is NULL.  Input columns of these names are replaced.  Copies
    share a fingerprint, so links are made between distinct fingerprints and
    the work does not grow with the size of a group of copies.
    """
    workspace = Workspace(docs.sparkSession)
    added = ["fingerprint", "component_id", "representative"]
    rows = workspace.store(docs.drop(*added)
                           .withColumn("fingerprint", fingerprint_column(F.col("text"), shingle_words))
                           .withColumn("__row", F.monotonically_increasing_id()))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row"))
    distinct = workspace.store(rows.groupBy("fingerprint").agg(first.alias("first")))
    member = connected_components(fingerprint_links(distinct, max_bits), workspace)
    grouped = (distinct.join(member.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("least"))
    groups = grouped.join(firsts, "component").select("fingerprint", "least")
    return (rows.join(groups, "fingerprint")
            .select(*[c for c in docs.columns if c not in added], "fingerprint",
                    F.col("least.doc_id").alias("component_id"),
                    (F.col("__row") == F.col("least.__row")).alias("representative")))
