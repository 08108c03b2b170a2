"""Generic relational building blocks used by the feeds and the marts."""

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T


def project_rename(df: DataFrame, mapping) -> DataFrame:
    """Select, order and rename columns: ``mapping`` is ``[(source, target), ...]`` or a dict.

    Source names are resolved literally, so names holding spaces or hyphens work.
    """
    pairs = mapping.items() if isinstance(mapping, dict) else mapping
    return df.select(*[(F.col(f"`{s}`") if isinstance(s, str) else s).alias(t) for s, t in pairs])


def conform_schema(df: DataFrame, schema: T.StructType, constants=None) -> DataFrame:
    """Fit ``df`` to ``schema``: take columns of the same name, add constants, pad the rest with typed NULLs."""
    constants = constants or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in constants:
            cols.append(F.lit(constants[field.name]).cast(field.dataType).alias(field.name))
        elif field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def derive_columns(df: DataFrame, exprs: dict) -> DataFrame:
    """Add computed columns, replacing any of the same name."""
    return df.withColumns(exprs)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose ``column`` equals ``value`` (NULL never matches)."""
    return df.where(F.col(column) == F.lit(value))


def map_values(column, mapping: dict) -> Column:
    """Recode exact, case-sensitive whole-value matches; other values and NULL pass through."""
    column = F.col(column) if isinstance(column, str) else column
    expr = None
    for source, target in mapping.items():
        expr = (F.when(column == source, F.lit(target)) if expr is None
                else expr.when(column == source, F.lit(target)))
    return column if expr is None else expr.otherwise(column)


def stamp_load_time(df: DataFrame, run_ts=None, column: str = "INSERT_DTS") -> DataFrame:
    """Drop any previous stamp and append a fresh load instant (one value per query)."""
    stamp = F.current_timestamp() if run_ts is None else F.lit(run_ts).cast(T.TimestampType())
    base = df.drop(column) if column in df.columns else df
    return base.withColumn(column, stamp)


def join_header_detail(header: DataFrame, detail: DataFrame, key: str) -> DataFrame:
    """Inner equi-join of headers to lines; NULL keys and orphans on either side drop out."""
    return header.join(detail, on=key, how="inner")


def join_left_multikey(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Left outer equi-join on several keys; NULL keys match nothing."""
    return left.join(right, on=list(keys), how="left")


def grouped_totals(df: DataFrame, keys, measures: dict) -> DataFrame:
    """Sum each measure per group: ``measures`` maps output name to input column.

    NULL keys form their own group and a sum over only NULLs is NULL.  Spark
    plans this as a partial aggregate before the shuffle, so a hot key sends
    one partial row per task, not its lines.
    """
    return df.groupBy(*keys).agg(*[F.sum(src).alias(out) for out, src in measures.items()])


def count_rows(df: DataFrame, name: str = "ROW_COUNT") -> DataFrame:
    """One-row frame with the row count."""
    return df.agg(F.count(F.lit(1)).alias(name))


def union_feeds(frames, distinct: bool = True, num_partitions: int | None = None) -> DataFrame:
    """Union frames by column name; with ``distinct`` every repeated row is kept once (NULLs equal).

    By default each task drops the repeats in what it reads before rows are
    shuffled.  Where few of very many rows repeat, a task then holds nearly all
    that it reads in memory.  With ``num_partitions`` rows are first dealt to so
    many partitions, and only there are repeats looked for.
    """
    unioned = reduce(lambda a, b: a.unionByName(b), frames)
    if distinct and num_partitions:
        unioned = unioned.repartition(num_partitions, *unioned.columns)
    return unioned.distinct() if distinct else unioned


def null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps the left copies of the keys."""
    r = right
    renamed = {}
    for k in keys:
        renamed[k] = f"__r_{k}"
        r = r.withColumnRenamed(k, renamed[k])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[renamed[k]]) for k in keys])
    return left.join(r, cond, how).drop(*renamed.values())
