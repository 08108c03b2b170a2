"""Mixing sources to target weights by cutting a hash-random order of each source."""

from pyspark.sql import Column, DataFrame, Window, functions as F

from orderflow.llm.storage import Workspace

SPACE = r"\x20\x09-\x0D"
ADDED = ["size", "source_size", "target", "taken"]
#: Bits of the random key that name a range of it; a range holds 1/65,536 of a source.
_RANGE_BITS = 16


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("bigint")


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """``docs`` with the words that a mix takes of each.

    Adds ``size`` (words of ``text``), ``source_size``, the source's ``target``
    and ``taken``; input columns of these names are replaced.  Sources, by code
    point with NULL last, weigh ``weights`` in turn and share the total size.
    A target is at most ``max_epochs`` times its source; what is above is
    shared by the others.  A source is taken as often as it fits its target
    whole; the rest is cut from its documents in the order of a hash of
    ``doc_id`` and ``text``, the last of them within the document, so that the
    words taken equal the target rounded.  Equal rows share a cut evenly.

    Documents are never sorted or moved: sizes are summed over ranges of the
    hash, running sums of these find the range with the cut, and only its rows
    are put in order.  What is joined back has one row for each source.
    """
    workspace = Workspace(docs.sparkSession)
    sized = (docs.drop(*ADDED).withColumn("size", word_count(F.col("text")))
             .withColumn("__key", F.xxhash64("doc_id", "text"))
             .withColumn("__source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))))
    keyed = workspace.store(sized.select("__source", "__key", "size")
                            .withColumn("__range", F.shiftright("__key", 64 - _RANGE_BITS)))
    ranges = workspace.store(keyed.groupBy("__source", "__range").agg(F.sum("size").alias("size")))
    targets = workspace.store(_targets(ranges.groupBy("__source").agg(F.sum("size").alias("source_size")),
                                       weights, max_epochs))
    cut_range = _cut(ranges.join(targets.select("__source", "rest"), "__source"), "__range")
    in_range = (keyed.join(cut_range.withColumnRenamed("words", "rest"), ["__source", "__range"])
                .groupBy("__source", "__key", "rest")
                .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("equal_rows")))
    cuts = _cut(in_range, "__key", "equal_rows").withColumnRenamed("__key", "cut_key")
    plan = workspace.store(targets.join(cuts, "__source", "left"))
    part = (F.when(F.col("__key") < F.col("cut_key"), F.col("size"))
            .when(F.col("__key") == F.col("cut_key"), F.least("size", F.expr("words div equal_rows")))
            .otherwise(0))
    return (sized.join(plan, "__source")
            .withColumn("taken", F.col("epochs") * F.col("size") + part)
            .select(*[c for c in docs.columns if c not in ADDED], *ADDED))


def _targets(sources: DataFrame, weights, max_epochs: int) -> DataFrame:
    """Each source's target, its whole ``epochs`` and the ``rest`` in words.

    With sources in the order of limit over weight, those at their limit come
    first; the others get their weight's share of what these leave.  The
    windows run over one row for each source.
    """
    named = Window.orderBy(F.col("__source") == "", "__source")
    turn = F.expr(f"element_at(array({', '.join(map(str, weights))}), "
                  f"cast((place - 1) % {len(weights)} + 1 as int))")
    filled = Window.orderBy(F.col("limit") / F.col("weight"), "__source")
    before, everything = filled.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    share = (sources.withColumn("place", F.row_number().over(named)).withColumn("weight", turn)
             .withColumn("limit", F.col("source_size") * max_epochs)
             .withColumn("unit", left / weight_left))
    fits = F.when(F.col("unit") * F.col("weight") <= F.col("limit"),
                  F.struct(F.col("limit") / F.col("weight"), "__source", "unit"))
    target = F.least(F.col("limit").cast("double"), F.col("weight") * F.min(fits).over(everything)["unit"])
    return (share.withColumn("target", F.coalesce(target, F.col("limit").cast("double")))
            .withColumn("words", F.round("target").cast("bigint"))
            .withColumn("epochs", F.coalesce(F.expr("try_divide(words - words % nullif(source_size, 0), source_size)"),
                                             F.lit(0)).cast("bigint"))
            .withColumn("rest", F.col("words") - F.col("epochs") * F.col("source_size"))
            .select("__source", "source_size", "target", "epochs", "rest"))


def _cut(sums: DataFrame, order: str, *others: str) -> DataFrame:
    """For each source, where running sums of ``size`` by ``order`` pass ``rest``, and the words still due there."""
    before = Window.partitionBy("__source").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (sums.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("size") > F.col("rest")))
            .select("__source", order, (F.col("rest") - F.col("before")).alias("words"), *others))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as often as :func:`plan_mix` takes them.

    A document that is cut keeps its leading words with the white space between
    them; ``n_chars``, where there is such a column, follows the text.
    Documents without words are not part of a mix.
    """
    planned = plan_mix(docs, weights, max_epochs).where("taken > 0")
    copies = planned.withColumn("__copy", F.explode(F.expr("sequence(1, (taken + size - 1) div size)")))
    pieces = F.split("text", f"(?<=[{SPACE}])(?=[^{SPACE}])")
    leading = F.when(F.col("text").rlike(f"^[{SPACE}]"), 1).otherwise(0)
    cut = F.array_join(F.slice(pieces, F.lit(1), (F.col("taken") % F.col("size")).cast("int") + leading), "")
    text = F.when(F.col("__copy") * F.col("size") <= F.col("taken"), F.col("text")).otherwise(cut)
    mixed = copies.withColumn("text", text)
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)
