"""Removal of lines that repeat, exactly or nearly, anywhere in a set of documents."""

import math
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from orderflow.llm.components import connected_components
from orderflow.llm.storage import Workspace

#: Words are coded as letters of this many bits; by the last bits of the code a table tells how common a word is.
_LETTER_BITS, _TABLE_BITS = 19, 14
_FIRST_LETTER = 0x10000
#: Numbers of 64 bits that sketch how often a line has each word: one word more or less changes one bit.
_SKETCH = [f"sketch{i}" for i in range(4)]
#: One line in so many is looked at for how common words are.
_COUNTED_SHARE = 16
#: Buckets are searched in so many parts, one after another, so that the disks hold the shuffles of one part at a time.
_PASSES = 3
#: In buckets of more lines than this, more lines than the least one are compared with all others before all pairs are.
_SMALL_BUCKET = 8


def without_repeated_lines(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """``docs`` with one occurrence left of every group of like lines.

    Lines are compared in lower case with runs of other characters than letters
    and digits as one space; lines that have neither stay as they are.  Two
    lines are linked if their edit similarity (1 less the words to insert,
    delete or replace over the words of the longer line) is at least
    ``min_similarity``, which must be above 0.5.  Of each group that links
    connect, the occurrence with the least ``doc_id`` (NULL first) and
    then the earliest line stays.  ``n_chars``, where there is such a column,
    follows the text.

    Documents that lose all lines they had go; those that had no words (NULL
    and empty texts too) stay unchanged.  Rows that repeat both ``doc_id`` and
    text are one document.
    """
    if not 0.5 < min_similarity <= 1:
        raise ValueError(f"min_similarity must be above 0.5 and at most 1, not {min_similarity}")
    workspace = Workspace(docs.sparkSession)
    # The hash may be NULL, as stored columns may be: keys of one type let Spark join texts where it grouped them.
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    keyed = docs.withColumn("__doc", F.struct("doc_id", text_hash.alias("text")))
    lines = keyed.select("__doc", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    lines = lines.where(_has_words(F.col("line"))).select("__doc", "pos", _normalised(F.col("line")).alias("words"))
    distinct = (lines.withColumn("line", F.xxhash64("words")).groupBy("line")
                .agg(F.min(F.struct("__doc", "pos")).alias("first"), F.min("words").alias("words")))
    with Workspace(docs.sparkSession) as scratch:
        distinct = scratch.store(distinct.join(_sketches(distinct), "line").select(
            "line", "first", "n", "words", *_SKETCH))
        links = _links(distinct, round(1 - min_similarity, 9), scratch)
        groups = workspace.store(connected_components(links, scratch))
        firsts = workspace.store(distinct.select("line", "first"))
    kept = (firsts.join(groups.withColumnRenamed("node", "line"), "line", "left")
            .groupBy(F.coalesce("component", "line").alias("component")).agg(F.min("first").alias("first"))
            .groupBy("first.__doc").agg(F.collect_list("first.pos").alias("__kept")))
    rebuilt = keyed.dropDuplicates(["__doc"]).join(kept, "__doc", "left").withColumn("__lines", F.split("text", "\n"))
    blank = F.filter(F.expr("sequence(0, size(__lines) - 1)"),
                     lambda i: ~_has_words(F.get("__lines", i)))
    stays = F.expr("array_intersect(sequence(0, size(__lines) - 1), __stay)")
    rebuilt = (rebuilt.withColumn("__stay", F.when(F.col("__kept").isNotNull(), F.array_union("__kept", blank)))
               .where(F.col("__kept").isNotNull() | F.coalesce(~_has_words(F.col("text")), F.lit(True)))
               .withColumn("text", F.when(F.col("__kept").isNull(), F.col("text")).otherwise(
                   F.array_join(F.transform(stays, lambda i: F.get("__lines", i)), "\n"))))
    if "n_chars" in docs.columns:
        rebuilt = rebuilt.withColumn("n_chars", F.coalesce(F.length("text"), F.col("n_chars"))
                                     .cast(docs.schema["n_chars"].dataType))
    return rebuilt.select(*docs.columns)


def _has_words(line: Column) -> Column:
    return line.rlike(r"[\p{L}\p{N}]")


def _normalised(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def _sketches(lines: DataFrame) -> DataFrame:
    """``(line, n, sketch0, ...)``: the number of words, and bits that tell how often the line has each of them.

    A word that occurs ``k`` times flips ``k`` bits in a row, from a place that its hash
    gives and around the end of the number; from the 65th on it flips them back.

    ``lines`` are grouped by ``line`` already, so their words are combined where they
    are.  Using ``first`` as well lets Spark read the shuffle that made ``lines``
    again, where it would otherwise make one without that column.
    """
    hashed = lines.select("line", "first.pos", F.explode(F.split("words", " ")).alias("word")).select(
        "line", "pos", F.xxhash64("word").alias("hash"))
    times = hashed.groupBy("line", "hash").agg(F.count("pos").alias("times"))
    run = "(~shiftleft(-1L, cast(times & 63 as int)) ^ if(times & 64 = 0, 0L, -1L))"
    start = "cast(hash & 63 as int)"
    placed = times.select("line", "times", F.shiftright("hash", 6).bitwiseAND(len(_SKETCH) - 1).alias("part"), F.expr(
        f"shiftleft({run}, {start}) | shiftrightunsigned({run}, 64 - {start})").alias("bits"))
    return placed.groupBy("line").agg(F.sum("times").alias("n"), *[
        F.bit_xor(F.when(F.col("part") == i, F.col("bits")).otherwise(F.lit(0).cast("bigint"))).alias(name)
        for i, name in enumerate(_SKETCH)])


def _buckets(lines: DataFrame, share: float) -> DataFrame:
    """``(line, bucket)``, with a bucket in common for any two lines that differ in at most ``share`` of their words.

    Buckets are pairs of words that follow each other; the last word is paired with
    the end.  An edit changes at most two pairs, so of a line's pairs at most
    ``2 * share`` are missing in a line like it.  If all lines order their pairs in
    the same way, the first pair that both lines have is thus among the first
    ``2 * share`` and one of either.  Pairs with an uncommon word come first, which
    keeps buckets small; how common words are needs no exact count for that.
    """
    codes = F.transform(F.split("words", " "), lambda word: _code(word).cast("int"))
    cell = lambda code: code.bitwiseAND((1 << _TABLE_BITS) - 1)
    counted = (lines.where(F.pmod("line", F.lit(_COUNTED_SHARE)) == 0).select(F.explode(codes).alias("code"))
               .groupBy(cell(F.col("code")).alias("cell")).count().collect())
    levels = [0] * (1 << _TABLE_BITS)
    for row in counted:
        levels[row["cell"]] = int(4 * math.log2(row["count"] + 1))
    table = F.split(F.lit(" ".join(map(str, levels))), " ").cast("array<int>")
    level = lambda code: F.get(table, cell(code))
    pair = lambda a, b: (F.shiftleft(F.least(level(a), level(b)).cast("bigint"), 2 * _LETTER_BITS + 1)
                         .bitwiseOR(F.shiftleft(a.cast("bigint"), _LETTER_BITS + 1)).bitwiseOR(F.coalesce(b + 1, F.lit(0))))
    coded = lines.select("line", "n", codes.alias("codes"))
    pairs = coded.select("line", "n", F.zip_with("codes", F.expr("slice(codes, 2, size(codes))"), pair).alias("pairs"))
    first = F.slice(F.sort_array(F.array_distinct("pairs")), F.lit(1), F.expr(f"cast(floor(n * {2 * share:.9f}) as int) + 1"))
    return pairs.select("line", F.explode(first).alias("bucket"))


def _links(lines: DataFrame, share: float, workspace: Workspace) -> DataFrame:
    """Links ``(a, b)`` that connect the same lines as all links between like lines do.

    First every line is compared with the least line of its buckets, and in large
    buckets with another one if the two have no connection yet.  Then lines
    that this leaves apart from their bucket's least line are compared with all
    lines of the bucket to which they have no connection yet.  So a bucket of many
    versions of one line costs a few comparisons each, not one for every pair.
    """
    traits = lines.select("line", F.struct("n", *_SKETCH).alias("traits"))
    parts, near = [], []
    with Workspace(lines.sparkSession) as scratch:
        members = scratch.store(_buckets(lines, share))
        for i in range(_PASSES):
            parts.append(workspace.store(_shared(members.where(F.pmod("bucket", F.lit(_PASSES)) == i))))
            to_least = parts[i].where("line <> least").select(F.col("line").alias("a"), F.col("least").alias("b")).distinct()
            near.append(workspace.store(_possible(to_least, traits, share)))
    links = workspace.store(_alike(reduce(DataFrame.union, near).distinct(), lines, share, workspace))
    found = workspace.store(connected_components(links, workspace))
    more = [workspace.store(_possible(_to_another(part.where(F.col("size") > _SMALL_BUCKET), found), traits, share)) for part in parts]
    links = links.union(workspace.store(_alike(reduce(DataFrame.union, more).distinct(), lines, share, workspace)))
    found = workspace.store(connected_components(links, workspace))
    rest = [_apart(part, traits, found, share, workspace) for part in parts]
    return links.union(_alike(reduce(DataFrame.union, rest).distinct(), lines, share, workspace))


def _possible(pairs: DataFrame, traits: DataFrame, share: float) -> DataFrame:
    """The ``pairs`` that may be alike by their lines' ``traits``."""
    return (pairs.join(traits.toDF("a", "a_traits"), "a").join(traits.toDF("b", "b_traits"), "b")
            .where(_may_be_alike("a_traits", "b_traits", share)).select("a", "b"))


def _to_another(shared: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs of each line with one other line of its bucket, any but the least, if ``found`` does not connect them."""
    placed = (shared.where("line <> least").select("bucket", "line").join(found.toDF("line", "component"), "line", "left")
              .withColumn("component", F.coalesce("component", "line")))
    other = placed.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("line", "bucket"), "line", "component")).alias("other"))
    return (placed.join(other, "bucket").where("component <> other.component")
            .select(F.greatest("line", "other.line").alias("a"), F.least("line", "other.line").alias("b")).distinct())


def _shared(members: DataFrame) -> DataFrame:
    """The rows of ``members`` whose bucket has several lines, with the ``least`` of these and their number."""
    least = members.groupBy("bucket").agg(F.min("line").alias("least"), F.count(F.lit(1)).alias("size")).where("size > 1")
    return members.join(least, "bucket")


def _apart(shared: DataFrame, traits: DataFrame, found: DataFrame, share: float, workspace: Workspace) -> DataFrame:
    """Pairs of a bucket's lines that may be alike and are in different components of ``found``."""
    with Workspace(shared.sparkSession) as scratch:
        placed = scratch.store(
            shared.join(traits, "line").join(found.toDF("line", "component"), "line", "left")
            .withColumn("component", F.coalesce("component", "line"))
            .join(found.toDF("least", "least_component"), "least", "left")
            .withColumn("least_component", F.coalesce("least_component", "least")))
        apart = placed.where("component <> least_component").select(
            "bucket", F.col("line").alias("a"), F.col("traits").alias("a_traits"), F.col("component").alias("a_component"))
        return workspace.store(
            apart.join(placed, (apart.bucket == placed.bucket) & (F.col("a_component") != F.col("component"))
                       & (F.col("line") != F.col("least")) & _may_be_alike("a_traits", "traits", share))
            .select(F.greatest("a", "line").alias("a"), F.least("a", "line").alias("b")).distinct())


def _may_be_alike(a: str, b: str, share: float) -> Column:
    """False only for lines that differ in more than ``share`` of their words: an edit changes two bits at most."""
    allowed = f"floor(greatest({a}.n, {b}.n) * {share:.9f})"
    changed = " + ".join(f"bit_count({a}.{name} ^ {b}.{name})" for name in _SKETCH)
    return F.expr(f"abs({a}.n - {b}.n) <= {allowed} and {changed} <= 2 * {allowed}")


def _alike(pairs: DataFrame, lines: DataFrame, share: float, workspace: Workspace) -> DataFrame:
    """The ``pairs`` whose texts differ in at most ``share`` of their words.

    Letters from hashes stand for words first.  Different words may share a letter,
    which only makes lines look more alike, so pairs that pass are compared by word.
    Pairs are stored first: Spark then knows their number and can send them to
    the texts, and otherwise moves the texts once for both sides.
    """
    x, y = F.min("words"), F.max("words")
    both = (workspace.store(pairs).withColumn("line", F.explode(F.array("a", "b")))
            .join(lines.select("line", "words"), "line").groupBy("a", "b")
            .agg(x.alias("x"), y.alias("y"), _word_letters(x).alias("x_letters"), _word_letters(y).alias("y_letters")))
    allowed = F.floor(F.greatest(F.length("x_letters"), F.length("y_letters")) * F.lit(Decimal(f"{share:.9f}"))).cast("int")
    within = lambda x, y: F.call_function("levenshtein", x, y, allowed) >= 0
    words = F.array_distinct(F.concat(F.split("x", " "), F.split("y", " ")))
    own_letters = F.size(words) == F.size(F.array_distinct(F.split(F.concat("x_letters", "y_letters"), "")))
    return (both.where(within(F.col("x_letters"), F.col("y_letters")))
            .where(own_letters | within(_placed("x", words), _placed("y", words))).select("a", "b"))


def _placed(line: str, words: Column) -> Column:
    """A letter for each word of ``line``: its place in ``words``, which are computed once for all of them."""
    places = F.transform(F.array(words), lambda known: F.transform(F.split(line, " "), lambda word: F.array_position(known, word)))
    return _letters(F.get(places, F.lit(0)))


def _code(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(1 << _LETTER_BITS))


def _letters(codes: Column) -> Column:
    return F.decode(F.unhex(F.concat(F.lit("000"), F.array_join(F.transform(codes, lambda c: F.hex(c + _FIRST_LETTER)), "000"))), "UTF-32")


def _word_letters(words: Column) -> Column:
    """One letter for each word, from its hash, so that edits of letters are edits of words."""
    return _letters(F.transform(F.split(words, " "), _code))
