"""Passages that occur more than once, found with suffix arrays.

A suffix array of all texts fits no machine, so texts are first cut into strings
that overlap by less than a passage.  Every window of ``min_bytes`` bytes belongs
to the place of its least hash (leftmost first); the windows of one place, taken
together, make a string of less than twice ``min_bytes``.  Equal windows have the same
least hash, so only strings with the same hash have to be compared, and each
window is part of just one string.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from orderflow.llm.storage import Workspace

_GRAM = 32
_PLACE_BITS = 24
_WINDOWS_AT_ONCE = 1 << 22
_ROWS_AT_ONCE = 100_000
#: Bytes of strings in one suffix array, and strings of one hash above which windows are counted instead.
_ARRAY_BYTES = 1 << 20
_MOST_STRINGS = 1000
#: Windows in a piece of such a string, and strings that are cut into pieces at once.
_PIECE_WINDOWS = 20
_STRINGS_AT_ONCE = 1000


def suffix_array(codes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and for each the length of the prefix that it shares with the one before.

    ``codes`` must end every string with a number of its own; ``longest`` bounds a string.
    """
    n, bits = len(codes), int(codes.max()).bit_length()
    packed = length = 63 // bits
    padded = np.concatenate([codes, np.zeros(packed, np.int64)])
    rank, ranks = np.zeros(n, np.int64), []
    for i in range(packed):
        rank = rank << bits | padded[i:n + i]
    following = None
    while True:
        pairs = rank if following is None else rank * (n + 1) + following
        order = np.argsort(pairs)
        ordered = pairs[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        ranks.append(rank)
        if length > longest:
            break
        following = np.zeros(n, np.int64)
        following[:n - length] = rank[length:] + 1
        length *= 2
    a, b = order[:-1], order[1:]
    shared = np.zeros(n, np.int64)
    for level, size in [*((r, packed << i) for i, r in reversed(list(enumerate(ranks)))), *[(codes, 1)] * (packed - 1)]:
        same = level[np.minimum(a, n - 1)] == level[np.minimum(b, n - 1)]
        step = same * size
        a, b = a + step, b + step
        shared[1:] += step
    return order, shared


def maximal_repeats(strings: list[bytes], min_length: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(length, places)`` of every maximal repeat: no longer string occurs at all its places.

    Places count through the strings, each with one more byte for its end.  A scan
    with a stack finds the intervals of suffixes that share a prefix; one whose
    suffixes all follow the same byte can be extended to the left and is left out.
    """
    ends = np.cumsum([len(s) + 1 for s in strings]) - 1
    codes = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.int64)
    codes[ends] = 256 + np.arange(len(strings))
    order, shared = suffix_array(codes, max(map(len, strings)))
    before = codes[order - 1]
    several = -1
    stack: list[list[int]] = []  # start, length and the byte before, if it is always the same
    for i in np.flatnonzero((shared >= min_length) | (np.roll(shared, 1) >= min_length)).tolist():
        length, start, left = int(shared[i]), i - 1, int(before[i - 1])
        while stack and stack[-1][1] > length:
            start, found, byte = stack.pop()
            if byte == several or byte >= 256:
                yield found, order[start:i]
            left = byte
            if stack and stack[-1][1] >= max(length, min_length):
                stack[-1][2] = byte if stack[-1][2] == byte else several
        if length >= min_length:
            if not stack or stack[-1][1] < length:
                stack.append([start, length, left])
            if stack[-1][2] != before[i]:
                stack[-1][2] = several
    end = len(order)
    while stack:
        start, found, byte = stack.pop()
        if byte == several or byte >= 256:
            yield found, order[start:end]
        if stack and stack[-1][2] != byte:
            stack[-1][2] = several


def _owned_windows(data: bytes, min_bytes: int) -> Iterator[tuple[int, int, int, int]]:
    """``(hash, start, size, place)`` of the strings that ``data`` is cut into."""
    codes, width = np.frombuffer(data, np.uint8), min_bytes - _GRAM + 1
    for first in range(0, len(data) - min_bytes + 1, _WINDOWS_AT_ONCE):
        hashes = codes[first:first + _WINDOWS_AT_ONCE + min_bytes - 1].astype(np.uint64) + np.uint64(1)
        length, factor = 1, 0x9E3779B97F4A7C15
        while length < _GRAM:
            hashes = hashes[:-length] * np.uint64(factor) + hashes[length:]
            length, factor = 2 * length, factor * factor % (1 << 64)
        hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        least = hashes >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        length = 1
        while length < width:
            step = min(length, width - length)
            least = np.minimum(least[:-step], least[step:])
            length += step
        starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        sizes = np.diff(np.append(starts, len(least))) + min_bytes - 1
        keys = (least[starts] >> np.uint64(_PLACE_BITS)).astype(np.int64)
        places = (least[starts] & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64) + first
        yield from zip(keys.tolist(), (starts + first).tolist(), sizes.tolist(), places.tolist())


def _covered(group: pd.DataFrame, min_bytes: int) -> pd.DataFrame:
    """For strings that occur once, the bytes inside maximal repeats, as spans."""
    group = group.drop_duplicates(["gram", "whole"], ignore_index=True)
    strings = list(map(bytes, group["data"]))
    firsts = np.cumsum([0] + [len(s) + 1 for s in strings])
    reach = np.zeros(firsts[-1], np.int64)
    for length, places in maximal_repeats(strings, min_bytes):
        reach[places] = np.maximum(reach[places], length)
    starts = np.flatnonzero(reach)
    string = np.searchsorted(firsts, starts, "right") - 1
    return _spans(group, string, starts - firsts[string], reach[starts])


def _spans(group: pd.DataFrame, string: np.ndarray, start: np.ndarray, length: np.ndarray) -> pd.DataFrame:
    """Overlapping spans of the same string joined."""
    end = start + length
    order = np.lexsort((start, string))
    string, start, end = string[order], start[order], end[order]
    shift = string * (1 << 32)
    furthest = np.maximum.accumulate(end + shift)
    new = np.ones(len(start), bool)
    new[1:] = start[1:] + shift[1:] > furthest[:-1]
    at = np.flatnonzero(new)
    ends = (furthest - shift)[np.append(at[1:], len(start)) - 1] if len(at) else end
    return pd.DataFrame({"gram": group["gram"].to_numpy()[string[at]], "whole": group["whole"].to_numpy()[string[at]],
                         "lead": start[at], "length": ends - start[at]})


def repeated_spans(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """``(text_id, start, length)``: bytes of each different text that lie in a passage of ``min_bytes`` that occurs again.

    ``text_id`` is the XXH64 of the text as Spark computes it.  Passages count
    within a text as well.  Spans of one text may overlap.
    """
    workspace = Workspace(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id")).where(F.octet_length("text") >= min_bytes)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["gram", "whole", "start", "size", "doc_id", "text_id"]
        for batch in batches:
            rows = []
            for doc_id, text, text_id in zip(batch["doc_id"], batch["text"], batch["text_id"]):
                data = text.encode()
                rows += [(key, xxhash.xxh3_64_intdigest(data[start:start + size]) - (1 << 63), start, size, doc_id, text_id)
                         for key, start, size, _ in _owned_windows(data, min_bytes)]
                if len(rows) >= _ROWS_AT_ONCE:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)

    strings = workspace.store(texts.mapInPandas(
        cut, "gram bigint, whole bigint, start bigint, size bigint, doc_id bigint, text_id bigint"))
    different = workspace.store(strings.groupBy("gram", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "text_id", "start", "size")).alias("at")))
    hashes = different.groupBy("gram").agg(F.count(F.lit(1)).alias("strings"), F.min("n").alias("least")).where(
        "strings > 1 and least = 1").drop("least")
    wanted = (different.join(hashes, "gram").groupBy(F.col("at.doc_id").alias("of"), F.col("at.text_id").alias("of_text"))
              .agg(F.collect_list(F.struct("gram", "whole", "n", "strings", "at.start", "at.size")).alias("parts")))
    parts = (texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_id") == F.col("of_text")))
             .select(F.col("text").cast("binary").alias("data"), F.explode("parts").alias("part")).select("part.*", "data"))
    parts = workspace.store(parts.withColumn("data", F.expr("substring(data, cast(start as int) + 1, cast(size as int))")))
    total = parts.agg(F.sum("size")).first()[0] or 0
    few = parts.where(F.col("strings") <= _MOST_STRINGS)
    compared = few.groupBy(F.pmod("gram", F.lit(total // _ARRAY_BYTES + 1))).applyInPandas(
        lambda group: _covered(group, min_bytes), "gram bigint, whole bigint, lead bigint, length bigint")
    counted = _by_windows(parts.where(F.col("strings") > _MOST_STRINGS), min_bytes, workspace)
    inside = workspace.store(compared.union(counted))
    again = different.where("n > 1").select("gram", "whole", F.lit(0).cast("bigint").alias("lead"), F.col("at.size").alias("length"))
    once = different.where("n = 1").join(inside, ["gram", "whole"]).select("gram", "whole", "lead", "length")
    return (strings.join(again.union(once), ["gram", "whole"])
            .select("text_id", (F.col("start") + F.col("lead")).alias("start"), "length").distinct())


def _by_windows(parts: DataFrame, min_bytes: int, workspace: Workspace) -> DataFrame:
    """The same spans for hashes with very many strings, whose windows are counted over all tasks.

    Strings are first cut into pieces of some windows, at fixed distances from the
    place that they share.  A piece that occurs again is one span; only windows of
    different pieces are counted one by one.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), _STRINGS_AT_ONCE):
                rows = []
                for row in batch.iloc[first:first + _STRINGS_AT_ONCE].itertuples():
                    place = next(_owned_windows(row.data, min_bytes))[3]
                    end = row.size - min_bytes + 1
                    cuts = [0, *range(place % _PIECE_WINDOWS + 1, end, _PIECE_WINDOWS), end]
                    for lead, following in zip(cuts, cuts[1:]):
                        data = row.data[lead:following + min_bytes - 1]
                        rows.append((row.gram, row.whole, row.n, lead, xxhash.xxh3_64_intdigest(data) - (1 << 63), data))
                yield pd.DataFrame(rows, columns=["gram", "whole", "n", "lead", "piece", "data"])

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(row.piece, row.n, i, xxhash.xxh3_64_intdigest(row.data[i:i + min_bytes]) - (1 << 63))
                    for row in batch.itertuples() for i in range(len(row.data) - min_bytes + 1)]
            yield pd.DataFrame(rows, columns=["piece", "n", "inner", "window"])

    pieces = workspace.store(parts.select("gram", "whole", "n", "size", "data").mapInPandas(
        cut, "gram bigint, whole bigint, n bigint, lead bigint, piece bigint, data binary"))
    different = workspace.store(pieces.groupBy("piece").agg(F.sum("n").alias("n"), F.min("data").alias("data")))
    every = different.mapInPandas(windows, "piece bigint, n bigint, inner bigint, window bigint")
    twice = every.groupBy("window").agg(F.sum("n").alias("times")).where("times > 1")
    inside = every.where("n = 1").join(twice, "window").select("piece", "inner", F.lit(min_bytes).cast("bigint").alias("length"))
    again = different.where("n > 1").select("piece", F.lit(0).cast("bigint").alias("inner"),
                                            F.octet_length("data").cast("bigint").alias("length"))
    return pieces.drop("data").join(again.union(inside), "piece").select(
        "gram", "whole", (F.col("lead") + F.col("inner")).alias("lead"), "length")


def without_repeated_passages(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """``doc_id`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary).

    Every byte that lies in a string of ``min_bytes`` bytes that starts anywhere
    else too, in the same document or another, is removed; all copies go.  Strings
    are judged on the input.  NULL counts as empty.
    """
    spans = repeated_spans(docs, min_bytes).groupBy("text_id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.xxhash64("text"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
                data = text.encode()
                kept, end, removed, n = [], 0, 0, 0
                for start, length in sorted((s["start"], s["length"]) for s in (spans if spans is not None else [])):
                    if start > end or not n:
                        kept.append(data[end:start])
                        n, removed, end = n + 1, removed + length, start + length
                    elif start + length > end:
                        removed, end = removed + start + length - end, start + length
                out.append((doc_id, len(data), removed, n, b"".join(kept) + data[end:]))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.join(spans, "text_id", "left").select("doc_id", "text", "spans").mapInPandas(
        remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
