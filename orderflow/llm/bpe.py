"""Byte-level BPE by prefix dynamic programming.

A byte string has one valid BPE encoding, and every prefix of that encoding is
itself the encoding of the bytes it covers.  So it is enough to store the last
token of each byte prefix: the encoding of a string is read off backwards, more
bytes are appended without touching what is stored, and after an edit only the
prefixes behind it are computed anew.
"""

import base64
from functools import cached_property, lru_cache
from itertools import takewhile

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

#: Pattern that cuts a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Entries of a cache: with pieces below 100 characters, some 50 MB in a process.
_CACHED = 200_000
#: Texts whose tokens are held at once.
_TEXTS_AT_ONCE = 256


class Vocabulary:
    """Tokens and merge ranks, from lines of a base64 token and its rank."""

    def __init__(self, rank_lines: bytes):
        pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._width = 1 + max(self.tokens, default=0)
        self._valid: dict[int, bool] = {}
        self._pieces: dict[str, list[int]] = {}

    @cached_property
    def _tails(self) -> dict[bytes, int]:
        """Every end of a token, with the token's rank where that end is a token itself, else -1."""
        return {token[i:]: -1 for token in self.ranks for i in range(len(token))} | self.ranks

    def _merged(self, data: bytes) -> list[int]:
        """BPE of one or two tokens' bytes by its definition: merge the pair of least rank, again and again."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], float("inf")), i) for i in range(len(parts) - 1))
            if rank == float("inf"):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def _is_valid(self, before: int, token: int) -> bool:
        """Whether two tokens that meet (``before`` is -1 for the first one) are encoded as just these."""
        if len(self._valid) >= _CACHED:
            self._valid.clear()
        pair = [before, token] if before >= 0 else [token]
        valid = self._valid[before * self._width + token] = self._merged(self.decode(pair)) == pair
        return valid

    def last_tokens(self, data: bytes, known: list[int] = ()) -> list[int]:
        """The last token of the encoding of every prefix of ``data``; ``known`` holds those of the first prefixes."""
        last, tails, seen, width = list(known), self._tails, self._valid, self._width
        for end in range(len(last) + 1, len(data) + 1):
            start = end
            while True:
                start -= 1
                token = tails.get(data[start:end])
                if token is None:
                    raise ValueError(f"the vocabulary has no token for byte {data[end - 1]}")
                if token >= 0:
                    before = last[start - 1] if start else -1
                    valid = seen.get(before * width + token)
                    if valid or valid is None and self._is_valid(before, token):
                        last.append(token)
                        break
        return last

    def read_off(self, data: bytes, last: list[int]) -> list[int]:
        """Tokens of ``data`` from its prefixes' last tokens; a piece that is a token as a whole stays whole."""
        if data in self.ranks:
            return [self.ranks[data]]
        ids, end = [], len(data)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``; strings of special tokens are ordinary text."""
        ids, pieces = [], self._pieces
        for piece in _splitter().findall(text):
            found = pieces.get(piece)
            if found is None:
                if len(pieces) >= _CACHED:
                    pieces.clear()
                data = piece.encode()
                found = [self.ranks[data]] if data in self.ranks else self.read_off(data, self.last_tokens(data))
                if len(piece) < 100:
                    pieces[piece] = found
            ids += found
        return ids

    def decode(self, ids) -> bytes:
        """Bytes of the tokens ``ids``."""
        return b"".join(map(self.tokens.__getitem__, ids))


class EncodedText:
    """A text with its prefixes' last tokens, so that an edit encodes only what it touches."""

    def __init__(self, vocabulary: Vocabulary, text: str, pieces: list[tuple[str, list[int]]] | None = None):
        self.vocabulary, self.text = vocabulary, text
        self.pieces = pieces if pieces is not None else [
            (p, vocabulary.last_tokens(p.encode())) for p in _splitter().findall(text)]

    def ids(self) -> list[int]:
        return [i for piece, last in self.pieces for i in self.vocabulary.read_off(piece.encode(), last)]

    def append(self, more: str) -> "EncodedText":
        return self.edit(len(self.text), len(self.text), more)

    def edit(self, start: int, end: int, new: str) -> "EncodedText":
        """This text with ``text[start:end]`` replaced by ``new``.

        A piece depends on at most its first three characters and the one behind
        it, so pieces well before the edit stay; behind the edit, pieces are taken
        over from the first cut that both texts share.
        """
        text, shift = self.text[:start] + new + self.text[end:], len(new) - (end - start)
        starts, at = [], 0
        for piece, _ in self.pieces:
            starts.append(at)
            at += len(piece)
        kept = sum(1 for _ in takewhile(lambda i: max(starts[i] + 3, starts[i] + len(self.pieces[i][0]) + 1) <= start,
                                        range(len(starts))))
        old = {s: i for i, s in enumerate(starts)}
        pieces = self.pieces[:kept]
        for found in _splitter().finditer(text, sum(len(p) for p, _ in pieces)):
            before = found.start() - shift
            if found.start() >= start + len(new) and before in old:
                return EncodedText(self.vocabulary, text, pieces + self.pieces[old[before]:])
            data, known = found.group().encode(), []
            if found.start() in old:
                piece, last = self.pieces[old[found.start()]]
                same = sum(1 for _ in takewhile(lambda xy: xy[0] == xy[1], zip(piece.encode(), data)))
                known = last[:same]
            pieces.append((found.group(), self.vocabulary.last_tokens(data, known)))
        return EncodedText(self.vocabulary, text, pieces)


@lru_cache(1)
def _splitter():
    return regex.compile(SPLIT_PATTERN)


@lru_cache(1)
def _vocabulary(rank_lines: bytes) -> Vocabulary:
    return Vocabulary(rank_lines)


class Tokenizer:
    """Encodes and decodes columns with the vocabulary in ``rank_file``.

    The file is read where the job starts and sent to the executors, which
    needs a few MB whatever the number of documents.
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        with open(rank_file, "rb") as file:
            self._rank_lines = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Token ids of a text column as ``array<int>``; NULL counts as empty."""
        rank_lines = self._rank_lines

        @F.pandas_udf("array<int>")
        def ids_of(texts: pd.Series) -> pd.Series:
            encode = _vocabulary(rank_lines.value).encode
            return texts.map(lambda text: np.array(encode(text), np.int32))

        return ids_of(F.coalesce(text, F.lit("")))

    def with_tokens(self, docs: DataFrame, decoded: bool = False) -> DataFrame:
        """``docs`` with the ``token_ids`` of their text (NULL counts as empty), instead of any column of that name.

        If asked for, ``decoded`` holds the bytes that the ids stand for.  A task
        needs one Python process for both, which holds the tokens of a few texts at a time.
        """
        rank_lines = self._rank_lines
        added = [T.StructField("token_ids", T.ArrayType(T.IntegerType()))] + [T.StructField("decoded", T.BinaryType())] * decoded
        kept = [f for f in docs.schema.fields if f.name not in [a.name for a in added]]
        schema = T.StructType(kept + added)

        def tokenize(batches):
            vocabulary = _vocabulary(rank_lines.value)
            for batch in batches:
                for start in range(0, len(batch), _TEXTS_AT_ONCE):
                    part = batch.slice(start, _TEXTS_AT_ONCE)
                    ids = [np.array(vocabulary.encode(text.as_py() or ""), np.int32) for text in part.column("text")]
                    columns = [part.column(f.name) for f in kept] + [pa.array(ids, pa.list_(pa.int32()))]
                    if decoded:
                        columns.append(pa.array([vocabulary.decode(row.tolist()) for row in ids], pa.binary()))
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)

        return docs.mapInArrow(tokenize, schema)

    def decode(self, ids: Column) -> Column:
        """The bytes of a column of token ids; NULL counts as empty."""
        rank_lines = self._rank_lines

        @F.pandas_udf("binary")
        def bytes_of(rows: pd.Series) -> pd.Series:
            decode = _vocabulary(rank_lines.value).decode
            return rows.map(lambda row: decode(row.tolist()))

        return bytes_of(F.coalesce(ids, F.array().cast("array<int>")))
