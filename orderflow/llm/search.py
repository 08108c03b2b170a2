"""Ranked lexical search with postings in blocks of like documents.

Each part of the documents gets postings for the terms of the queries.  A
term's postings are dealt to blocks of documents that resemble each other, and
each block keeps the greatest value that any of its documents has for every
term.  What these values add up to is the most that a document of the block can
score, so blocks that can't reach the best documents found so far are skipped
without changing the result.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window, functions as F

from orderflow.llm.storage import Workspace

#: Different terms that are searched together; a query that has more is searched alone.
_TERMS_AT_ONCE = 10_000
#: Cells in a part's table of documents and terms, and the most documents of a part.
_CELLS, _PART = 1 << 24, 4096
#: Documents of a block, about.
_BLOCK = 64
_OTHER = bytes(c for c in range(128) if not chr(c).isalnum())
_LOWERED = bytes(32 if c in _OTHER else c for c in range(256)).lower()
_NO_ID = np.iinfo(np.int64).max


def terms(text: str | None) -> list[bytes]:
    """Runs of digits, ASCII letters (lower-cased) and all characters beyond ASCII, as UTF-8."""
    return (text or "").encode().translate(_LOWERED).split()


def ranked_documents(docs: DataFrame, queries: DataFrame, best: int = 50) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``best`` documents for each ``item_id`` of ``queries``.

    A query's terms are those of all rows with its ``item_id`` (NULL is an id),
    each counted once.  With N documents that have terms, L terms in all, n in a document and df
    documents that have a term, the term's weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))``
    and adds ``weight * (10^9 * tf // (1000 * tf + 20 * (50 + 50 * n * N // L)))``
    to the score of a document that has it tf times.  Only scores above 0
    count; equal ones are ranked by ``doc_id`` (bigint, NULL last).  Rows that
    repeat a ``doc_id`` are documents of their own, and NULL texts have no terms.

    Queries are searched in sets of a bounded number of terms, each against
    all documents.  A task returns at most ``best`` documents for each query.
    """
    workspace = Workspace(docs.sparkSession)
    kind = queries.schema["item_id"].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"item_id {kind}, doc_id bigint, score bigint")
    for items in _query_sets(queries):
        ids = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], f"item int, item_id {kind}")
        part = _search(docs, [wanted for _, wanted in items], best, workspace)
        found = found.union(part.join(F.broadcast(ids), "item").select("item_id", "doc_id", "score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("item_id", "rank", "doc_id", "score"))


def _query_sets(queries: DataFrame) -> Iterator[list[tuple[object, set[bytes]]]]:
    """Ids and terms of the queries, in lists that each have a bounded number of terms."""
    items, size = [], 0
    for row in queries.select("item_id", "text").orderBy("item_id").toLocalIterator():
        wanted = set(terms(row.text))
        if items and items[-1][0] == row.item_id:
            items[-1][1].update(wanted)
        else:
            if items and size + len(wanted) > _TERMS_AT_ONCE:
                yield items
                items, size = [], 0
            items.append((row.item_id, wanted))
        size += len(wanted)
    if items:
        yield items


def _search(docs: DataFrame, queries: list[set[bytes]], best: int, workspace: Workspace) -> DataFrame:
    """``(item, doc_id, score)``: for each query, by its place in the list, the ``best`` documents of every task."""
    number = {term: i for i, term in enumerate(sorted(set().union(*queries)))}
    counted = workspace.store(_counted(docs, number))
    state = counted.agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("terms")).first()
    having = np.zeros(len(number))
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        having[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * state.docs + 2) / (2 * df + 1))) for df in having], np.int64)
    wanted = [np.array(sorted(map(number.get, query)), np.int64) for query in queries]

    def search(batches):
        searcher = _Searcher(wanted, len(weights), best)
        for batch in batches:
            _add_batch(searcher, batch, weights, state)
        yield searcher.found()

    return counted.mapInArrow(search, "item int, doc_id bigint, score bigint")


def _counted(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, terms, tfs)`` of the documents that have terms: how many, and how often those of ``number``."""
    def count(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = terms(text.as_py())
                if words:
                    times = Counter(map(number.get, words))
                    times.pop(None, None)
                    rows.append((doc_id, len(words), list(times), list(times.values())))
            kinds = pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)],
                                             names=["doc_id", "n", "terms", "tfs"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, tfs array<bigint>")


def _add_batch(searcher: "_Searcher", batch: pa.RecordBatch, weights: np.ndarray, state: Row) -> None:
    """Give the searcher the documents of ``batch`` in parts, with what each term adds to a score."""
    size = max(1, min(_PART, _CELLS // max(1, len(weights))))
    for start in range(0, len(batch), size):
        part = batch.slice(start, size)
        ids = part.column("doc_id").fill_null(_NO_ID).to_numpy()
        length = part.column("n").to_numpy(zero_copy_only=False)
        found = part.column("terms").flatten().to_numpy(zero_copy_only=False)
        times = part.column("tfs").flatten().to_numpy(zero_copy_only=False)
        rows = np.repeat(np.arange(len(part)), part.column("terms").value_lengths().to_numpy(zero_copy_only=False))
        norm = 50 + 50 * length * state.docs // state.terms
        searcher.add(ids, rows, found, weights[found] * (1_000_000_000 * times // (1000 * times + 20 * norm[rows])))


class _Postings:
    """Postings of some documents; a term's blocks are made when a query first needs them."""

    def __init__(self, size: int, rows: np.ndarray, found: np.ndarray, values: np.ndarray, partners):
        self.terms, columns = np.unique(found, return_inverse=True)
        self.table = np.zeros((size, len(self.terms)), np.int64)
        self.table[rows, columns] = values
        self.greatest = self.table.max(axis=0, initial=0)
        order = np.argsort(columns, kind="stable")
        self.docs = np.split(rows[order], np.searchsorted(columns[order], np.arange(1, len(self.terms))))
        signs = np.random.default_rng(0).choice(np.array([-1, 1], np.float32), (len(self.terms), 16))
        self._sketches = self.table.astype(np.float32) @ signs
        self._sketches /= np.linalg.norm(self._sketches, axis=1, keepdims=True) + 1
        self._partners, self._blocks = partners, {}

    def columns(self, wanted: np.ndarray) -> np.ndarray:
        """Columns of the terms that occur here."""
        return np.flatnonzero(np.isin(self.terms, wanted, assume_unique=True))

    def blocks(self, column: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents by block, the sizes of blocks, and each block's greatest values in some columns.

        These are the columns of all terms that share a query with this one.
        Documents go to the most similar of a few among them.
        """
        if column not in self._blocks:
            docs = self.docs[column]
            nearest = np.argmax(self._sketches[docs] @ self._sketches[docs[::_BLOCK]].T, axis=1)
            order = np.argsort(nearest, kind="stable")
            _, starts, sizes = np.unique(nearest[order], return_index=True, return_counts=True)
            columns = self.columns(self._partners(self.terms[column]))
            greatest = np.maximum.reduceat(self.table[np.ix_(docs[order], columns)], starts, axis=0)
            self._blocks[column] = docs[order], sizes, columns, greatest
        return self._blocks[column]


class _Searcher:
    """The best documents for each query among those added so far."""

    def __init__(self, queries: list[np.ndarray], n_terms: int, best: int):
        self._queries, self._best = queries, best
        self._with_term = [[] for _ in range(n_terms)]
        for i, query in enumerate(queries):
            for term in query:
                self._with_term[term].append(i)
        self._held = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]

    def _partners(self, term: int) -> np.ndarray:
        return np.unique(np.concatenate([self._queries[i] for i in self._with_term[term]]))

    def add(self, ids: np.ndarray, rows: np.ndarray, found: np.ndarray, values: np.ndarray) -> None:
        """Search documents with ``ids``; ``values`` is what the terms ``found`` add to the scores of ``rows``."""
        postings = _Postings(len(ids), rows, found, values, self._partners)
        for i, query in enumerate(self._queries):
            columns = postings.columns(query)
            scored = np.zeros(len(ids), bool)
            if len(self._held[i][0]) < self._best:
                # Documents with the terms that count most set a limit to skip others by.
                for column in columns[np.argsort(-postings.greatest[columns])]:
                    scored[postings.docs[column]] = True
                    if scored.sum() >= self._best:
                        break
                self._hold(i, ids, postings, columns, np.flatnonzero(scored))
            self._hold(i, ids, postings, columns, np.flatnonzero(self._reachable(i, postings, columns) & ~scored))

    def _limit(self, i: int) -> int:
        """The least score that can still be among the best."""
        scores = self._held[i][0]
        return int(scores[-1]) if len(scores) == self._best else 1

    def _reachable(self, i: int, postings: _Postings, columns: np.ndarray) -> np.ndarray:
        """Which documents lie in a block that may reach the limit.

        Terms that together can't reach it need no look: a document that does has one of the others.
        """
        limit, reachable = self._limit(i), np.zeros(len(postings.table), bool)
        order = columns[np.argsort(postings.greatest[columns])]
        for column in order[np.cumsum(postings.greatest[order]) >= limit]:
            docs, sizes, known, greatest = postings.blocks(column)
            bounds = greatest[:, np.searchsorted(known, columns)].sum(axis=1)
            reachable[docs[np.repeat(bounds >= limit, sizes)]] = True
        return reachable

    def _hold(self, i: int, ids: np.ndarray, postings: _Postings, columns: np.ndarray, rows: np.ndarray) -> None:
        """Score ``rows`` in full and keep the best."""
        scores = postings.table[np.ix_(rows, columns)].sum(axis=1)
        enough = scores >= self._limit(i)
        scores = np.concatenate([self._held[i][0], scores[enough]])
        named = np.concatenate([self._held[i][1], ids[rows[enough]]])
        order = np.lexsort((named, -scores))[:self._best]
        self._held[i] = scores[order], named[order]

    def found(self) -> pa.RecordBatch:
        items = np.repeat(np.arange(len(self._held), dtype=np.int32), [len(scores) for scores, _ in self._held])
        scores, ids = (np.concatenate([held[k] for held in self._held]) for k in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(items), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)],
                                          names=["item", "doc_id", "score"])
