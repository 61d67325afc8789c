"""Ranked search for a set of queries over all documents, exact to the last place.

Each block of documents gets bit-sliced Bloom signatures: one bitmap over the
block's rows per hash value, for the terms of a document and again for those
it repeats. The bitmaps of a query's terms show every row that holds them, and
a few more. Their sums, weighted by the terms' weights, are upper bounds of the
rows' scores. A row is scored exactly unless its bound lies below the scores
already found, so no document is lost.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from heapq import heappush, heappushpop
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xmpforge.llm.common import save_table, text_slices, utf8

# Distinct terms of the queries that are searched for in one pass: they are sent to every task.
TERMS_AT_ONCE = 200_000
# Bitmaps per signature, a power of two, and rows of a block.
SLICES = 8192
BLOCK_ROWS = 2048
# How much a document's length counts, in hundredths.
LENGTH_SHARE = 75
# ASCII letters in lower case, digits and all bytes of other characters belong to terms.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters; only A to Z are lower-cased."""
    return text.translate(TERM_BYTES).split()


def _count_terms(wanted: frozenset[bytes]):
    """How many documents of a partition hold each wanted term; the row without a term has its totals."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, documents, total = Counter(), 0, 0
        for batch in text_slices(batches, "text"):
            for text in utf8(batch.column("text")):
                found = terms(text)
                documents += bool(found)
                total += len(found)
                holders.update(wanted.intersection(found))
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *holders], pa.binary()), pa.array([documents, *holders.values()], pa.int64()),
             pa.array([total, *[0] * len(holders)], pa.int64())], ["term", "documents", "total"])

    return run


class Signatures:
    """Bitmaps over a block of documents, given as counts of their terms."""

    def __init__(self, counts: list[Counter]):
        self.size = len(counts)
        self.held = self._bitmaps(counts)
        self.repeated = self._bitmaps([[t for t, n in c.items() if n > 1] for c in counts])

    @staticmethod
    def _places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return hashes & (SLICES - 1), (hashes >> 32) & (SLICES - 1)

    def _bitmaps(self, documents: list) -> np.ndarray:
        rows = np.repeat(np.arange(self.size), [len(d) for d in documents])
        bits = np.zeros((SLICES, self.size), bool)
        for places in self._places(np.fromiter(map(hash, chain.from_iterable(documents)), np.int64, len(rows))):
            bits[places, rows] = True
        return np.packbits(bits, axis=1)

    def rows(self, wanted: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For each term, the rows that may hold it and those that may repeat it, as 0 and 1."""
        one, other = self._places(np.fromiter(map(hash, wanted), np.int64, len(wanted)))
        return tuple(np.unpackbits(b[one] & b[other], axis=1, count=self.size) for b in (self.held, self.repeated))


def _search(queries: list[dict[bytes, int]], documents: int, total: int, best: int):
    """The best rows of a partition for each query, given the weights of its terms."""
    vocabulary = list(set().union(*queries))
    number = {term: i for i, term in enumerate(vocabulary)}
    sparse = [(np.array([number[t] for t in q], int), np.array(list(q.values()), float)) for q in queries]

    def share(n: int, length: int) -> int:
        return 1_000_000_000 * n // (1000 * n + 8 * length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [[] for _ in queries]
        for batch in text_slices(batches, "text"):
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                ids, counts = block.column("doc_id").to_pylist(), [Counter(terms(t)) for t in utf8(block.column("text"))]
                lengths = [100 - LENGTH_SHARE + LENGTH_SHARE * c.total() * documents // total for c in counts]
                once = np.array([share(1, m) for m in lengths], float)
                most = np.array([share(max(c.values(), default=1), m) for c, m in zip(counts, lengths)], float)
                held, repeated = Signatures(counts).rows(vocabulary)
                for query, (places, weights), top in zip(queries, sparse, found):
                    bounds = once * (weights @ held[places]) + (most - once) * (weights @ repeated[places])
                    least = top[0][0] if len(top) == best else 1
                    likely = np.flatnonzero(bounds >= least)
                    for row in likely[np.argsort(-bounds[likely])].tolist():
                        if len(top) == best and bounds[row] < top[0][0]:
                            break
                        count, length = counts[row], lengths[row]
                        score = sum(w * share(count[t], length) for t, w in query.items() if t in count)
                        if score > 0:
                            entry = (score, -math.inf if ids[row] is None else -ids[row])
                            heappush(top, entry) if len(top) < best else heappushpop(top, entry)
        rows = [(i, None if doc == -math.inf else -doc, score) for i, top in enumerate(found) for score, doc in top]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 3,
                                         ["query", "doc_id", "score"])

    return run


def _query_blocks(items: DataFrame) -> Iterator[list[tuple[int | None, Counter]]]:
    """Queries with their terms, as many at a time as one pass takes."""
    block, size = [], 0
    for row in items.select("item_id", "text").distinct().toLocalIterator():
        count = Counter(terms((row.text or "").encode()))
        if block and size + len(count) > TERMS_AT_ONCE:
            yield block
            block, size = [], 0
        block.append((row.item_id, count))
        size += len(count)
    if block:
        yield block


def rank_documents(docs: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``best`` documents for the text of each item.

    Rare terms weigh more; repeats in a document count less each time, and
    less in long documents. Only scores above 0 count; equal scores go by
    ``doc_id``, rows without one last. Every row is a document of its own.
    Items that repeat both id and text count once; items without terms, as
    null and empty ones, find nothing.
    """
    spark, parts = docs.sparkSession, []
    texts = docs.select("doc_id", "text")
    for block in _query_blocks(items):
        wanted = frozenset(chain.from_iterable(count for _, count in block))
        counted = {r.term and bytes(r.term): (r.documents, r.total) for r in
                   texts.mapInArrow(_count_terms(wanted), "term binary, documents bigint, total bigint")
                   .groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("total").alias("total")).collect()}
        documents, total = counted.pop(None, (0, 0))
        if not total:
            break
        weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, (n, _) in counted.items()}
        queries = [{t: n * weights[t] for t, n in count.items() if t in weights} for _, count in block]
        found = texts.mapInArrow(_search(queries, documents, total, best), "query bigint, doc_id bigint, score bigint")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], "query bigint, item_id bigint")
        parts.append(save_table(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
                                .join(names, "query").select("item_id", "rank", "doc_id", "score"), "found"))
    if not parts:
        return spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.union, parts)
