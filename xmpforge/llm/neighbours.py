"""Nearest vectors by cosine, as a join of blocks of queries with blocks of all vectors.

Vectors are scaled to length 1 and rounded to 8-bit integers. One matrix
product of two blocks gives all cosines up to an error whose bound is known
from the rounding. Only pairs that may still be among the nearest are
computed again in double precision.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from xmpforge.llm.common import save_table

# Vectors that a task holds of each side, as doubles, and rows of a tile.
BLOCK_BYTES = 64_000_000
TILE = 1024


class Block:
    """Vectors of one length as doubles, and rounded to 8 bits."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        # Scaling by a power of two changes no digit of a cosine and keeps the sum of squares finite.
        self.vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
        self.norms = np.linalg.norm(self.vectors, axis=1)
        unit = self.vectors / self.norms[:, None]
        step = np.abs(unit).max(axis=1, keepdims=True) / 127
        # Products of 8-bit integers are exact in single precision, in which matrix products are fast.
        self.codes = np.rint(unit / step).astype(np.int8)
        self.step = step[:, 0]
        self.error = np.linalg.norm(unit - self.codes * step, axis=1)


def nearest_in_tile(queries: Block, rows: Block, heaps: list[list], k: int) -> None:
    """Offer the rows to each query's heap of ``(cosine, -id)``, the worst of its ``k`` best on top."""
    product = queries.codes.astype(np.float32) @ rows.codes.astype(np.float32).T
    near = product.astype(np.float64) * queries.step[:, None] * rows.step
    # |q.r - q'.r'| <= |q - q'| |r| + |q'| |r - r'|
    bound = queries.error[:, None] + (1 + queries.error[:, None]) * rows.error + 1e-9
    floor = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps])
    for q, heap in enumerate(heaps):
        others = rows.ids != queries.ids[q]
        sure = (near[q] - bound[q])[others]
        least = max(floor[q], np.partition(sure, -k)[-k]) if len(sure) >= k else floor[q]
        found = np.flatnonzero(others & (near[q] + bound[q] >= least))
        cosines = np.einsum("ij,j->i", rows.vectors[found], queries.vectors[q]) / (rows.norms[found] * queries.norms[q])
        best = np.lexsort((rows.ids[found], -cosines))[:k]
        for cosine, other in zip(cosines[best].tolist(), rows.ids[found][best].tolist()):
            (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (cosine, -other))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.values.slice(column.offsets[0].as_py(), column.offsets[-1].as_py()
                                          - column.offsets[0].as_py()), np.float64).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame, id_column: str, vector: str) -> DataFrame:
    """``(vec_id, v, size)`` of the rows with an id and a finite vector other than zero."""
    v = F.col("v")
    return (vectors.select(F.col(id_column).cast("bigint").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
            .where("vec_id is not null and size(v) > 0")
            .where(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
            .where(F.exists(v, lambda x: x != 0)).withColumn("size", F.size("v")))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows with the largest cosine to each query.

    ``is_query`` is a condition on ``vec_id``. Ties go to the smaller id.
    Vectors that are null, zero or not finite take no part, and only vectors
    of one length are compared. Repeated rows are one vector; rows that share
    an id are never each other's neighbours, and each such row offers its own.

    Queries and rows are dealt to blocks of about ``BLOCK_BYTES`` by a hash.
    Each block of queries meets each block of rows in a task of its own, and
    only the best of each meeting move on.
    """
    rows = save_table(usable_vectors(vectors, id_column, vector).distinct(), "vectors")
    asked = rows.where(is_query)
    size = F.coalesce(F.sum(F.col("size").cast("bigint")) * 8, F.lit(0)).alias("bytes")
    down = max(1, math.ceil(asked.agg(size).first().bytes / BLOCK_BYTES))
    across = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.agg(size).first().bytes / BLOCK_BYTES))
    # The two hashes are of different columns, so that a block of queries isn't a part of one block of rows.
    blocks = {"down": F.pmod(F.xxhash64("v", "vec_id"), F.lit(down)).cast("int"),
              "across": F.pmod(F.xxhash64("vec_id", "v"), F.lit(across)).cast("int")}

    def dealt(side: DataFrame, own: str, other: str, others: int):
        return (side.select("size", "vec_id", "v", blocks[own].alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)).groupBy("size", "down", "across"))

    found = dealt(asked, "down", "across", across).cogroup(dealt(rows, "across", "down", down)).applyInArrow(
        _best_of_blocks(k), "query_id bigint, vec_id bigint, score double")
    pairs = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _tiles(table: pa.Table, size: int) -> Iterator[Block]:
    for batch in table.to_batches(max_chunksize=size):
        if batch.num_rows:
            yield Block(batch.column("vec_id").to_numpy(), _matrix(batch.column("v")))


def _best_of_blocks(k: int):
    def best(asked: pa.Table, rows: pa.Table) -> pa.Table:
        tiles = list(_tiles(asked, TILE)) if rows.num_rows else []
        heaps = [[[] for _ in tile.ids] for tile in tiles]
        for part in _tiles(rows, 4 * TILE) if tiles else ():
            for tile, own in zip(tiles, heaps):
                nearest_in_tile(tile, part, own, k)
        found = [(int(q), -other, cosine) for tile, own in zip(tiles, heaps)
                 for q, heap in zip(tile.ids, own) for cosine, other in heap]
        columns = zip(*found) if found else ((), (), ())
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        ["query_id", "vec_id", "score"])

    return best
