"""Packing of token sequences into training windows with little padding.

Every task packs its own documents, a block at a time. Full windows are cut
off long documents first. For what is left, all combinations of up to three
length classes that fill a window are listed, and non-negative least squares
finds how often to use each so that together they use up the block's length
histogram. The counts are rounded down, and the documents left over are
packed greedily.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xmpforge.llm.common import text_slices, utf8
from xmpforge.llm.wordids import word_ids

CLASSES = 128
BLOCK_TOKENS = 6_000_000
# Windows that a greedy packing leaves emptier than this are cut anew, end to end.
LEAST_FILLED = 0.97


@functools.lru_cache(maxsize=1)
def combinations() -> np.ndarray:
    """Each column counts the classes of one combination of two or three that fills a window.

    Class ``k`` holds lengths of up to ``k / CLASSES`` windows.
    """
    columns = []
    for a in range(1, CLASSES):
        for b in range(a, CLASSES - a + 1):
            c = CLASSES - a - b
            if c == 0 or c >= b:
                column = np.zeros(CLASSES + 1)
                np.add.at(column, [k for k in (a, b, c) if k], 1)
                columns.append(column)
    return np.array(columns).T


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 0.05) -> np.ndarray:
    """``x >= 0`` with the least ``|a x - b|``, by growing a set of columns in use."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[used] = -np.inf
        if gain.max() <= tolerance:
            break
        used[np.argmax(gain)] = True
        while used.any():
            best = np.zeros_like(x)
            best[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            low = used & (best <= 1e-9)
            if not low.any():
                x = best
                break
            step = np.min(x[low] / np.maximum(x[low] - best[low], 1e-12))
            x = x + step * (best - x)
            used &= x > 1e-9
            x[~used] = 0
    return x


def pack_lengths(lengths: np.ndarray, window: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces ``(item, start, length)`` that hold each item of ``lengths`` once.

    Lengths are below ``window``. Items stay whole, but for those in windows
    that would stay too empty: these are laid end to end and cut.
    """
    kind = -(-lengths * CLASSES // window)
    order = np.argsort(kind, kind="stable")
    waiting = [list(g) for g in np.split(order, np.cumsum(np.bincount(kind, minlength=CLASSES + 1))[:-1])]
    table = combinations()
    counts = np.floor(non_negative_least_squares(table, np.array([len(w) for w in waiting], float)) + 1e-6)
    bins = []
    for column in np.flatnonzero(counts):
        classes = np.repeat(np.arange(CLASSES + 1), table[:, column].astype(int))
        for _ in range(int(counts[column])):
            if all(len(waiting[k]) >= table[k, column] for k in classes):
                bins.append([waiting[k].pop() for k in classes])
    room = [window - int(lengths[b].sum()) for b in bins]
    by_room: list[list[int]] = [[] for _ in range(window + 1)]
    for i, free in enumerate(room):
        by_room[free].append(i)
    open_rooms = np.array([len(x) for x in by_room])
    for item in sorted((i for w in waiting for i in w), key=lambda i: -lengths[i]):
        size = int(lengths[item])
        fits = size + int(np.argmax(open_rooms[size:] > 0))
        if open_rooms[fits]:  # the fullest sequence that still has room
            target = by_room[fits].pop()
            open_rooms[fits] -= 1
        else:
            target, fits = len(bins), window
            bins.append([])
        bins[target].append(item)
        by_room[fits - size].append(target)
        open_rooms[fits - size] += 1
    packed, loose = [], []
    for items in bins:
        if lengths[items].sum() >= LEAST_FILLED * window:
            packed.append([(int(i), 0, int(lengths[i])) for i in items])
        else:
            loose += items
    free = 0
    for item in loose:
        start = 0
        while start < lengths[item]:
            if not free:
                packed.append([])
                free = window
            size = min(free, int(lengths[item]) - start)
            packed[-1].append((int(item), start, size))
            start, free = start + size, free - size
    return packed


def _pack(tokenizer: str, end_id: int, window: int):
    end = np.array([end_id], "<u4").tobytes()

    def block(docs: list, ids: list[bytes], first: int) -> tuple[int, Iterator[pa.RecordBatch]]:
        total = np.array([len(x) // 4 for x in ids])
        sequences = [[(i, at, window)] for i, n in enumerate(total) for at in range(0, n - window + 1, window)]
        left = np.flatnonzero(total % window)
        for pieces in pack_lengths(total[left] % window, window):
            sequences.append([(int(left[i]), int(total[left[i]] // window * window) + s, n) for i, s, n in pieces])

        def rows() -> Iterator[pa.RecordBatch]:
            for lo in range(0, len(sequences), 500):
                out = []
                for k, pieces in enumerate(sequences[lo:lo + 500], first + lo):
                    offset = 0
                    for i, start, size in pieces:
                        out.append((docs[i], start, size, int(total[i]), k, offset, ids[i][4 * start:4 * (start + size)]))
                        offset += size
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in list(zip(*out))[:6]] + [pa.array([r[6] for r in out], pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        return first + len(sequences), rows()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        docs, ids, size = [], [], 0
        following = TaskContext.get().partitionId() << 40
        for batch in text_slices(batches, "text"):
            new = [x + end for x in encoder.encode(utf8(batch.column("text")))]
            docs += batch.column("doc_id").to_pylist()
            ids += new
            size += sum(map(len, new)) // 4
            if size >= BLOCK_TOKENS:
                following, rows = block(docs, ids, following)
                yield from rows
                docs, ids, size = [], [], 0
        if docs:
            yield from block(docs, ids, following)[1]

    return run


def pack(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of all documents, placed in sequences of at most ``window`` tokens.

    ``tokenizer`` is the path of a tokenizers file that every executor has.
    A document is its ids and then ``end_id``; a null text has only that one.
    Each piece has its document's ``doc_id`` and ``doc_tokens``, the
    ``start`` and ``length`` of the piece in it, the ``ids`` as little-endian
    unsigned 32-bit integers, and the ``sequence_id`` and ``offset`` where
    they go. Repeated rows and null ids are packed like any other.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _pack(tokenizer, end_id, window), """doc_id bigint, start bigint, length bigint, doc_tokens bigint,
        sequence_id bigint, offset bigint, ids binary""")
