"""Helpers shared by the text operators: saved tables, batches of bounded size, words."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from xmpforge.session import shared_work_dir

# Text bytes that a Python step turns into objects at once.
SLICE_BYTES = 4_000_000


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts lineage with files that every executor reaches, so a lost
    executor costs only its running tasks.
    """
    path = shared_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``limit`` bytes of text each (one row at least)."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if i > start and total + size > limit:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < batch.num_rows:
            yield batch.slice(start)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a column as UTF-8 bytes; null becomes an empty text.

    ``bytes.split()`` on them cuts at exactly the characters U+0009 to U+000D
    and the blank, which is how all operators here define words.
    """
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


class Memo(dict):
    """What a worker remembers, in two generations: when one is full, only the one before it is forgotten."""

    def __init__(self, size: int):
        super().__init__()
        self.size, self.older = size, {}

    def missing(self, keys: set) -> set:
        """The ``keys`` that have to be worked out; the others are in this generation afterwards."""
        if len(self) > self.size:
            self.older = dict(self)
            self.clear()
        new = keys - self.keys()
        again = new & self.older.keys()
        self.update((key, self.older[key]) for key in again)
        return new - again
