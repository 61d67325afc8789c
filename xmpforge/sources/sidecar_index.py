"""An index of what every stored sidecar holds, so that a plan opens only files that changed.

A row keeps a file's size and modification time beside all that was read from
it, a hash of its bytes included. A file with another size or time is read
again. Writes compare that hash with the file itself, so a change that kept
both is noticed before anything is replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xmpforge.operators import sidecars
from xmpforge.session import materialize

FACTS = [name for name in sidecars.PARSED_SCHEMA.fieldNames() if name not in ("path", "size")]


def refresh_index(files: DataFrame, read: Callable[[DataFrame], DataFrame], index: DataFrame | None = None) -> DataFrame:
    """The saved index of ``files`` ``(path, size, modifiedAt)``, with ``opened`` for those that had to be read.

    ``read`` gets the paths to open and returns ``(path, content, size)``.
    ``index`` is the index before, if any; files that are gone lose their
    entries. The result can be passed to the next refresh and to a plan.
    """
    files = files.select("path", "size", "modifiedAt")
    known = None if index is None else index.select("path", F.col("size").alias("old_size"), F.col("modifiedAt").alias("old_time"))
    marked = files.withColumn("opened", F.lit(True)) if known is None else files.join(known, "path", "left").select(
        *files.columns, F.expr("not (old_size <=> size and old_time <=> modifiedAt) or old_time is null").alias("opened"))
    marked = materialize(marked, "listing")
    fresh = sidecars.parse_store(read(marked.where("opened").select("path"))).select("path", *FACTS)
    entries = marked.where("opened").join(fresh, "path")
    if index is not None:
        entries = entries.unionByName(marked.where("not opened").join(index.select("path", *FACTS), "path"))
    return materialize(entries, "sidecar-index")


def index_entries(index: DataFrame) -> DataFrame:
    """``(path, opened, fault, <managed fields>)``; ``fault`` says why a file can't be used, and its fields are null."""
    fault = F.when(~F.col("status").isin("ok", "empty"), F.col("status"))
    return index.select("path", "opened", fault.alias("fault"), *sidecars.FIELD_NAMES)
