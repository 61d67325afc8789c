"""Path expressions for sidecar files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIDECAR_EXTENSION = ".xmp"


def sidecar_path(sidecar: Column, original: Column) -> Column:
    """The sidecar a record belongs in.

    The recorded sidecar path wins, even when it is ''. Otherwise the original
    media path gets '.xmp' appended, keeping its own extension (a.jpg -> a.jpg.xmp).
    """
    return F.coalesce(sidecar, F.concat(original, F.lit(SIDECAR_EXTENSION)))


def parent_directory(path: Column) -> Column:
    """The path with its last '/' and everything after it removed ('' if none)."""
    return F.when(path.contains("/"), F.regexp_replace(path, r"/[^/]*$", "")).otherwise(F.lit(""))


def rebase_path(path: Column, prefix: str) -> Column:
    """Place a path below a prefix by plain concatenation (no separator added)."""
    return F.concat(F.lit(prefix), path)


def unsafe_path_reason(path: Column) -> Column:
    """Why a path cannot be written below a store root, or null when it can.

    'empty_path' for '', 'outside_root' when it is not absolute or has a '..'
    segment (it could resolve outside the root).
    """
    return (F.when(path == "", F.lit("empty_path"))
            .when(~path.startswith("/"), F.lit("outside_root"))
            .when(F.array_contains(F.split(path, "/"), ".."), F.lit("outside_root")))
