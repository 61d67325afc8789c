"""Path sets: which sidecars an export targets and how they meet the store.

The store is any DataFrame of ``(path, ...)`` rows, one per stored file:
the ``sidecar_file`` table, or files scanned by
``xmpforge.sources.sidecar_store``. Paths are compared exactly (no case
folding or Unicode normalization), always with joins on the path, so the
work is a shuffle by path on each side and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from xmpforge.functions import paths
from xmpforge.operators.records import SELECTED_ASSETS_CTE
from xmpforge.operators.selection import select_assets

PREVIEW_PREFIX = "/preview"


def distinct_sidecar_paths(records: DataFrame) -> DataFrame:
    """``(path)``: each SourceFile once, '' included."""
    return records.select(F.col("SourceFile").alias("path")).distinct()


def wanted_paths(records: DataFrame) -> DataFrame:
    """``(path)``: distinct non-empty SourceFile values, the files an export writes."""
    return (records.filter(F.col("SourceFile") != "")
            .select(F.col("SourceFile").alias("path")).distinct())


def existing_sidecars(records: DataFrame, store: DataFrame) -> DataFrame:
    """``(path, size)``: wanted paths with a stored file, empty files included."""
    return wanted_paths(records).join(store.select("path", "size"), "path", "inner")


def absent_sidecars(records: DataFrame, store: DataFrame) -> DataFrame:
    """``(path)``: wanted paths with no stored file yet."""
    return wanted_paths(records).join(store.select("path"), "path", "left_anti")


def pair_sidecars(records: DataFrame, store: DataFrame) -> DataFrame:
    """``(SourceFile, existed, size)`` per record with a non-empty path."""
    files = store.select(F.col("path").alias("SourceFile"), "size",
                         F.lit(True).alias("found"))
    return (records.filter(F.col("SourceFile") != "").select("SourceFile")
            .join(files, "SourceFile", "left")
            .select("SourceFile", F.coalesce("found", F.lit(False)).alias("existed"), "size"))


def discover_sidecars(asset: DataFrame, sidecar_file: DataFrame) -> DataFrame:
    """``(id, path, size, modifiedAt)``: stored sidecars of live assets whose catalog row names none."""
    unknown = select_assets(asset, "unknown").select("id", F.concat("originalPath", F.lit(".xmp")).alias("path"))
    return unknown.join(sidecar_file.select("path", "size", "modifiedAt"), "path").select("id", "path", "size", "modifiedAt")


def working_set(records: DataFrame, store: DataFrame) -> DataFrame:
    """``(path, content, existed)``: stored bytes, or zero bytes for absent paths."""
    files = store.select("path", "content", F.lit(True).alias("found"))
    return (wanted_paths(records).join(files, "path", "left")
            .select("path", F.coalesce("content", F.lit(b"").cast("binary")).alias("content"),
                    F.coalesce("found", F.lit(False)).alias("existed")))


def directories_to_create(records: DataFrame, store: DataFrame) -> DataFrame:
    """``(dir)``: parent folders of absent sidecars ('' for a path without '/')."""
    return (absent_sidecars(records, store)
            .select(paths.parent_directory(F.col("path")).alias("dir")).distinct())


def orphan_sidecars(records: DataFrame, store: DataFrame) -> DataFrame:
    """``(path, size, modifiedAt)``: stored files no record targets."""
    targeted = records.select(F.col("SourceFile").alias("path"))
    return store.select("path", "size", "modifiedAt").join(targeted, "path", "left_anti")


def trashed_asset_sidecars(asset: DataFrame, records: DataFrame, store: DataFrame) -> DataFrame:
    """``(path, id, deletedAt, size)``: stored sidecars of trashed assets only.

    A file counts when a trashed asset points at it and no export record
    targets the same path.
    """
    trashed = asset.filter(F.col("deletedAt").isNotNull()).select(
        paths.sidecar_path(F.col("sidecarPath"), F.col("originalPath")).alias("path"),
        "id", "deletedAt")
    targeted = records.select(F.col("SourceFile").alias("path"))
    return (trashed.join(store.select("path", "size"), "path", "inner")
            .join(targeted, "path", "left_anti").select("path", "id", "deletedAt", "size"))


def restore_missing_sidecars(records_with_id: DataFrame, asset: DataFrame,
                             store: DataFrame) -> DataFrame:
    """``(id, path)``: exported assets whose recorded sidecar file is gone."""
    known = (select_assets(asset).filter(F.col("sidecarPath") != "")
             .select("id", F.col("sidecarPath").alias("path")))
    exported = records_with_id.select("id")
    return (known.join(exported, "id", "left_semi")
            .join(store.select("path"), "path", "left_anti").select("id", "path"))


def shared_sidecar_paths(records_with_id: DataFrame) -> DataFrame:
    """``(path, records, assets)``: paths two or more records would write.

    Counting comes first, with a partial aggregation; ids are only collected
    for the paths that turn out to be shared.
    """
    counts = (records_with_id.groupBy(F.col("SourceFile").alias("path"))
              .agg(F.count(F.lit(1)).alias("records")).filter(F.col("records") >= 2))
    ids = (records_with_id.select(F.col("SourceFile").alias("path"), "id")
           .join(counts.select("path"), "path", "left_semi")
           .groupBy("path").agg(F.sort_array(F.collect_list("id")).alias("assets")))
    return counts.join(ids, "path").select("path", "records", "assets")


def preview_paths(records: DataFrame, prefix: str = PREVIEW_PREFIX) -> DataFrame:
    """``(path, preview_path)``: each wanted path placed below the preview prefix."""
    return wanted_paths(records).select(
        "path", paths.rebase_path(F.col("path"), prefix).alias("preview_path"))


def sample_preview(records: DataFrame, prefix: str = PREVIEW_PREFIX, n: int = 3) -> DataFrame:
    """``(rank, preview_path)``: the ``n`` smallest preview paths, a quick look."""
    top = preview_paths(records, prefix).select("preview_path").orderBy("preview_path").limit(n)
    # The window sees at most n rows: the limit above has already run.
    return top.select(F.row_number().over(Window.orderBy("preview_path")).cast("int")
                      .alias("rank"), "preview_path")


def count_targets(records: DataFrame, store: DataFrame) -> DataFrame:
    """``(records, paths, existing, absent)`` in one row, zeros when nothing is targeted."""
    by_path = (records.groupBy(F.col("SourceFile").alias("path"))
               .agg(F.count(F.lit(1)).alias("n")))
    files = store.select("path", F.lit(True).alias("found"))
    joined = by_path.join(files, "path", "left")
    wanted = F.col("path") != ""
    return joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("records"),
        F.count(F.lit(1)).alias("paths"),
        F.count(F.when(wanted & F.col("found").isNotNull(), 1)).alias("existing"),
        F.count(F.when(wanted & F.col("found").isNull(), 1)).alias("absent"))


# --- reference SQL (DuckDB dialect), used to test the jobs above ---------------------

_WANTED = ", wanted AS (SELECT DISTINCT SourceFile AS path FROM records WHERE SourceFile <> '')\n"


def _with_records(body: str, wanted: bool = False) -> str:
    return "WITH " + SELECTED_ASSETS_CTE + (_WANTED if wanted else "") + body


DISTINCT_SIDECAR_PATHS_SQL = _with_records("SELECT DISTINCT SourceFile AS path FROM records")

SHARED_SIDECAR_PATHS_SQL = _with_records("""
SELECT SourceFile AS path, count(*) AS records, list_sort(list(id)) AS assets
FROM records GROUP BY SourceFile HAVING count(*) >= 2
""")

EXISTING_SIDECARS_SQL = _with_records(
    "SELECT w.path, f.size FROM wanted w JOIN sidecar_file f ON f.path = w.path", wanted=True)

ABSENT_SIDECARS_SQL = _with_records(
    "SELECT path FROM wanted w WHERE NOT EXISTS (SELECT 1 FROM sidecar_file f WHERE f.path = w.path)",
    wanted=True)

PAIR_SIDECARS_SQL = _with_records("""
SELECT r.SourceFile, f.path IS NOT NULL AS existed, f.size
FROM records r LEFT JOIN sidecar_file f ON f.path = r.SourceFile WHERE r.SourceFile <> ''
""")

WORKING_SET_SQL = _with_records("""
SELECT w.path, coalesce(f.content, ''::BLOB) AS content, f.path IS NOT NULL AS existed
FROM wanted w LEFT JOIN sidecar_file f ON f.path = w.path
""", wanted=True)

DIRECTORIES_TO_CREATE_SQL = _with_records("""
SELECT DISTINCT CASE WHEN contains(path, '/') THEN regexp_replace(path, '/[^/]*$', '') ELSE '' END AS dir
FROM wanted w WHERE NOT EXISTS (SELECT 1 FROM sidecar_file f WHERE f.path = w.path)
""", wanted=True)

ORPHAN_SIDECARS_SQL = _with_records("""
SELECT path, size, modifiedAt FROM sidecar_file f
WHERE NOT EXISTS (SELECT 1 FROM records r WHERE r.SourceFile = f.path)
""")

TRASHED_ASSET_SIDECARS_SQL = _with_records("""
SELECT f.path, a.id, a.deletedAt, f.size
FROM asset a JOIN sidecar_file f ON f.path = coalesce(a.sidecarPath, a.originalPath || '.xmp')
WHERE a.deletedAt IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM records r WHERE r.SourceFile = f.path)
""")

RESTORE_MISSING_SIDECARS_SQL = _with_records("""
SELECT r.id, r.sidecarPath AS path FROM records r
WHERE r.sidecarPath <> ''
  AND NOT EXISTS (SELECT 1 FROM sidecar_file f WHERE f.path = r.sidecarPath)
""")

COUNT_TARGETS_SQL = _with_records("""
SELECT (SELECT count(*) FROM records) AS records,
       (SELECT count(DISTINCT SourceFile) FROM records) AS paths,
       (SELECT count(*) FROM wanted w WHERE EXISTS (SELECT 1 FROM sidecar_file f WHERE f.path = w.path))
         AS existing,
       (SELECT count(*) FROM wanted w WHERE NOT EXISTS (SELECT 1 FROM sidecar_file f WHERE f.path = w.path))
         AS absent
""", wanted=True)

PREVIEW_PATHS_SQL = _with_records("SELECT path, '/preview' || path AS preview_path FROM wanted",
                                  wanted=True)

SAMPLE_PREVIEW_SQL = _with_records("""
SELECT CAST(row_number() OVER (ORDER BY preview_path) AS INTEGER) AS rank, preview_path
FROM (SELECT '/preview' || path AS preview_path FROM wanted ORDER BY preview_path LIMIT 3)
""", wanted=True)
