"""Tag operators: link resolution, per-asset tag lists and tag-table audits.

Tags are attached to assets through the ``tag_asset`` link table, which is
the largest catalog table and is skewed: a few library-wide tags (such as
'Favorites') hold a large share of all links. Spark picks the join with ``tag``
by its size in bytes and splits hot keys; every aggregation groups by a key whose
groups stay small (the asset) or aggregates partially before the shuffle.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from xmpforge.functions.text import STRIP_CHARS_CLASS
from xmpforge.operators.selection import select_assets
from xmpforge.session import materialize

# Below this many links a tag's approximate usage is replaced by its exact count.
EXACT_BELOW = 100
# Relative standard deviation of the usage sketch (HyperLogLog++ with 2^14
# registers, about 0.8% standard error).
SKETCH_RSD = 0.01
# Sketches of 13 KB each that one task makes, about.
TASK_SKETCHES = 2000
# A tag with so many links is sketched by many tasks.
HOT_LINKS = 1_000_000


def link_values(tag_asset: DataFrame, tag: DataFrame) -> DataFrame:
    """``(assetsId, tagsId, value)``: every link with its tag's value.

    The value is null when the tag is missing or its value is null.
    """
    tags = tag.select(F.col("id").alias("tagsId"), "value")
    return tag_asset.select("assetsId", "tagsId").join(tags, "tagsId", "left")


def collect_tag_lists(tag_asset: DataFrame, tag: DataFrame, collation: str | None = None) -> DataFrame:
    """``(assetsId, TagsList)`` for every asset with a non-null tag value.

    Values keep repeats and sort by code point (binary UTF-8 order), or as
    the ``collation`` says, such as 'UNICODE' or 'sv'; then the code points
    order values that it holds equal. Assets without values get no row,
    never an empty list.
    """
    values = link_values(tag_asset, tag).filter(F.col("value").isNotNull()).groupBy("assetsId")
    if collation is None:
        return values.agg(F.sort_array(F.collect_list("value")).alias("TagsList"))
    keyed = F.collect_list(F.struct(F.collate("value", collation).alias("key"), "value"))
    return values.agg(F.transform(F.sort_array(keyed), lambda x: x.value).alias("TagsList"))


def asset_tag_values(asset: DataFrame, tag_asset: DataFrame, tag: DataFrame) -> DataFrame:
    """``(id, value)``: one row per link of each live asset, null for broken links.

    An asset with no links gives one row with a null value.
    """
    assets = select_assets(asset).select("id")
    links = link_values(tag_asset, tag).select(F.col("assetsId").alias("id"), "value")
    return assets.join(links, "id", "left")


def tag_lists(asset: DataFrame, tag_asset: DataFrame, tag: DataFrame) -> DataFrame:
    """``(id, TagsList)`` for live assets with at least one tag value."""
    lists = collect_tag_lists(tag_asset, tag).withColumnRenamed("assetsId", "id")
    return lists.join(select_assets(asset).select("id"), "id", "left_semi")


def _live_links(asset: DataFrame, tag_asset: DataFrame) -> DataFrame:
    """Links whose asset is live."""
    live = select_assets(asset).select(F.col("id").alias("assetsId"))
    return tag_asset.select("assetsId", "tagsId").join(live, "assetsId", "left_semi")


def _live_values(asset: DataFrame, tag_asset: DataFrame, tag: DataFrame) -> DataFrame:
    """``(assetsId, value)`` non-null tag values of live assets, repeats kept."""
    live = select_assets(asset).select(F.col("id").alias("assetsId"))
    return (link_values(tag_asset, tag).filter(F.col("value").isNotNull())
            .join(live, "assetsId", "left_semi").select("assetsId", "value"))


def repeated_tag_values(asset: DataFrame, tag_asset: DataFrame, tag: DataFrame) -> DataFrame:
    """``(id, value, times)``: values a live asset's tag list holds two or more times."""
    return (_live_values(asset, tag_asset, tag)
            .groupBy(F.col("assetsId").alias("id"), "value")
            .agg(F.count(F.lit(1)).cast("int").alias("times"))
            .filter(F.col("times") >= 2))


def dangling_tag_links(asset: DataFrame, tag_asset: DataFrame, tag: DataFrame) -> DataFrame:
    """``(assetsId, tagsId, missing)`` for links to a missing tag and/or asset.

    Trashed assets still exist. ``missing`` is 'tag', 'asset' or 'both'.
    """
    tags = tag.select(F.col("id").alias("tagsId"), F.lit(True).alias("tag_found"))
    assets = asset.select(F.col("id").alias("assetsId"), F.lit(True).alias("asset_found"))
    links = (tag_asset.select("assetsId", "tagsId")
             .join(tags, "tagsId", "left").join(assets, "assetsId", "left"))
    no_tag = F.col("tag_found").isNull()
    no_asset = F.col("asset_found").isNull()
    missing = (F.when(no_tag & no_asset, F.lit("both")).when(no_tag, F.lit("tag"))
               .when(no_asset, F.lit("asset")))
    return (links.withColumn("missing", missing).filter(F.col("missing").isNotNull())
            .select("assetsId", "tagsId", "missing"))


def tag_usage(asset: DataFrame, tag_asset: DataFrame, tag: DataFrame) -> DataFrame:
    """``(id, value, assets)``: distinct live assets per tag row, 0 when unused.

    Distinct counting groups by (tag, asset) first, so a hot tag's links are
    spread over many tasks before the per-tag counts are combined.
    """
    counts = (_live_links(asset, tag_asset)
              .groupBy("tagsId").agg(F.countDistinct("assetsId").alias("assets")))
    return (tag.select("id", "value")
            .join(counts.withColumnRenamed("tagsId", "id"), "id", "left")
            .select("id", "value", F.coalesce("assets", F.lit(0)).cast("long").alias("assets")))


def _deal_out_tags(links: DataFrame, tags: int) -> DataFrame:
    """Bring each tag's links together, about ``TASK_SKETCHES`` of the ``tags`` in a task at most."""
    # More partitions than a join has: else Spark would keep the join's own partitions and merge them.
    width = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return links.repartition(width + 1 + tags // TASK_SKETCHES, "tagsId")


def approx_tag_usage(asset: DataFrame, tag_asset: DataFrame, tag: DataFrame) -> DataFrame:
    """``(id, value, assets)`` like :func:`tag_usage`, with a sketch for big tags.

    Links are counted first. Tags with fewer than ``EXACT_BELOW`` are counted
    exactly, the others get a HyperLogLog++ estimate. A sketch takes far more
    memory than a count, so these tags are dealt out to the tasks; only the
    few from ``HOT_LINKS`` on are sketched where their links are, and their
    sketches merged.
    """
    links = materialize(_live_links(asset, tag_asset), "live-links")
    counts = materialize(links.groupBy("tagsId").agg(F.count(F.lit(1)).alias("links")), "tag-links")
    few, hot = F.col("links") < EXACT_BELOW, F.col("links") >= HOT_LINKS

    def links_of(chosen: Column) -> DataFrame:
        return links.join(counts.filter(chosen).select("tagsId"), "tagsId", "left_semi")

    sketch = F.approx_count_distinct("assetsId", SKETCH_RSD).alias("assets")
    est = (links_of(few).groupBy("tagsId").agg(F.countDistinct("assetsId").alias("assets"))
           .union(_deal_out_tags(links_of(~few & ~hot), counts.filter(~few & ~hot).count()).groupBy("tagsId").agg(sketch))
           .union(links_of(~few & hot).groupBy("tagsId").agg(sketch))
           .select(F.col("tagsId").alias("id"), F.col("assets").cast("double")))
    return (tag.select("id", "value").join(est, "id", "left")
            .select("id", "value", F.coalesce("assets", F.lit(0.0)).alias("assets")))


def top_tags(asset: DataFrame, tag_asset: DataFrame, tag: DataFrame, n: int = 10) -> DataFrame:
    """``(rank, value, assets)``: the ``n`` tag texts on most live assets' tag lists.

    Ties go to the smaller value in code point order. The top-n is taken
    with a per-partition bounded sort, never a global sort of all values.
    """
    usage = (_live_values(asset, tag_asset, tag)
             .groupBy("value").agg(F.countDistinct("assetsId").alias("assets")))
    top = usage.orderBy(F.col("assets").desc(), F.col("value").asc()).limit(n)
    # The window sees at most n rows: the limit above has already run.
    ranked = top.withColumn(
        "rank", F.row_number().over(
            Window.orderBy(F.col("assets").desc(), F.col("value").asc())).cast("int"))
    return ranked.select("rank", "value", "assets")


@F.pandas_udf(T.StringType())
def canonical_tag_text(values: pd.Series) -> pd.Series:
    """NFC, then strip surrounding white space, then Unicode default lower case."""
    return values.map(lambda v: None if v is None else
                      unicodedata.normalize("NFC", v).strip().lower())


def tag_value_variants(tag: DataFrame) -> DataFrame:
    """``(value, canonical, tags)``: distinct values sharing a canonical form.

    Canonical forms are computed once per distinct value (Arrow-batched), and
    groups are found with an aggregation and a join, not a window, so one
    crowded canonical form never lands in one task.
    """
    values = (tag.filter(F.col("value").isNotNull()).groupBy("value")
              .agg(F.count(F.lit(1)).alias("tags"))
              .withColumn("canonical", canonical_tag_text("value")))
    shared = (values.groupBy("canonical").agg(F.count(F.lit(1)).alias("variants"))
              .filter(F.col("variants") >= 2).select("canonical"))
    return values.join(shared, "canonical", "left_semi").select("value", "canonical", "tags")


def tag_ancestry(tag: DataFrame) -> DataFrame:
    """``(id, ancestorId, depth)``: every tag reachable through parent links.

    A parent id that names no tag ends the chain. In a cycle each ancestor is
    listed once, at its smallest depth, and a tag may be its own ancestor.

    Every round doubles the depth reached: ancestors at exactly the current
    depth are joined with their own ancestors. The rounds end when none is
    added, so a chain of any length takes few of them.
    """
    links = tag.select("id", F.col("parentId").alias("ancestorId")).where("ancestorId is not null").distinct()
    known = tag.select(F.col("id").alias("ancestorId")).distinct()
    reached = materialize(links.join(known, "ancestorId", "left_semi").select("id", "ancestorId", F.lit(1).alias("depth")))
    count, depth = reached.count(), 1
    while True:
        above = reached.select(F.col("id").alias("middle"), "ancestorId", F.col("depth").alias("further"))
        longer = (reached.where(F.col("depth") == depth).select("id", F.col("ancestorId").alias("middle"))
                  .join(above, "middle").select("id", "ancestorId", (F.col("further") + depth).alias("depth")))
        reached = materialize(reached.union(longer).groupBy("id", "ancestorId").agg(F.min("depth").alias("depth")))
        before, count, depth = count, reached.count(), 2 * depth
        if count == before:
            return reached


def tag_path_mismatch(tag: DataFrame) -> DataFrame:
    """``(id, value, parentId, problem)``: tags whose slash path disagrees with the parent.

    'missing_parent': the parent id names no tag; 'no_parent': a root whose
    value contains '/'; 'prefix': the value is not the parent's value, '/',
    and its own last segment.
    """
    parents = tag.select(F.col("id").alias("parentId"), F.col("value").alias("parent_value"),
                         F.lit(True).alias("parent_found"))
    t = tag.filter(F.col("value").isNotNull()).select("id", "value", "parentId")
    joined = t.join(parents, "parentId", "left")
    last = F.regexp_extract(F.col("value"), r"[^/]*$", 0)
    expected = F.concat(F.col("parent_value"), F.lit("/"), last)
    problem = (F.when(F.col("parentId").isNotNull() & F.col("parent_found").isNull(),
                      F.lit("missing_parent"))
               .when(F.col("parentId").isNull() & F.col("value").contains("/"), F.lit("no_parent"))
               .when(F.col("parent_found") & ~F.col("value").eqNullSafe(expected),
                     F.lit("prefix")))
    return (joined.withColumn("problem", problem).filter(F.col("problem").isNotNull())
            .select("id", "value", "parentId", "problem"))


# --- reference SQL (DuckDB dialect), used to test the jobs above ---------------------

_LIVE = ("sel AS (SELECT id FROM asset WHERE deletedAt IS NULL "
         "AND originalPath NOT IN ('', '*'))")

ASSET_TAG_VALUES_SQL = f"""
WITH {_LIVE}
SELECT s.id, t.value FROM sel s
LEFT JOIN tag_asset ta ON ta.assetsId = s.id LEFT JOIN tag t ON t.id = ta.tagsId
"""

TAG_LISTS_SQL = f"""
WITH {_LIVE}
SELECT ta.assetsId AS id, list_sort(list(t.value)) AS TagsList
FROM tag_asset ta JOIN tag t ON t.id = ta.tagsId JOIN sel s ON s.id = ta.assetsId
WHERE t.value IS NOT NULL GROUP BY ta.assetsId
"""

REPEATED_TAG_VALUES_SQL = f"""
WITH {_LIVE}
SELECT ta.assetsId AS id, t.value, CAST(count(*) AS INTEGER) AS times
FROM tag_asset ta JOIN tag t ON t.id = ta.tagsId JOIN sel s ON s.id = ta.assetsId
WHERE t.value IS NOT NULL GROUP BY ta.assetsId, t.value HAVING count(*) >= 2
"""

DANGLING_TAG_LINKS_SQL = """
SELECT * FROM (
  SELECT ta.assetsId, ta.tagsId,
         CASE WHEN t.id IS NULL AND a.id IS NULL THEN 'both'
              WHEN t.id IS NULL THEN 'tag' WHEN a.id IS NULL THEN 'asset' END AS missing
  FROM tag_asset ta LEFT JOIN tag t ON t.id = ta.tagsId LEFT JOIN asset a ON a.id = ta.assetsId)
WHERE missing IS NOT NULL
"""

TAG_USAGE_SQL = f"""
WITH {_LIVE},
c AS (SELECT ta.tagsId, count(DISTINCT ta.assetsId) AS n
      FROM tag_asset ta JOIN sel s ON s.id = ta.assetsId GROUP BY ta.tagsId)
SELECT t.id, t.value, coalesce(c.n, 0) AS assets FROM tag t LEFT JOIN c ON c.tagsId = t.id
"""

TOP_TAGS_SQL = f"""
WITH {_LIVE},
u AS (SELECT t.value, count(DISTINCT ta.assetsId) AS assets
      FROM tag_asset ta JOIN tag t ON t.id = ta.tagsId JOIN sel s ON s.id = ta.assetsId
      WHERE t.value IS NOT NULL GROUP BY t.value)
SELECT CAST(row_number() OVER (ORDER BY assets DESC, value) AS INTEGER) AS rank, value, assets
FROM u ORDER BY assets DESC, value LIMIT 10
"""

TAG_PATH_MISMATCH_SQL = """
SELECT * FROM (
  SELECT t.id, t.value, t.parentId,
         CASE WHEN t.parentId IS NOT NULL AND p.id IS NULL THEN 'missing_parent'
              WHEN t.parentId IS NULL AND contains(t.value, '/') THEN 'no_parent'
              WHEN p.id IS NOT NULL AND t.value IS DISTINCT FROM
                   p.value || '/' || regexp_extract(t.value, '[^/]*$') THEN 'prefix' END AS problem
  FROM tag t LEFT JOIN tag p ON p.id = t.parentId WHERE t.value IS NOT NULL)
WHERE problem IS NOT NULL
"""

TAG_ANCESTRY_SQL = """
WITH RECURSIVE chain(id, ancestorId, depth, seen) AS (
  SELECT e.id, e.parentId, 1, [e.parentId]
  FROM tag e JOIN tag p ON p.id = e.parentId
  UNION ALL
  SELECT c.id, e.parentId, c.depth + 1, list_append(c.seen, e.parentId)
  FROM chain c JOIN tag e ON e.id = c.ancestorId JOIN tag p ON p.id = e.parentId
  WHERE NOT list_contains(c.seen, e.parentId)
)
SELECT id, ancestorId, CAST(min(depth) AS INTEGER) AS depth FROM chain GROUP BY id, ancestorId
"""

TAG_VALUE_VARIANTS_SQL = f"""
WITH v AS (
  SELECT value, count(*) AS tags,
         lower(regexp_replace(nfc_normalize(value), '^{STRIP_CHARS_CLASS}+|{STRIP_CHARS_CLASS}+$', '', 'g'))
           AS canonical
  FROM tag WHERE value IS NOT NULL GROUP BY value
)
SELECT value, canonical, tags FROM v
WHERE canonical IN (SELECT canonical FROM v GROUP BY canonical HAVING count(*) >= 2)
"""
