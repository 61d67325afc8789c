"""Which assets an export takes: targets and conditions, by value."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from xmpforge.operators import records, tags
from xmpforge.sources.catalog import Catalog


@pytest.fixture(scope="module")
def catalog(spark):
    def day(n):
        return dt.datetime(2025, 10, n)

    asset = spark.createDataFrame(
        [("a", "/a.jpg", "/a.xmp", day(1), None), ("b", "/b.jpg", None, day(10), None), ("c", "/c.jpg", "", day(11), None),
         ("d", "/d.jpg", None, day(12), day(13)), ("e", "*", "/e.xmp", day(12), None), ("f", "/f.jpg", None, day(12), None)],
        "id string, originalPath string, sidecarPath string, createdAt timestamp, deletedAt timestamp").withColumn(
        "ownerId", F.lit("u"))
    exif = spark.createDataFrame(
        [(i, None, None, None, None, None, rating) for i, rating in (("a", 5), ("b", 3), ("c", None), ("d", 5), ("e", 5))],
        "assetId string, description string, dateTimeOriginal timestamp, timeZone string, latitude double, "
        "longitude double, rating int")
    links = spark.createDataFrame([("c", "t"), ("c", "t2"), ("a", "t")], "assetsId string, tagsId string")
    tag = spark.createDataFrame([("t", "Places"), ("t2", "People")], "id string, value string")
    return Catalog(asset, exif, links, tag)


@pytest.mark.parametrize("target, condition, want", [
    ("all", None, "abc"), ("known", None, "ac"), ("unknown", None, "b"),
    ("all", "\"createdAt\" >= '2025-10-10'", "bc"), ("known", "\"createdAt\" >= '2025-10-10'", "c"),
    ("all", 'id IN (SELECT "assetId" FROM asset_exif WHERE rating = 5)', "a"),
    ("all", "EXISTS (SELECT 1 FROM tag_asset l JOIN tag t ON t.id = l.\"tagsId\" WHERE l.\"assetsId\" = asset.id)", "ac"),
    ("all", 'id NOT IN (SELECT "assetId" FROM asset_exif WHERE rating = 3)', "ac"),
    ("all", "5 NOT IN (SELECT rating FROM asset_exif)", ""), ("all", "2 NOT IN (SELECT rating FROM asset_exif)", ""),
    ("all", "\"originalPath\" <> '{x}' -- any", "abc"), ("all", "\"sidecarPath\" = NULL", ""),
])
def test_targets_and_conditions(spark, catalog, target, condition, want):
    tables = {t.name for t in spark.catalog.listTables()}
    got = records.export_records(catalog, target, condition, with_id=True)
    assert sorted(r.id for r in got.collect()) == list(want)
    assert {t.name for t in spark.catalog.listTables()} == tables


@pytest.mark.parametrize("collation, want", [(None, ["A", "B", "a", "b", "b", "é"]), ("UNICODE", ["a", "A", "b", "b", "B", "é"])])
def test_tag_lists_by_code_point_or_language(spark, collation, want):
    tag = spark.createDataFrame([(str(i), v) for i, v in enumerate(["b", "B", "é", "a", None, "A", "b"])], "id string, value string")
    links = tag.selectExpr("'x' as assetsId", "id as tagsId")
    got = tags.collect_tag_lists(links, tag, collation)
    assert got.first().TagsList == want and dict(got.dtypes)["TagsList"] == "array<string>"
