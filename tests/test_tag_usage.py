"""Approximate tag usage against the exact counts of the same tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from xmpforge.operators import tags
from xmpforge.plans import jobs


def _check_estimates(spark, root):
    exact = {r.id: (r.value, r.assets) for r in jobs.tag_usage(spark, root).collect()}
    approx = {r.id: (r.value, r.assets) for r in jobs.approx_tag_usage(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for tag_id, (value, n) in exact.items():
        a_value, estimate = approx[tag_id]
        assert a_value == value
        if n < 100:
            assert estimate == n, (tag_id, n, estimate)
        else:
            assert abs(estimate - n) <= 0.05 * n, (tag_id, n, estimate)


def test_estimates_within_bounds(spark, data_root):
    for name in ("sf0.01", "sf0.1", "odd"):
        root = os.path.join(data_root, name)
        if os.path.isdir(root):
            _check_estimates(spark, root)


def test_tags_to_sketch_are_dealt_out_to_tasks(spark, monkeypatch):
    monkeypatch.setattr(tags, "TASK_SKETCHES", 5)
    links = spark.range(3000).selectExpr("string(id) as assetsId", "string(id % 300) as tagsId")
    parts = tags._deal_out_tags(links, 300).groupBy(F.spark_partition_id()).agg(F.countDistinct("tagsId").alias("tags"))
    found = [r.tags for r in parts.collect()]
    assert sum(found) == 300 and max(found) < 25


def test_rare_usual_and_hot_tags_are_all_estimated(spark, monkeypatch):
    monkeypatch.setattr(tags, "HOT_LINKS", 1000)
    used = {"rare": 99, "usual": 100, "more": 999, "hot": 1000, "hotter": 3000, "unused": 0}
    asset = spark.range(3500).selectExpr("string(id) as id", "'/a' as originalPath", "string(null) as sidecarPath",
                                         "if(id < 3000, null, timestamp'2024-01-01') as deletedAt")
    tag = spark.createDataFrame([(name, name.title()) for name in used], "id string, value string")
    links = spark.createDataFrame([(str(i), name) for name, n in used.items() for i in [*range(n), 3100]],
                                  "assetsId string, tagsId string")
    found = {r.id: r.assets for r in tags.approx_tag_usage(asset, links, tag).collect()}
    assert found.keys() == used.keys() and found["rare"] == 99 and found["unused"] == 0
    assert all(abs(found[name] - n) <= 0.05 * n for name, n in used.items())
