"""Exports of changes, saved manifests merged and put in order, and checks before and after an export."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from xmpforge.functions.xmp_reader import read_sidecar
from xmpforge.operators import reconcile, sidecars
from xmpforge.plans import jobs
from xmpforge.sources.catalog import ASSET_AUDIT, read_table
from xmpforge.streaming import audit

DAY = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_incremental_export_has_the_changed_assets_records(spark, folder):
    log = read_table(spark, folder, "asset_audit").where("action <> 'DELETE'").collect()
    changed = {r.assetId for r in log if r.createdAt.astimezone(dt.timezone.utc) >= DAY}
    wanted = [r[1:] for r in jobs._records(spark, folder, with_id=True).collect() if r.id in changed]
    found = jobs.incremental_export(spark, folder).collect()
    assert found and sorted(map(tuple, found), key=str) == sorted(map(tuple, wanted), key=str)


def test_ordered_manifest_follows_the_original_paths(spark, folder):
    original = {r.id: r.originalPath for r in read_table(spark, folder, "asset").collect()}
    rows = jobs.ordered_manifest(spark, folder).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert [r.id for r in rows] == sorted((r.id for r in rows), key=lambda i: (original[i], i))
    lines = jobs.manifest_jsonl(spark, folder).collect()
    assert sorted((r.SourceFile, r.json) for r in rows) == sorted(map(tuple, lines))


def test_compacted_manifest_takes_each_paths_newest_line_whole(spark, folder):
    newest = {}
    for r in jobs.read_manifest(spark, folder).collect():
        newest[r.SourceFile] = max(newest.get(r.SourceFile, r), r, key=lambda x: (x.source, x.line_no))
    found = jobs.compact_manifests(spark, folder).collect()
    assert {r.SourceFile: r.asDict() for r in found} == {path: r.asDict() for path, r in newest.items()}
    assert len(found) == len(newest)


def test_discovered_sidecars(spark):
    asset = spark.createDataFrame(
        [("a", None, "/a.jpg", None), ("b", None, "/a.jpg", None), ("c", "/c.jpg.xmp", "/c.jpg", None),
         ("d", "", "/a.jpg", None), ("e", None, "/a.jpg", DAY), ("f", None, "/A.jpg", None)],
        "id string, sidecarPath string, originalPath string, deletedAt timestamp")
    files = spark.createDataFrame([("/a.jpg.xmp", 0, DAY), ("/c.jpg.xmp", 1, DAY)],
                                  "path string, size bigint, modifiedAt timestamp")
    assert sorted(r.id for r in reconcile.discover_sidecars(asset, files).collect()) == ["a", "b"]


def test_overwrite_risks_are_newer_stored_values(spark, folder):
    staged = jobs._staged(spark, folder)
    drift = {(r.path, r.field) for r in sidecars.sidecar_drift(staged).where("stored is not null").collect()}
    found = jobs.overwrite_risks(spark, folder).collect()
    assert {(r.path, r.field) for r in found} <= drift
    assert all(r.modifiedAt > r.catalogUpdatedAt for r in found)
    store = jobs._store(spark, folder).withColumn("modifiedAt", F.lit("2100-01-01").cast("timestamp"))
    everything = sidecars.overwrite_risks(staged, store, read_table(spark, folder, "asset"),
                                          read_table(spark, folder, "asset_exif"))
    assert drift and {(r.path, r.field) for r in everything.collect()} == drift


def test_stored_documents_are_parsed_where_they_are_read(spark, folder):
    plan = sidecars.parse_store(jobs._store(spark, folder))._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "Exchange" not in plan


def test_nested_descriptions_stay_inside_their_property():
    # A made-up document whose foreign property holds a description of its own.
    text = """<rdf:RDF xmlns:rdf='http://www.w3.org/1999/02/22-rdf-syntax-ns#' xmlns:z='urn:z'>
<rdf:Description rdf:about=''><z:from><rdf:Description z:a='1'><z:b>2</z:b></rdf:Description></z:from></rdf:Description>
</rdf:RDF>"""
    block = read_sidecar(text.encode())["foreign_xml"]
    again = f"<rdf:RDF xmlns:rdf='http://www.w3.org/1999/02/22-rdf-syntax-ns#'>{block}</rdf:RDF>"
    assert block.count("<z:b>") == 1 and read_sidecar(again.encode())["foreign_xml"] == block


def test_latest_state_goes_on_from_its_checkpoint(spark, scratch):
    log, job = os.path.join(scratch, "log"), os.path.join(scratch, "job")

    def run(*events):
        rows = [(i, asset, "o", action, DAY + dt.timedelta(hours=hour), DAY) for i, asset, action, hour in events]
        spark.createDataFrame(rows, ASSET_AUDIT).write.mode("append").parquet(log)
        return sorted((r.assetId, r.action, r.events) for r in audit.latest_asset_state(spark, log, job).collect())

    assert run((1, "a", "CREATE", 1), (2, "b", "CREATE", 2)) == [("a", "CREATE", 1), ("b", "CREATE", 1)]
    # A new event, a repeated one and a late one.
    assert run((3, "a", "UPDATE", 5), (2, "b", "CREATE", 2), (4, "b", "UPDATE", 0)) == [
        ("a", "UPDATE", 2), ("b", "CREATE", 2)]
