"""Coordinates offered from nearby photos, catalog values read back from sidecars, and the history of saved records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from xmpforge.operators import manifests, records, restore, sidecars
from xmpforge.plans import jobs
from xmpforge.sources import manifest as manifest_io
from xmpforge.sources.catalog import read_catalog

EXIF = "assetId string, dateTimeOriginal timestamp, latitude double, longitude double"


def test_nearest_donor_in_time(spark):
    noon = dt.datetime(2025, 6, 1, 12, tzinfo=dt.timezone.utc)

    def at(hours, micros=0):
        return noon + dt.timedelta(hours=hours, microseconds=micros)

    rows = [  # id, owner, time, latitude, longitude
        ("ask1", "u", at(0), None, None), ("early", "u", at(-2), 1.0, 1.0), ("late", "u", at(2), 2.0, 2.0),
        ("ask2", "u", at(0), None, None), ("twin", "u", at(-2), 3.0, 3.0), ("half", "u", at(0), 5.0, None),
        ("ask3", "u", at(8), None, None), ("ask4", "u", at(8, 1), None, None), ("bad", "u", at(8), 91.0, 0.0),
        ("ask5", "v", at(0), None, None), ("undated", "u", None, None, None), ("zero", "w", at(30), 0.0, 0.0),
        ("ask6", "w", at(24), None, None), ("ask7", "w", at(24, -1), None, None)]
    asset = spark.createDataFrame([(r[0], r[1], "/x.jpg", None, None) for r in rows],
                                  "id string, ownerId string, originalPath string, sidecarPath string, deletedAt timestamp")
    exif = spark.createDataFrame([(r[0], *r[2:]) for r in rows], EXIF)
    found = {r.id: (r.donorId, r.latitude, r.longitude) for r in restore.fill_missing_gps(asset, exif).collect()}
    assert found == {"ask1": ("early", 1.0, 1.0), "ask2": ("early", 1.0, 1.0), "ask3": ("late", 2.0, 2.0),
                     "ask6": ("zero", 0.0, 0.0)}


def test_dates_read_back(spark):
    cases = {"2024-02-29T10:00:00.1234567+02:00": ("2024-02-29 08:00:00.123456", "UTC+2"),
             "2024-01-01T00:00:00-03:30": ("2024-01-01 03:30:00", "UTC-3:30"), "2024-01-01T00:00:00+00:09": ("2023-12-31 23:51:00", "UTC+0:09"),
             "2024-01-01T00:00:00Z": ("2024-01-01 00:00:00", "UTC"), "2024-01-01T00:00:00-00:00": ("2024-01-01 00:00:00", "UTC"),
             "2024-01-01T00:00:00": ("2024-01-01 00:00:00", None), "2024-01-01T00:00:00+14:59": ("2023-12-31 09:01:00", "UTC+14:59"),
             **dict.fromkeys(["2023-02-29T00:00:00Z", "2024-01-01", "", "2024-01-01T00:00:60Z", "2024-01-01T24:00:00",
                              "2024-01-01T00:00:00+15:00", "2024-01-01T00:00:00\n", "0000-01-01T00:00:00"], (None, None))}
    asset = spark.createDataFrame([(text, text, None, None) for text in cases if text] + [("", "/none", None, None)],
                                  "id string, originalPath string, sidecarPath string, deletedAt timestamp")
    stored = spark.createDataFrame(
        [((text or "/none") + ".xmp", None, "d", None, text, None, None, None, None) for text in cases],
        "path string, Description string, ImageDescription string, DateTimeOriginal string, DateCreated string, "
        "GPSLatitude double, GPSLongitude double, Rating int, TagsList array<string>")
    found = restore.restore_catalog_metadata(asset, stored).withColumn("taken", F.col("dateTimeOriginal").cast("string"))
    assert {r.id: (r.taken, r.timeZone) for r in found.collect()} == cases


def test_restored_catalog_exports_the_same_dates(spark, data_root):
    catalog = read_catalog(spark, f"{data_root}/sf0.001")
    winners = sidecars.path_winners(records.export_records(catalog, with_id=True), F.col("id"))
    written = sidecars.render_sidecars(winners).select("path", F.col("content").cast("binary"), F.length("content").alias("size"))
    restored = restore.restore_catalog_metadata(catalog.asset, sidecars.extract_sidecar_fields(written))
    again = records.export_records(catalog.__class__(
        catalog.asset, restored.withColumnRenamed("id", "assetId"), catalog.tag_asset, catalog.tag))
    want = {(r.path, r.w_DateTimeOriginal) for r in winners.collect() if r.w_DateTimeOriginal}
    assert want and {(r.SourceFile, r.DateTimeOriginal) for r in again.collect() if r.DateTimeOriginal} == want


def test_history_of_saved_records(spark):
    lines = [("m/1/a", 1, '"Rating": 1'), ("m/1/a", 2, '"Rating": 2'), ("m/1/b", 1, '"Rating": 3, "TagsList": ["x", "y"]'),
             ("m/2/a", 9, '"Rating": 3, "TagsList": ["x", "y"]'), ("m/4/a", 1, '"Rating": 3, "TagsList": ["y", "x"]'),
             ("m/5/a", 1, '"Description": "d"'), ("single", 1, '"Description": "d"')]
    table = spark.createDataFrame([(s, n, '{"SourceFile": "/p", ' + rest + "}") for s, n, rest in lines]
                                  + [("m/3/a", 1, '{"SourceFile": "/other"}')], "source string, line_no bigint, text string")
    found = manifests.manifest_history(manifest_io.read_manifest(table)).where("SourceFile = '/p'").orderBy("version").collect()
    assert [(r.version, r.first_run, r.last_run, r.changed, r.Rating, r.TagsList) for r in found] == [
        (1, "m/1/", "m/2/", [], 3, ["x", "y"]), (2, "m/4/", "m/4/", ["TagsList"], 3, ["y", "x"]),
        (3, "m/5/", "", ["Description", "Rating", "TagsList"], None, None)]


def test_last_version_is_the_merged_manifest(spark, data_root):
    root = f"{data_root}/sf0.001"
    order = ["SourceFile", "Description", "DateTimeOriginal", "XMP_OffsetTimeOriginal", "GPSLatitude", "Rating", "TagsList"]
    history = jobs.manifest_history(spark, root)
    last = history.groupBy("SourceFile").agg(F.max("version").alias("version"))
    got = sorted(map(repr, history.join(last, ["SourceFile", "version"]).select(order).collect()))
    assert got and got == sorted(map(repr, jobs.compact_manifests(spark, root).select(order).collect()))


def test_only_modified_fields_are_written(spark):
    fields = "Description string, ImageDescription string, DateTimeOriginal string, GPSLatitude double, GPSLongitude double, Rating int, TagsList array<string>"
    rows = [(p, "new", None, None, 1.0, 2.0, 5, ["a", "b"]) for p in ("/known", "/unsaved", "/lost", "/empty")]
    now = spark.createDataFrame([("a", *r) for r in rows], f"id string, SourceFile string, {fields}")
    saved = spark.createDataFrame([(p, "old", "gone", None, 1.0, None, 5, ["b", "a"]) for p in ("/known", "/lost", "/empty")],
                                  f"SourceFile string, {fields}")
    store = spark.createDataFrame([("/known", 9), ("/unsaved", 9), ("/empty", 0)], "path string, size bigint")
    found = {r.path: r for r in sidecars.modified_fields(sidecars.path_winners(now, F.col("id")), saved, store).collect()}
    every = ["Description", "GPSLatitude", "GPSLongitude", "Rating", "TagsList"]
    assert {p: r.written for p, r in found.items()} == {
        "/known": ["Description", "GPSLongitude", "TagsList"], "/unsaved": every, "/lost": every, "/empty": every}
    assert found["/known"].w_Rating is None and found["/known"].w_Description == "new"
