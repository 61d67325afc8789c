"""Manifests: JSON Lines and array forms, and strict reading of saved lines."""

from __future__ import annotations

import json
import os

from xmpforge.operators import manifests
from xmpforge.sources import manifest as mio

REC_SCHEMA = ("SourceFile string, Description string, ImageDescription string, "
              "DateTimeOriginal string, `XMP:OffsetTimeOriginal` string, GPSLatitude double, "
              "GPSLongitude double, Rating int, TagsList array<string>")
RECS = [("/a.xmp", "d", "d", "2020:01:01 00:00:00.000", None, 1e-05, None, 0, ["b", "a"]),
        ("/b.xmp", None, None, None, None, None, None, None, ["x"]),
        ("/a.xmp", None, None, None, "00:00", -0.5, 2.0, -1, None)]


def test_jsonl_round_trip(spark, scratch):
    df = spark.createDataFrame(RECS, REC_SCHEMA)
    out = os.path.join(scratch, "m")
    lines = mio.write_manifest_jsonl(df, out).collect()
    written = [json.loads(x["value"]) for x in spark.read.text(out).collect()]
    assert sorted(json.dumps(o, sort_keys=True) for o in written) == sorted(
        json.dumps(json.loads(x["json"]), sort_keys=True) for x in lines)
    first = next(o for o in written if o.get("Description") == "d")
    assert first == {"SourceFile": "/a.xmp", "Description": "d", "ImageDescription": "d",
                     "DateTimeOriginal": "2020:01:01 00:00:00.000", "GPSLatitude": 1e-05,
                     "Rating": 0, "TagsList": ["b", "a"]}


def test_empty_manifest(spark, scratch):
    out = os.path.join(scratch, "empty")
    mio.write_manifest_jsonl(spark.createDataFrame([], REC_SCHEMA), out)
    assert spark.read.text(out).count() == 0


def test_arrays_hold_every_record_once(spark, scratch):
    df = spark.createDataFrame(RECS, REC_SCHEMA)
    docs = mio.manifest_arrays(df).collect()
    items = [o for d in docs for o in json.loads(d["json"])]
    assert len(items) == 3
    by_shard = {}
    for d in docs:
        for o in json.loads(d["json"]):
            by_shard.setdefault(o["SourceFile"], set()).add(d["shard"])
    assert all(len(s) == 1 for s in by_shard.values())
    out = os.path.join(scratch, "arrays")
    mio.write_manifest_arrays(df, out)
    files = [os.path.join(dp, n) for dp, _, ns in os.walk(out) for n in ns if n.endswith(".txt")]
    parsed = []
    for f in files:
        with open(f) as fh:
            text = fh.read()
        if text:
            parsed += json.loads(text)
    assert len(parsed) == 3


def test_array_documents_have_a_bounded_size(spark):
    rows = spark.createDataFrame([RECS[0]] * 23, REC_SCHEMA).repartition(5)
    docs = mio.manifest_arrays(rows, size=10).collect()
    assert sorted((d.shard, len(json.loads(d.json))) for d in docs) == [(0, 10), (1, 10), (2, 3)]


def test_line_validation():
    # Made-up saved manifest lines, one per kind of defect.
    cases = {
        "": "blank", "  \r": "blank", '{"SourceFile": "/a"': "not_json", "[1]": "not_object",
        '"x"': "not_object", '{"Description": "d"}': "no_source_file",
        '{"SourceFile": null}': "no_source_file", '{"SourceFile": 3}': "no_source_file",
        '{"SourceFile": "/a", "GPSLatitude": "48.1"}': "bad_type",
        '{"SourceFile": "/a", "GPSLatitude": "48,5.1N"}': "bad_type",
        '{"SourceFile": "/a", "Rating": "3"}': "bad_type",
        '{"SourceFile": "/a", "TagsList": "a,b"}': "bad_type",
        '{"SourceFile": "/a", "Rating": true}': "bad_type",
        '{"SourceFile": "/a", "Description": "\\ud800"}': "not_json",
        '{"SourceFile": "/a", "GPSLatitude": NaN}': "not_json",
        '{"SourceFile": "/a", "Zzz": ' + "[" * 100_000 + "]" * 100_000 + "}": "not_json",
        '{"SourceFile": "/a", "GPSLatitude": ' + "9" * 400 + "}": "bad_type",
    }
    for text, reason in cases.items():
        assert mio.parse_manifest_line(text)["reason"] == reason, text
    ok = mio.parse_manifest_line('\ufeff{"SourceFile": "/a", "GPSLatitude": 1, "Zzz": 1}\r')
    assert ok["reason"] is None and ok["GPSLatitude"] == 1.0 and ok["SourceFile"] == "/a"


def test_conflicts(spark):
    lines = spark.createDataFrame(
        [("s1", 1, '{"SourceFile": "/a", "Rating": 1}'), ("s1", 2, '{"SourceFile": "/a", "Rating": 2}'),
         ("s1", 3, '{"SourceFile": "/b"}'), ("s1", 4, '{"SourceFile": "/b"}'),
         ("s2", 1, '{"SourceFile": "/a", "Rating": 1}'), ("s1", 4, '{"SourceFile": "/b"}')],
        "source string, line_no bigint, text string")
    got = {(r["source"], r["SourceFile"]): (r["lines"], r["differ"])
           for r in manifests.manifest_conflicts(mio.read_manifest(lines)).collect()}
    assert got == {("s1", "/a"): (2, True), ("s1", "/b"): (2, False)}


def test_read_files_numbers_lines_across_splits(spark, scratch):
    folder = os.path.join(scratch, "saved")
    os.makedirs(folder)
    expected = {}
    for name, count in (("a.jsonl", 3000), ("b.jsonl", 5)):
        lines = [f'{{"SourceFile": "/p/{name}/{i}.jpg.xmp"}}' for i in range(1, count + 1)]
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
        expected[name] = lines
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = mio.read_manifest_files(spark, folder)
        total = df.count()
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert total == 3005
    got = {}
    for r in rows:
        got.setdefault(os.path.basename(r.source), {})[r.line_no] = r.text
    for name, lines in expected.items():
        assert got[name] == {i + 1: t for i, t in enumerate(lines)}
