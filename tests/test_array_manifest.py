"""Manifests saved as one JSON array, in any layout and over several splits."""

from __future__ import annotations

import json

import pytest

from xmpforge.operators.records import OFFSET_FIELD
from xmpforge.sources import array_manifest, manifest

RECORDS = [{"SourceFile": "/a,b.xmp", "Description": 'a "quoted", [bracket] {brace} \\ end\\', "TagsList": ["x", "a,b", "]"]},
           {"SourceFile": "/é.xmp", "Rating": 3, "GPSLatitude": 1.5}, [1, [2, {"SourceFile": "/no.xmp"}]], "text, with ]",
           7, None, {"Rating": 1}, {"SourceFile": "/z.xmp", "Other": {"a": [1, 2]}, "Description": ""}]


@pytest.mark.parametrize("separator", [",", ",\n", " ,\r\n\t "])
@pytest.mark.parametrize("split", [None, 64])
def test_elements_are_those_of_the_array(spark, tmp_path, separator, split):
    text = "﻿ [ " + separator.join(json.dumps(r, ensure_ascii=i % 2 == 0) for i, r in enumerate(RECORDS)) + "\n]\n"
    (tmp_path / "one.json").write_bytes(text.encode())
    (tmp_path / "blank.json").write_text(" \n")
    (tmp_path / "none.json").write_text("")
    (tmp_path / "empty.json").write_text("[ ]\n")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, str(split or before))
        elements = array_manifest.array_elements(spark, str(tmp_path)).collect()
        records = array_manifest.read_array_manifest(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set(key, before)
    assert {r.line_no: json.loads(r.text) for r in elements} == dict(enumerate(RECORDS, 1)) and len(elements) == len(RECORDS)
    assert {(r.position, r.SourceFile, r.Description) for r in records} == {
        (i, r["SourceFile"], r.get("Description")) for i, r in enumerate(RECORDS, 1) if isinstance(r, dict) and len(r) > 1}


@pytest.mark.parametrize("text", ['[{"SourceFile": "/a"}', '{"SourceFile": "/a"}', '[1],', "[1],[2]", "[1][2]", "[1,,2]", "[1,]",
                                  "[1 2]", '["a]', "[1}", "[,]", "1", '[{"a": 1}] x'])
def test_other_files_are_an_error(spark, tmp_path, text):
    (tmp_path / "one.json").write_text(text)
    with pytest.raises(Exception, match="no JSON|not one whole JSON array"):
        array_manifest.read_array_manifest(spark, str(tmp_path)).collect()


def test_written_array_documents_are_read_back(spark, tmp_path):
    lines = spark.createDataFrame([("m", i, json.dumps({"SourceFile": f"/{i}, [x].xmp", "Rating": i % 5})) for i in range(25)],
                                  "source string, line_no bigint, text string")
    records = manifest.read_manifest(lines)
    manifest.write_manifest_arrays(records, str(tmp_path / "arrays"), size=10)
    back = array_manifest.read_array_manifest(spark, str(tmp_path / "arrays"))
    columns = [c for c in records.columns if c not in ("source", "line_no")]
    assert OFFSET_FIELD in columns
    assert sorted(map(str, back.select(*[back[f"`{c}`"] for c in columns]).collect())) == sorted(
        map(str, records.select(*[records[f"`{c}`"] for c in columns]).collect()))
