"""Manifests: export records saved as JSON, and reading saved ones back.

A manifest is what the export stage hands to the sidecar stage: one JSON
object per record, with null fields left out. Two forms are written:

* JSON Lines: one object per line, written in parallel as text parts.
* Array documents: JSON arrays with a bounded number of records each, so
  no single document grows with the library.

Saved manifests arrive as lines of text (``manifest_line``: source file,
line number, text). Reading them validates each line strictly; lines that
cannot be used get a reason instead of being dropped silently.
"""

from __future__ import annotations

import json
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from xmpforge.operators.partitioning import numbered
from xmpforge.operators.records import OFFSET_FIELD, RECORD_FIELDS, field
from xmpforge.session import materialize

DOCUMENT_RECORDS = 10_000

STRING_KEYS = ("Description", "ImageDescription", "DateTimeOriginal", OFFSET_FIELD)
NUMBER_KEYS = ("GPSLatitude", "GPSLongitude")


def record_object() -> Column:
    """A record as one JSON object without null keys."""
    return F.to_json(F.struct(*[field(n) for n in RECORD_FIELDS]), {"ignoreNullFields": "true"})


def record_json(records: DataFrame) -> DataFrame:
    """``(SourceFile, json)`` of each record."""
    return records.select("SourceFile", record_object().alias("json"))


def write_manifest_jsonl(records: DataFrame, out_dir: str) -> DataFrame:
    """Write records as JSON Lines text parts under ``out_dir``; returns the lines.

    An empty export writes an empty manifest (the folder and its success
    marker) and succeeds. The lines are saved first, so the export runs once.
    """
    lines = materialize(record_json(records), "manifest-lines")
    lines.select("json").write.mode("errorifexists").text(out_dir)
    return lines


def manifest_arrays(records: DataFrame, size: int = DOCUMENT_RECORDS) -> DataFrame:
    """``(shard, json)``: JSON array documents of at most ``size`` records each.

    Lines are numbered in the order they come in and every ``size`` of them
    make a document, so a larger library gives more documents, not larger ones.
    """
    shard = F.floor((F.col("position") - 1) / size).cast("int")
    return (numbered(record_json(records)).groupBy(shard.alias("shard"))
            .agg(F.concat(F.lit("["), F.array_join(F.collect_list("json"), ","), F.lit("]")).alias("json")))


def write_manifest_arrays(records: DataFrame, out_dir: str, size: int = DOCUMENT_RECORDS) -> DataFrame:
    """Write each array document under ``out_dir/shard=K/``; returns the documents."""
    documents = materialize(manifest_arrays(records, size), "manifest-arrays")
    documents.write.mode("errorifexists").partitionBy("shard").text(out_dir)
    return documents


# --- reading saved manifests ---------------------------------------------------

PARSED_MANIFEST = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("SourceFile", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("ImageDescription", T.StringType()),
    T.StructField("DateTimeOriginal", T.StringType()),
    T.StructField(OFFSET_FIELD, T.StringType()),
    T.StructField("GPSLatitude", T.DoubleType()),
    T.StructField("GPSLongitude", T.DoubleType()),
    T.StructField("Rating", T.IntegerType()),
    T.StructField("TagsList", T.ArrayType(T.StringType())),
])
_ARROW = pa.schema([
    ("source", pa.string()), ("line_no", pa.int64()), ("reason", pa.string()),
    ("SourceFile", pa.string()), ("Description", pa.string()),
    ("ImageDescription", pa.string()), ("DateTimeOriginal", pa.string()),
    (OFFSET_FIELD, pa.string()), ("GPSLatitude", pa.float64()),
    ("GPSLongitude", pa.float64()), ("Rating", pa.int32()), ("TagsList", pa.list_(pa.string())),
])
_VALUE_KEYS = [f.name for f in PARSED_MANIFEST.fields[3:]]


def _refuse(name: str):
    raise ValueError(f"{name} is no JSON")


def _whole_number(digits: str) -> int | float:
    """An integer, or an infinite number where no double could hold it."""
    return int(digits) if len(digits) <= 300 else float(digits)


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool) and math.isfinite(v)


def parse_manifest_line(text: str | None) -> dict:
    """Validate one saved manifest line; ``reason`` is null when it is usable.

    The text is cleaned of one leading byte order mark and of the white space
    that JSON allows at both ends. Reasons, first that applies: 'blank',
    'not_json' (also for NaN, lone surrogates and nesting too deep to read),
    'not_object', 'no_source_file', 'bad_type'.
    """
    out = dict.fromkeys(_VALUE_KEYS)
    cleaned = (text or "").removeprefix("\ufeff").strip(" \t\n\r")
    if not cleaned:
        return dict(out, reason="blank")
    try:
        value = json.loads(cleaned, parse_constant=_refuse, parse_int=_whole_number)
        if "\\u" in cleaned:
            json.dumps(value, ensure_ascii=False).encode()  # fails on a lone surrogate
    except (ValueError, RecursionError):
        return dict(out, reason="not_json")
    if not isinstance(value, dict):
        return dict(out, reason="not_object")
    source_file = value.get("SourceFile")
    if not isinstance(source_file, str):
        return dict(out, reason="no_source_file")
    for key in STRING_KEYS:
        v = value.get(key)
        if v is not None and not isinstance(v, str):
            return dict(out, reason="bad_type")
    for key in NUMBER_KEYS:
        v = value.get(key)
        if v is not None and not _is_number(v):
            return dict(out, reason="bad_type")
    rating = value.get("Rating")
    if rating is not None and (isinstance(rating, bool) or not isinstance(rating, int)
                               or not -2**31 <= rating < 2**31):
        return dict(out, reason="bad_type")
    tags = value.get("TagsList")
    if tags is not None and (not isinstance(tags, list)
                             or not all(isinstance(t, str) for t in tags)):
        return dict(out, reason="bad_type")
    out.update({k: value.get(k) for k in _VALUE_KEYS})
    for key in NUMBER_KEYS:
        if out[key] is not None:
            out[key] = float(out[key])
    return dict(out, reason=None)


def _parse_batches(batches):
    for batch in batches:
        cols = batch.to_pydict()
        out = {n: [] for n in _ARROW.names}
        for source, line_no, text in zip(cols["source"], cols["line_no"], cols["text"]):
            parsed = parse_manifest_line(text)
            out["source"].append(source)
            out["line_no"].append(line_no)
            for k in _ARROW.names[2:]:
                out[k].append(parsed[k])
        yield pa.RecordBatch.from_pydict(out, schema=_ARROW)


def parse_manifest_lines(manifest_line: DataFrame) -> DataFrame:
    """Every saved line with its parsed record fields or its reject reason.

    Copies of a line (same source and line number) are read once.
    """
    lines = manifest_line.select("source", "line_no", "text").dropDuplicates(["source", "line_no"])
    return lines.mapInArrow(_parse_batches, PARSED_MANIFEST)


def read_manifest(manifest_line: DataFrame) -> DataFrame:
    """``(source, line_no, <record fields>)`` for every usable saved line."""
    return (parse_manifest_lines(manifest_line).filter(F.col("reason").isNull())
            .drop("reason"))


def manifest_rejects(manifest_line: DataFrame) -> DataFrame:
    """``(source, line_no, reason)`` for saved lines that cannot be used."""
    return (parse_manifest_lines(manifest_line).filter(F.col("reason").isNotNull())
            .select("source", "line_no", "reason"))


def read_manifest_files(spark, path: str) -> DataFrame:
    """Saved JSON Lines files as ``manifest_line`` rows (source, line_no, text).

    Line numbers count within each file, in file order. A large file is read
    as many splits by many tasks: each split numbers its own lines in read
    order, and is offset by the lines of the earlier splits of the same file,
    taken from a small table with one row per split. No file is ever
    gathered into one task.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"), "value")
    blocks = raw.groupBy("source", "_block").agg(F.min("_row").alias("_first"),
                                                  F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy("source").orderBy("_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.select("source", "_block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    line_no = F.col("_offset") + F.col("_row") - F.col("_first") + F.lit(1)
    return raw.join(offsets, ["source", "_block"]).select(
        "source", line_no.cast("long").alias("line_no"), F.col("value").alias("text"))
