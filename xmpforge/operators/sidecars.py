"""Sidecar documents: read stored files, merge export records into them, render.

Stored sidecars are parsed once, in Arrow batches on the executors that hold
them (``mapInArrow``), into typed columns plus what a merge must preserve.
Everything after that is native Spark: choosing one record per path,
merging field by field, rendering the new packet and comparing it with the
stored bytes by hash, so stored file contents are never shuffled.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xmpforge.functions import gps, times
from xmpforge.functions.text import xml_characters
from xmpforge.functions.xmp_reader import read_sidecar
from xmpforge.functions.xmp_writer import render_document_sql
from xmpforge.operators.records import field

FIELD_NAMES = ("Description", "ImageDescription", "DateTimeOriginal", "DateCreated",
               "GPSLatitude", "GPSLongitude", "Rating", "TagsList")

_PARSED_FIELDS = [
    ("status", pa.string(), T.StringType()),
    ("toolkit", pa.string(), T.StringType()),
    ("Description", pa.string(), T.StringType()),
    ("ImageDescription", pa.string(), T.StringType()),
    ("DateTimeOriginal", pa.string(), T.StringType()),
    ("DateCreated", pa.string(), T.StringType()),
    ("GPSLatitude", pa.float64(), T.DoubleType()),
    ("GPSLongitude", pa.float64(), T.DoubleType()),
    ("GPSLatitudeText", pa.string(), T.StringType()),
    ("GPSLongitudeText", pa.string(), T.StringType()),
    ("Rating", pa.int32(), T.IntegerType()),
    ("RatingText", pa.string(), T.StringType()),
    ("TagsList", pa.list_(pa.string()), T.ArrayType(T.StringType())),
    ("DescriptionOther", pa.string(), T.StringType()),
    ("ImageDescriptionOther", pa.string(), T.StringType()),
    ("foreign", pa.list_(pa.struct([("namespace", pa.string()), ("name", pa.string())])),
     T.ArrayType(T.StructType([T.StructField("namespace", T.StringType()),
                               T.StructField("name", T.StringType())]))),
    ("foreign_xml", pa.string(), T.StringType()),
]
_KEPT = [("path", pa.string(), T.StringType()), ("size", pa.int64(), T.LongType()),
         ("content_sha", pa.string(), T.StringType())]
PARSED_SCHEMA = T.StructType([T.StructField(n, s) for n, _, s in _KEPT + _PARSED_FIELDS])
_ARROW_SCHEMA = pa.schema([(n, a) for n, a, _ in _KEPT + _PARSED_FIELDS])


# Documents that a task parses before it hands their fields on.
PARSE_ROWS = 500


def _parse_batches(batches):
    for batch in (b.slice(start, PARSE_ROWS) for b in batches for start in range(0, b.num_rows, PARSE_ROWS)):
        cols = batch.to_pydict()
        out = {n: [] for n, _, _ in _KEPT + _PARSED_FIELDS}
        for i, content in enumerate(cols["content"]):
            for k, _, _ in _KEPT:
                out[k].append(cols[k][i])
            parsed = read_sidecar(content)
            for k, _, _ in _PARSED_FIELDS:
                out[k].append(parsed[k])
        yield pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)


def parse_store(sidecar_file: DataFrame) -> DataFrame:
    """Every stored sidecar parsed: status, managed fields and preserved content.

    The bytes themselves stay behind; a SHA-256 of them travels instead, for
    the no-op check. Documents are parsed where they are read.
    """
    src = sidecar_file.select("path", "size", F.sha2("content", 256).alias("content_sha"),
                              "content")
    return src.mapInArrow(_parse_batches, PARSED_SCHEMA)


def extract_sidecar_fields(sidecar_file: DataFrame) -> DataFrame:
    """Typed managed fields of every empty or well-formed stored sidecar."""
    return (parse_store(sidecar_file).filter(F.col("status").isin("ok", "empty"))
            .select("path", *FIELD_NAMES))


def malformed_sidecars(sidecar_file: DataFrame) -> DataFrame:
    """``(path, reason)`` of non-empty sidecars that must never be overwritten."""
    return (parse_store(sidecar_file).filter(F.col("status").isin("dtd", "not_well_formed"))
            .select("path", F.col("status").alias("reason")))


def foreign_properties(sidecar_file: DataFrame) -> DataFrame:
    """``(path, namespace, name)`` of properties the export does not manage."""
    return (parse_store(sidecar_file).filter(F.col("status") == "ok")
            .select("path", F.explode("foreign").alias("p"))
            .select("path", F.col("p.namespace").alias("namespace"), F.col("p.name").alias("name"))
            .dropDuplicates(["path", "namespace", "name"]))


# --- records to per-path winners --------------------------------------------

RECORD_VALUE_FIELDS = ("Description", "ImageDescription", "DateTimeOriginal",
                       "GPSLatitude", "GPSLongitude", "Rating", "TagsList")


def path_winners(records: DataFrame, order: Column, keep_empty: bool = False) -> DataFrame:
    """One record per sidecar path: the one with the greatest ``order``.

    The empty path is left out unless ``keep_empty`` (a plan reports it as
    an error). ``max_by`` aggregates partially before the shuffle, so a path
    shared by many records costs one row per task.
    """
    rec = struct_of_record()
    if not keep_empty:
        records = records.filter(F.col("SourceFile") != "")
    return (records
            .groupBy(F.col("SourceFile").alias("path"))
            .agg(F.max_by(rec, order).alias("w"), F.max(order).alias("w_order"))
            .select("path", "w_order", *[F.col(f"w.{n}").alias(f"w_{n}") for n in RECORD_VALUE_FIELDS]))


def struct_of_record() -> Column:
    """The record's values, without the characters that no XML document may hold."""
    clean = {"Description": xml_characters(field("Description")), "ImageDescription": xml_characters(field("ImageDescription")),
             "TagsList": F.transform(field("TagsList"), xml_characters)}
    return F.struct(*[clean.get(n, field(n)).alias(n) for n in RECORD_VALUE_FIELDS])


def modified_fields(winners: DataFrame, saved: DataFrame, store: DataFrame) -> DataFrame:
    """``winners`` with only the values that changed since their ``saved`` record, plus their names in ``written``.

    ``saved`` has one record per SourceFile. Paths without a saved record, or
    without a stored file that holds anything, keep all values. A value that
    the catalog has lost is null and isn't written.
    """
    known = saved.select(F.col("SourceFile").alias("path"), struct_of_record().alias("saved"))
    filled = store.where("size > 0").select("path", F.lit(True).alias("filled"))
    rows = winners.join(known, "path", "left").join(filled, "path", "left")
    names = [F.when(F.col(f"w_{n}").isNotNull() & (F.col("saved").isNull() | F.col("filled").isNull()
                                                   | ~F.col(f"w_{n}").eqNullSafe(F.col("saved").getField(n))), F.lit(n))
             for n in RECORD_VALUE_FIELDS]
    return (rows.withColumn("written", F.array_compact(F.array(*names)))
            .select("path", "w_order", "written", *[F.when(F.array_contains("written", n), F.col(f"w_{n}")).alias(f"w_{n}")
                                                    for n in RECORD_VALUE_FIELDS]))


def staged_merge(winners: DataFrame, parsed: DataFrame) -> DataFrame:
    """Winners joined with the stored file at their path, with merged values.

    Columns: ``path``, ``existed``, ``status`` ('absent', 'empty', 'ok',
    'dtd', 'not_well_formed'), stored values prefixed ``s_``, merged values
    (the export's field names, GPS as degrees) and their XMP texts prefixed
    ``t_``, the new ``content`` and both hashes. Rows with a malformed stored
    file carry no merge.
    """
    stored = parsed.select(
        "path", F.lit(True).alias("existed"), "status", "size", "content_sha", "toolkit",
        "DescriptionOther", "ImageDescriptionOther", "foreign_xml",
        *[F.col(n).alias(f"s_{n}") for n in FIELD_NAMES],
        F.col("GPSLatitudeText").alias("s_GPSLatitudeText"),
        F.col("GPSLongitudeText").alias("s_GPSLongitudeText"),
        F.col("RatingText").alias("s_RatingText"))
    j = winners.join(stored, "path", "left").selectExpr(
        *[c for c in winners.columns], *[c for c in stored.columns if c not in
                                         ("path", "existed", "status")],
        "coalesce(existed, false) AS existed", "coalesce(status, 'absent') AS status")
    dto = times.xmp_date_sql("w_DateTimeOriginal")
    merged = j.selectExpr(
        "*",
        "coalesce(w_Description, s_Description) AS Description",
        "coalesce(w_ImageDescription, s_ImageDescription) AS ImageDescription",
        f"CASE WHEN w_DateTimeOriginal IS NOT NULL THEN {dto} ELSE s_DateTimeOriginal END"
        " AS DateTimeOriginal",
        f"CASE WHEN w_DateTimeOriginal IS NOT NULL THEN {dto} ELSE s_DateCreated END"
        " AS DateCreated",
        f"CASE WHEN w_GPSLatitude IS NOT NULL THEN {gps.latitude_text_sql('w_GPSLatitude')}"
        " ELSE s_GPSLatitudeText END AS t_GPSLatitude",
        f"CASE WHEN w_GPSLongitude IS NOT NULL THEN {gps.longitude_text_sql('w_GPSLongitude')}"
        " ELSE s_GPSLongitudeText END AS t_GPSLongitude",
        "coalesce(w_Rating, s_Rating) AS Rating",
        "CASE WHEN w_Rating IS NOT NULL THEN CAST(w_Rating AS STRING) ELSE s_RatingText END"
        " AS t_Rating",
        "coalesce(w_TagsList, s_TagsList) AS TagsList")
    content = render_document_sql(
        "Description", "ImageDescription", "TagsList", "DateTimeOriginal", "t_GPSLatitude",
        "t_GPSLongitude", "DateCreated", "t_Rating", description_other="DescriptionOther",
        image_description_other="ImageDescriptionOther", foreign_xml="foreign_xml",
        toolkit="toolkit")
    others = [c for c in merged.columns if c not in ("GPSLatitude", "GPSLongitude")]
    return merged.selectExpr(
        *others,
        f"CASE WHEN w_GPSLatitude IS NOT NULL THEN {gps.gps_degrees_sql('t_GPSLatitude')}"
        " ELSE s_GPSLatitude END AS GPSLatitude",
        f"CASE WHEN w_GPSLongitude IS NOT NULL THEN {gps.gps_degrees_sql('t_GPSLongitude')}"
        " ELSE s_GPSLongitude END AS GPSLongitude",
        f"CASE WHEN status IN ('absent', 'empty', 'ok') THEN {content} END AS content"
    ).withColumn("new_sha", F.sha2(F.col("content"), 256))


def merged_fields(staged: DataFrame, *more: str) -> DataFrame:
    """Per mergeable path, the managed fields the sidecar holds after the merge, and ``more`` columns before them."""
    return (staged.filter(F.col("status").isin("absent", "empty", "ok"))
            .select("path", *more, *FIELD_NAMES))


def merge_sidecars(staged: DataFrame) -> DataFrame:
    """``(path, content)``: the new bytes of every mergeable targeted sidecar."""
    return staged.filter(F.col("content").isNotNull()).select("path", "content")


def render_sidecars(winners: DataFrame) -> DataFrame:
    """``(path, content)``: a fresh document per path from its winning record only."""
    dto = times.xmp_date_sql("w_DateTimeOriginal")
    content = render_document_sql(
        "w_Description", "w_ImageDescription", "w_TagsList", dto,
        gps.latitude_text_sql("w_GPSLatitude"), gps.longitude_text_sql("w_GPSLongitude"),
        dto, "CAST(w_Rating AS STRING)")
    return winners.selectExpr("path", f"{content} AS content")


# Per managed field: the stored text and the text the merge wants, as SQL.
DRIFT_TEXTS = (
    ("Description", "s_Description", "Description"),
    ("ImageDescription", "s_ImageDescription", "ImageDescription"),
    ("DateTimeOriginal", "s_DateTimeOriginal", "DateTimeOriginal"),
    ("DateCreated", "s_DateCreated", "DateCreated"),
    ("GPSLatitude", "s_GPSLatitudeText", "t_GPSLatitude"),
    ("GPSLongitude", "s_GPSLongitudeText", "t_GPSLongitude"),
    ("Rating", "CAST(s_Rating AS STRING)", "CAST(Rating AS STRING)"),
    ("TagsList", "array_join(s_TagsList, '\\n')", "array_join(TagsList, '\\n')"),
)


def sidecar_drift(staged: DataFrame, with_order: bool = False) -> DataFrame:
    """``(path, field, stored, wanted)`` for managed fields an existing file has wrong."""
    pairs = ", ".join(f"named_struct('field', '{n}', 'stored', {a}, 'wanted', {b})"
                      for n, a, b in DRIFT_TEXTS)
    return (staged.filter(F.col("status") == "ok")
            .selectExpr("path", "w_order", f"explode(array({pairs})) AS d")
            .filter(~F.col("d.stored").eqNullSafe(F.col("d.wanted")))
            .select("path", "d.field", "d.stored", "d.wanted", *(["w_order"] if with_order else [])))


def overwrite_risks(staged: DataFrame, sidecar_file: DataFrame, asset: DataFrame, asset_exif: DataFrame) -> DataFrame:
    """Stored values that an export would replace although the file is newer than the catalog's data.

    ``staged`` has winners chosen by asset id. Gives the columns of
    ``sidecar_drift``, ``modifiedAt`` of the file and ``catalogUpdatedAt``,
    the later change of the winner's asset and EXIF rows.
    """
    changed = (asset.select(F.col("id").alias("w_order"), F.col("updatedAt").alias("_asset"))
               .join(asset_exif.select(F.col("assetId").alias("w_order"), F.col("updatedAt").alias("_exif")),
                     "w_order", "left")
               .select("w_order", F.greatest("_asset", "_exif").alias("catalogUpdatedAt")))
    return (sidecar_drift(staged, with_order=True).filter(F.col("stored").isNotNull())
            .join(changed, "w_order").join(sidecar_file.select("path", "modifiedAt"), "path")
            .filter(F.col("modifiedAt") > F.col("catalogUpdatedAt"))
            .select("path", "field", "stored", "wanted", "modifiedAt", "catalogUpdatedAt"))


def has_drift() -> Column:
    return F.expr(" OR ".join(f"NOT ({a} <=> {b})" for _, a, b in DRIFT_TEXTS))


def current_sidecars(staged: DataFrame) -> DataFrame:
    """``(path)`` of existing well-formed files that already hold every merged value."""
    return staged.filter((F.col("status") == "ok") & ~has_drift()).select("path")
