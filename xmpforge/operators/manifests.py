"""Checks over saved manifests: repeated paths and drift from the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from xmpforge.functions.text import STRIP_CHARS_CLASS
from xmpforge.operators.records import OFFSET_FIELD, field

# The eight record fields compared between two records of one path.
COMPARED_FIELDS = ("Description", "ImageDescription", "DateTimeOriginal", OFFSET_FIELD,
                   "GPSLatitude", "GPSLongitude", "Rating", "TagsList")


def compared_values() -> Column:
    return F.struct(*[field(n).alias(n) for n in COMPARED_FIELDS])


def manifest_conflicts(manifest: DataFrame) -> DataFrame:
    """``(source, SourceFile, lines, differ)``: paths one manifest lists twice or more.

    ``manifest`` holds usable saved lines (``read_manifest``). Grouping by
    (source, path) aggregates partially, so a path repeated many times only
    costs one row per task before the shuffle.
    """
    return (manifest.groupBy("source", "SourceFile")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct(compared_values()).alias("_versions"))
            .filter(F.col("lines") >= 2)
            .select("source", "SourceFile", "lines", (F.col("_versions") > 1).alias("differ")))


def latest_manifest_records(manifest: DataFrame, source_prefix: str) -> DataFrame:
    """One saved record per SourceFile from sources under a prefix.

    The line with the greatest (source, line_no) wins.
    """
    order = F.struct("source", "line_no")
    return (manifest.filter(F.col("source").startswith(source_prefix))
            .groupBy("SourceFile")
            .agg(F.max_by(compared_values(), order).alias("r"))
            .select("SourceFile", *[F.col("r").getField(n).alias(n) for n in COMPARED_FIELDS]))


def compact_manifests(manifest: DataFrame) -> DataFrame:
    """One saved record per SourceFile over all manifests: the line with the greatest (source, line_no), whole."""
    order = F.struct("source", "line_no")
    return (manifest.groupBy("SourceFile")
            .agg(F.max_by(compared_values(), order).alias("r"), F.max(order).alias("o"))
            .select("SourceFile", *[F.col("r").getField(n).alias(n) for n in COMPARED_FIELDS], "o.source", "o.line_no"))


def manifest_history(manifest: DataFrame) -> DataFrame:
    """The versions of each path's record over the saved runs, one row for each unbroken series of equal records.

    A run is the folder of a ``source``; its last line for a path counts. Runs
    without the path don't end a version. Columns: ``SourceFile``,
    ``version`` (from 1), ``first_run``, ``last_run``, ``changed`` (names of
    the fields that differ from the version before) and the version's fields.

    Lines are first merged to one for each path and run, so a path's window
    holds no more rows than there are runs.
    """
    run, order = F.regexp_extract("source", "(?s)^(.*/)?", 0), F.struct("source", "line_no")
    rows = (manifest.groupBy("SourceFile", run.alias("run"))
            .agg(F.max_by(compared_values(), order).alias("r"), F.max("source").alias("source")))
    by_run = Window.partitionBy("SourceFile").orderBy("source")
    differing = F.array_compact(F.array(*[
        F.when(~F.col("r").getField(n).eqNullSafe(F.col("before").getField(n)), F.lit(n)) for n in COMPARED_FIELDS]))
    compared = (rows.withColumn("before", F.lag("r").over(by_run)).withColumn("place", F.row_number().over(by_run))
                .withColumn("changed", F.when(F.col("place") > 1, differing).otherwise(F.array().cast("array<string>"))))
    starts = ((F.col("place") == 1) | (F.size("changed") > 0)).cast("int")
    return (compared.withColumn("version", F.sum(starts).over(by_run).cast("int"))
            .groupBy("SourceFile", "version")
            .agg(F.min_by(F.struct("run", "changed", "r"), "place").alias("first"), F.max_by("run", "place").alias("last_run"))
            .select("SourceFile", "version", F.col("first.run").alias("first_run"), "last_run", "first.changed",
                    *[F.col("first.r").getField(n).alias(n) for n in COMPARED_FIELDS]))


def latest_catalog_records(records_with_id: DataFrame) -> DataFrame:
    """One export record per SourceFile, the asset with the greatest id winning."""
    return (records_with_id.groupBy("SourceFile")
            .agg(F.max_by(compared_values(), F.col("id")).alias("r"))
            .select("SourceFile", *[F.col("r").getField(n).alias(n) for n in COMPARED_FIELDS]))


def manifest_catalog_diff(saved: DataFrame, current: DataFrame) -> DataFrame:
    """``(SourceFile, status)``: 'only_manifest', 'only_catalog', 'same' or 'different'.

    ``saved`` and ``current`` hold one record per SourceFile. Values compare
    exactly, null equal to null and tag lists as ordered lists.
    """
    m = saved.select("SourceFile", compared_values().alias("m"), F.lit(True).alias("in_m"))
    c = current.select("SourceFile", compared_values().alias("c"), F.lit(True).alias("in_c"))
    j = m.join(c, "SourceFile", "full_outer")
    same = F.lit(True)
    for n in COMPARED_FIELDS:
        same = same & F.col("m").getField(n).eqNullSafe(F.col("c").getField(n))
    status = (F.when(F.col("in_c").isNull(), F.lit("only_manifest"))
              .when(F.col("in_m").isNull(), F.lit("only_catalog"))
              .when(same, F.lit("same")).otherwise(F.lit("different")))
    return j.select("SourceFile", status.alias("status"))

# --- reference SQL (DuckDB dialect), used to test the conflict report -------------

# Saved lines read once per (source, line_no), cleaned of a byte order mark and
# surrounding white space, then accepted by the same type rules as read_manifest.
MANIFEST_CONFLICTS_SQL = f"""WITH l AS (
  SELECT source, line_no,
         regexp_replace(regexp_replace(coalesce(any_value(text), ''), '^\\x{{feff}}+', ''),
                        '^{STRIP_CHARS_CLASS}+|{STRIP_CHARS_CLASS}+$', '', 'g') AS c
  FROM manifest_line GROUP BY source, line_no
), j AS (
  SELECT source, line_no, CAST(c AS JSON) AS v FROM l WHERE c <> '' AND json_valid(c)
), o AS (
  SELECT * FROM j WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.SourceFile') = 'VARCHAR'
), ok AS (
  SELECT * FROM o WHERE
    coalesce(json_type(v, '$.Description'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(v, '$.ImageDescription'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(v, '$.DateTimeOriginal'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(v, '$."XMP:OffsetTimeOriginal"'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(v, '$.GPSLatitude'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
    AND coalesce(json_type(v, '$.GPSLongitude'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
    AND (coalesce(json_type(v, '$.Rating'), 'NULL') = 'NULL'
         OR (json_type(v, '$.Rating') IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(json_extract_string(v, '$.Rating') AS INTEGER) IS NOT NULL))
    AND (coalesce(json_type(v, '$.TagsList'), 'NULL') = 'NULL'
         OR (json_type(v, '$.TagsList') = 'ARRAY'
             AND len(list_filter(json_extract(v, '$.TagsList[*]'), lambda x: json_type(x) <> 'VARCHAR')) = 0))
), rec AS (
  SELECT source, json_extract_string(v, '$.SourceFile') AS SourceFile,
         json_extract_string(v, '$.Description') AS d1, json_extract_string(v, '$.ImageDescription') AS d2,
         json_extract_string(v, '$.DateTimeOriginal') AS d3, json_extract_string(v, '$."XMP:OffsetTimeOriginal"') AS d4,
         CAST(json_extract_string(v, '$.GPSLatitude') AS DOUBLE) AS d5,
         CAST(json_extract_string(v, '$.GPSLongitude') AS DOUBLE) AS d6,
         CAST(json_extract_string(v, '$.Rating') AS INTEGER) AS d7,
         CASE WHEN json_type(v, '$.TagsList') = 'ARRAY' THEN json_extract_string(v, '$.TagsList[*]') END AS d8
  FROM ok
)
SELECT source, SourceFile, count(*) AS lines,
       count(DISTINCT struct_pack(d1, d2, d3, d4, d5, d6, d7, d8)) > 1 AS differ
FROM rec GROUP BY source, SourceFile HAVING count(*) >= 2
"""
