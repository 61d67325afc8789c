"""Catalog tables: fixed schemas, readers and a schema-checked snapshot.

The catalog is copied from the photo library's database as parquet tables,
one folder (or file) per table below a root. Readers pass an explicit schema
so no job infers types, and pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, TS, D, I, L = (T.StringType(), T.TimestampType(), T.DoubleType(),
                  T.IntegerType(), T.LongType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ASSET = _schema(("id", S), ("ownerId", S), ("type", S), ("originalFileName", S),
                ("originalPath", S), ("sidecarPath", S), ("fileCreatedAt", TS),
                ("createdAt", TS), ("updatedAt", TS), ("deletedAt", TS))
ASSET_EXIF = _schema(("assetId", S), ("description", S), ("dateTimeOriginal", TS),
                     ("timeZone", S), ("latitude", D), ("longitude", D),
                     ("rating", I), ("make", S), ("model", S), ("city", S),
                     ("fileSizeInByte", L), ("updatedAt", TS))
TAG = _schema(("id", S), ("userId", S), ("value", S), ("parentId", S),
              ("color", S), ("createdAt", TS))
TAG_ASSET = _schema(("assetsId", S), ("tagsId", S))
APP_USER = _schema(("id", S), ("email", S), ("name", S), ("storageLabel", S),
                   ("createdAt", TS), ("deletedAt", TS))
SIDECAR_FILE = _schema(("path", S), ("content", T.BinaryType()), ("size", L),
                       ("modifiedAt", TS))
MANIFEST_LINE = _schema(("source", S), ("line_no", L), ("text", S))
ASSET_AUDIT = _schema(("id", L), ("assetId", S), ("ownerId", S), ("action", S),
                      ("createdAt", TS), ("loggedAt", TS))

SCHEMAS: dict[str, T.StructType] = {
    "asset": ASSET, "asset_exif": ASSET_EXIF, "tag": TAG, "tag_asset": TAG_ASSET,
    "app_user": APP_USER, "sidecar_file": SIDECAR_FILE,
    "manifest_line": MANIFEST_LINE, "asset_audit": ASSET_AUDIT,
}

CATALOG_TABLES = ("asset", "asset_exif", "tag_asset", "tag")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               check_schema: bool = False) -> DataFrame:
    """Read one table with its fixed schema.

    With ``check_schema`` the file's own schema (from the parquet footers) is
    compared first, and any missing column or changed type raises.
    """
    schema = SCHEMAS[name]
    path = table_path(root, name)
    if check_schema:
        check_table_schema(spark.read.parquet(path).schema, schema, name)
    return spark.read.schema(schema).parquet(path)


def check_table_schema(found: T.StructType, expected: T.StructType, name: str) -> None:
    got = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in expected.fields:
        if f.name not in got:
            problems.append(f"missing column {f.name}")
        elif got[f.name] != f.dataType:
            problems.append(f"{f.name} is {got[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    if problems:
        raise ValueError(f"table {name}: " + "; ".join(problems))


@dataclass(frozen=True)
class Catalog:
    """The four catalog tables an export reads."""

    asset: DataFrame
    asset_exif: DataFrame
    tag_asset: DataFrame
    tag: DataFrame


def read_catalog(spark: SparkSession, root: str, check_schema: bool = False) -> Catalog:
    return Catalog(*(read_table(spark, root, n, check_schema) for n in CATALOG_TABLES))


def snapshot_catalog(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Copy the catalog tables into a schema-checked snapshot under ``out_root``.

    Every row and column is kept (columns no job uses as well). Each table is
    written once with parquet, then the row counts are read back from the
    snapshot, so the returned counts describe what later jobs will see.
    Returns ``(table string, rows bigint)``.
    """
    counts = []
    for name in CATALOG_TABLES:
        src = table_path(root, name)
        found = spark.read.parquet(src)
        check_table_schema(found.schema, SCHEMAS[name], name)
        # Keep every column the source has, expected ones first in fixed order.
        extra = [c for c in found.columns if c not in SCHEMAS[name].fieldNames()]
        found.select(*SCHEMAS[name].fieldNames(), *extra).write.mode(
            "errorifexists").parquet(table_path(out_root, name))
        counts.append(
            spark.read.parquet(table_path(out_root, name))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table"), "rows"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# --- reference SQL (DuckDB dialect), used to test the snapshot counts ---------------

CATALOG_SNAPSHOT_COUNTS_SQL = """
SELECT 'asset' AS "table", count(*) AS "rows" FROM asset
UNION ALL SELECT 'asset_exif', count(*) FROM asset_exif
UNION ALL SELECT 'tag_asset', count(*) FROM tag_asset
UNION ALL SELECT 'tag', count(*) FROM tag
"""
