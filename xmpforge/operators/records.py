"""Export records: one row per live asset with metadata, in the export's field names.

The export joins three inputs on the asset id: the selected assets, their
EXIF row (at most one per asset) and their aggregated tag list. Tags are
aggregated before the join, so each input reaches the join with one row per
asset and the joins are co-partitioned on the asset id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xmpforge.functions import gps, paths, text, times
from xmpforge.functions.sqltext import ident
from xmpforge.operators.selection import select_assets
from xmpforge.operators.tags import collect_tag_lists
from xmpforge.sources.catalog import Catalog

OFFSET_FIELD = "XMP:OffsetTimeOriginal"
RECORD_FIELDS = ("SourceFile", "Description", "ImageDescription", "DateTimeOriginal",
                 OFFSET_FIELD, "GPSLatitude", "GPSLongitude", "Rating", "TagsList")
# Fields whose presence makes a record worth writing (the path and offset do not).
PAYLOAD_FIELDS = ("Description", "ImageDescription", "TagsList", "DateTimeOriginal",
                  "GPSLatitude", "GPSLongitude", "Rating")


def field(name: str) -> Column:
    """A record column by its export name (some contain ':')."""
    return F.col(f"`{name}`")


def record_columns() -> list[Column]:
    return [field(n) for n in RECORD_FIELDS]


def has_payload() -> Column:
    """True when at least one payload field is set (0 and ' ' count as set)."""
    cond = F.lit(False)
    for name in PAYLOAD_FIELDS:
        cond = cond | field(name).isNotNull()
    return cond


def with_offset(exif: DataFrame, name: str = "offset_minutes", ts: str = "dateTimeOriginal",
                zone: str = "timeZone") -> DataFrame:
    """Add the capture's UTC offset in minutes as a column.

    The zone text is resolved with a broadcast join against the zone table,
    and the offset is computed once in its own projection: later expressions
    read the column instead of repeating the work.
    """
    resolved = times.resolve_zones(exif, zone, "zone_name")
    return resolved.withColumn(name, times.utc_offset_minutes(ts, zone, "zone_name")
                               ).drop("zone_name")


# Raw EXIF columns under names that cannot collide with the record's field
# names (column names are matched ignoring case).
_RAW_EXIF = {"description": "x_description", "dateTimeOriginal": "x_taken",
             "timeZone": "x_zone", "latitude": "x_latitude", "longitude": "x_longitude",
             "rating": "x_rating"}


def _raw_exif(exif: DataFrame, key: str) -> DataFrame:
    return exif.select(F.col("assetId").alias(key),
                       *[F.col(c).alias(a) for c, a in _RAW_EXIF.items()])


def _record_fields(rows: DataFrame) -> DataFrame:
    """Record fields from raw EXIF columns (``_RAW_EXIF`` names) joined to their asset."""
    return with_offset(rows, ts="x_taken", zone="x_zone").selectExpr(
        "*",
        f"{text.clean_description_sql('x_description')} AS Description",
        f"{text.clean_description_sql('x_description')} AS ImageDescription",
        f"{times.datetime_original_sql('x_taken', 'offset_minutes')} AS DateTimeOriginal",
        f"{times.format_offset_sql('offset_minutes')} AS {ident(OFFSET_FIELD)}",
        "x_latitude AS GPSLatitude", "x_longitude AS GPSLongitude", "x_rating AS Rating")


def export_rows(catalog: Catalog, target: str = "all", condition: str | Column | None = None,
                tag_collation: str | None = None) -> DataFrame:
    """Every selected asset with its record fields, before empty records are dropped.

    Columns: ``id``, ``ownerId``, ``sidecarPath``, the nine record fields and
    ``has_payload``. The three inputs meet in joins on the asset id; the
    per-row formatting runs after the joins, on the shuffled partitions and
    only for selected assets.
    """
    others = {"asset_exif": catalog.asset_exif, "tag_asset": catalog.tag_asset, "tag": catalog.tag}
    assets = select_assets(catalog.asset, target, condition, others).select(
        "id", "ownerId", "originalPath", "sidecarPath")
    tags = collect_tag_lists(catalog.tag_asset, catalog.tag, tag_collation).withColumnRenamed("assetsId", "id")
    exif = _raw_exif(catalog.asset_exif, "id")
    joined = _record_fields(assets.join(exif, "id", "left").join(tags, "id", "left"))
    # Payload presence is decided on the raw columns: a capture time is
    # exported exactly when the instant is set. Filters on it then push down
    # without dragging the formatting expressions along.
    payload = (F.col("x_taken").isNotNull() | F.col("x_latitude").isNotNull()
               | F.col("x_longitude").isNotNull() | F.col("x_rating").isNotNull()
               | F.col("TagsList").isNotNull()
               | (F.col("x_description").isNotNull() & (F.col("x_description") != "")))
    return joined.select(
        "id", "ownerId", "sidecarPath",
        paths.sidecar_path(F.col("sidecarPath"), F.col("originalPath")).alias("SourceFile"),
        *[field(n) for n in RECORD_FIELDS[1:]], payload.alias("has_payload"))


def export_records(catalog: Catalog, target: str = "all",
                   condition: str | Column | None = None, with_id: bool = False,
                   tag_collation: str | None = None) -> DataFrame:
    """The export records: one per selected asset with at least one payload field.

    ``target`` is 'all', 'known' (the catalog records a sidecar path) or
    'unknown'; ``condition`` is an optional filter over asset columns, which
    may have subqueries over the catalog's tables. With
    ``with_id`` the asset id is kept as the first column. ``tag_collation``
    orders tag lists by language instead of by code point. Repeated sidecar
    paths are kept: two assets sharing a sidecar give two records.
    """
    rows = export_rows(catalog, target, condition, tag_collation).filter(F.col("has_payload"))
    cols = (["id"] if with_id else []) + record_columns()
    return rows.select(*cols)


def records_without_payload(catalog: Catalog) -> DataFrame:
    """``(id, SourceFile)`` of live assets whose every exported field would be empty."""
    return export_rows(catalog).filter(~F.col("has_payload")).select("id", "SourceFile")


def sidecar_paths(asset: DataFrame) -> DataFrame:
    """``(id, SourceFile)`` for every live asset, with or without metadata."""
    return select_assets(asset).select(
        "id", paths.sidecar_path(F.col("sidecarPath"), F.col("originalPath")).alias("SourceFile"))


def clean_descriptions(asset_exif: DataFrame) -> DataFrame:
    """``(assetId, description)`` with exactly '' turned into null."""
    return asset_exif.selectExpr("assetId",
                                 f"{text.clean_description_sql('description')} AS description")


def unresolvable_time_zones(asset_exif: DataFrame) -> DataFrame:
    """``(assetId, timeZone)`` for zone texts that name no zone."""
    resolved = times.resolve_zones(asset_exif.filter(F.col("timeZone").isNotNull())
                                   .select("assetId", "timeZone"))
    return (resolved.filter(~times.zone_resolvable("timeZone", "zone_name"))
            .select("assetId", "timeZone"))


def utc_offsets(asset_exif: DataFrame) -> DataFrame:
    """``(assetId, offset_minutes, offset_text)`` for captures with a resolvable zone."""
    return (with_offset(asset_exif.filter(F.col("dateTimeOriginal").isNotNull())
                        .select("assetId", "dateTimeOriginal", "timeZone"))
            .filter(F.col("offset_minutes").isNotNull())
            .select("assetId", "offset_minutes",
                    times.format_offset("offset_minutes").alias("offset_text")))


def local_capture_times(asset_exif: DataFrame) -> DataFrame:
    """``(assetId, local_time)``: capture instants as local wall-clock text, no suffix."""
    return (with_offset(asset_exif.filter(F.col("dateTimeOriginal").isNotNull())
                        .select("assetId", "dateTimeOriginal", "timeZone"))
            .select("assetId", times.local_time_text("dateTimeOriginal", "offset_minutes")
                    .alias("local_time")))


def gps_out_of_range(asset_exif: DataFrame) -> DataFrame:
    """``(assetId, latitude, longitude, problems)`` for impossible or half-missing GPS."""
    lat, lon = F.col("latitude"), F.col("longitude")
    problems = F.concat_ws(
        ",",
        F.when(lat.isNotNull() & ((lat < -90) | (lat > 90)), F.lit("latitude_range")),
        F.when(lon.isNotNull() & ((lon < -180) | (lon > 180)), F.lit("longitude_range")),
        F.when(lat.isNull() != lon.isNull(), F.lit("half_missing")))
    return (asset_exif.select("assetId", "latitude", "longitude", problems.alias("problems"))
            .filter(F.col("problems") != ""))


def xmp_dates(records: DataFrame) -> DataFrame:
    """``(SourceFile, DateTimeOriginal, DateCreated)`` in XMP date form."""
    xmp = times.xmp_date_sql("DateTimeOriginal")
    return (records.filter(F.col("DateTimeOriginal").isNotNull())
            .selectExpr("SourceFile", f"{xmp} AS DateTimeOriginal", f"{xmp} AS DateCreated"))


def xmp_gps(records: DataFrame) -> DataFrame:
    """``(SourceFile, GPSLatitude, GPSLongitude)`` as XMP degrees-and-minutes text."""
    return (records.filter(F.col("GPSLatitude").isNotNull() | F.col("GPSLongitude").isNotNull())
            .selectExpr("SourceFile", f"{gps.latitude_text_sql('GPSLatitude')} AS GPSLatitude",
                        f"{gps.longitude_text_sql('GPSLongitude')} AS GPSLongitude"))


def export_stats_per_owner(catalog: Catalog) -> DataFrame:
    """Per owner: live assets, records, known sidecars, and records with dates, GPS, tags.

    One partial aggregation by owner; a hot owner (a third of all assets)
    only adds one row per task to the shuffle.
    """
    rows = export_rows(catalog)
    rec = F.col("has_payload")

    def n(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return rows.groupBy("ownerId").agg(
        F.count(F.lit(1)).alias("assets"),
        n(rec).alias("records"),
        n(F.col("sidecarPath").isNotNull()).alias("known"),
        n(rec & F.col("DateTimeOriginal").isNotNull()).alias("with_date"),
        n(rec & (F.col("GPSLatitude").isNotNull() | F.col("GPSLongitude").isNotNull()))
        .alias("with_gps"),
        n(rec & F.col("TagsList").isNotNull()).alias("with_tags"))


# --- reference SQL (DuckDB dialect), used to test the jobs above ---------------------
# The views are the catalog tables under their own names. Capture times are
# left out: they are checked against the time-zone rules directly.

SELECTED_ASSETS_CTE = """
sel AS (
  SELECT id, ownerId, originalPath, sidecarPath FROM asset
  WHERE deletedAt IS NULL AND originalPath NOT IN ('', '*')
),
tl AS (
  SELECT ta.assetsId AS id, list_sort(list(t.value)) AS TagsList
  FROM tag_asset ta JOIN tag t ON ta.tagsId = t.id
  WHERE t.value IS NOT NULL GROUP BY ta.assetsId
),
rec AS (
  SELECT s.id, s.ownerId, s.sidecarPath,
         coalesce(s.sidecarPath, s.originalPath || '.xmp') AS SourceFile,
         nullif(e.description, '') AS Description, e.dateTimeOriginal,
         e.latitude AS GPSLatitude, e.longitude AS GPSLongitude, e.rating AS Rating, tl.TagsList,
         (nullif(e.description, '') IS NOT NULL OR e.dateTimeOriginal IS NOT NULL
          OR e.latitude IS NOT NULL OR e.longitude IS NOT NULL OR e.rating IS NOT NULL
          OR tl.TagsList IS NOT NULL) AS has_payload
  FROM sel s LEFT JOIN asset_exif e ON e.assetId = s.id LEFT JOIN tl ON tl.id = s.id
),
records AS (SELECT * FROM rec WHERE has_payload)
"""

LIVE_ASSETS_SQL = """
SELECT id, originalPath, sidecarPath, sidecarPath IS NOT NULL AS known FROM asset
WHERE deletedAt IS NULL AND originalPath NOT IN ('', '*')
"""

SIDECAR_PATHS_SQL = """
SELECT id, coalesce(sidecarPath, originalPath || '.xmp') AS SourceFile FROM asset
WHERE deletedAt IS NULL AND originalPath NOT IN ('', '*')
"""

CLEAN_DESCRIPTIONS_SQL = "SELECT assetId, nullif(description, '') AS description FROM asset_exif"

RECORDS_WITHOUT_PAYLOAD_SQL = ("WITH " + SELECTED_ASSETS_CTE
                               + "SELECT id, SourceFile FROM rec WHERE NOT has_payload")

# Zone resolution of an EXIF row: an IANA zone name matched ignoring case,
# 'UTC' alone, or 'UTC' with a sign, 1-2 hour digits (at most 14) and
# optional ':' plus two minute digits (below 60).
_ZONE_PARTS_SQL = r"""
  SELECT assetId, dateTimeOriginal AS t, timeZone,
         regexp_extract(timeZone, '^UTC([+-])([0-9]{1,2})(:([0-9]{2}))?$',
                        ['sign', 'h', 'mm', 'm']) AS p,
         (SELECT min(name) FROM pg_timezone_names() WHERE lower(name) = lower(timeZone)) AS zone
  FROM asset_exif WHERE timeZone IS NOT NULL
"""
_FIXED_ZONE_OK_SQL = ("(p.h <> '' AND TRY_CAST(p.h AS INTEGER) <= 14 "
                      "AND (p.m = '' OR TRY_CAST(p.m AS INTEGER) < 60))")

UNRESOLVABLE_TIME_ZONES_SQL = f"""
WITH z AS ({_ZONE_PARTS_SQL})
SELECT assetId, timeZone FROM z
WHERE zone IS NULL AND timeZone <> 'UTC' AND NOT {_FIXED_ZONE_OK_SQL}
"""

UTC_OFFSETS_SQL = f"""
WITH z AS ({_ZONE_PARTS_SQL}), m AS (
  SELECT assetId, CASE
    WHEN zone IS NOT NULL
      THEN CAST(trunc((epoch(timezone(zone, t)) - epoch(timezone('UTC', t))) / 60) AS INTEGER)
    WHEN timeZone = 'UTC' THEN 0
    WHEN {_FIXED_ZONE_OK_SQL}
      THEN (CASE WHEN p.sign = '-' THEN -1 ELSE 1 END)
           * (TRY_CAST(p.h AS INTEGER) * 60
              + CASE WHEN p.m = '' THEN 0 ELSE TRY_CAST(p.m AS INTEGER) END)
    END AS offset_minutes
  FROM z WHERE t IS NOT NULL
)
SELECT assetId, offset_minutes,
       CASE WHEN offset_minutes < 0 THEN '-' ELSE '' END
       || lpad(CAST(abs(offset_minutes) // 60 AS VARCHAR), 2, '0') || ':'
       || lpad(CAST(abs(offset_minutes) % 60 AS VARCHAR), 2, '0') AS offset_text
FROM m WHERE offset_minutes IS NOT NULL
"""

LOCAL_CAPTURE_TIMES_SQL = f"""
WITH o AS ({UTC_OFFSETS_SQL}), w AS (
  SELECT e.assetId,
         timezone('UTC', e.dateTimeOriginal) + to_minutes(coalesce(o.offset_minutes, 0)) AS x
  FROM asset_exif e LEFT JOIN o ON e.assetId = o.assetId
  WHERE e.dateTimeOriginal IS NOT NULL
)
SELECT assetId,
       lpad(CAST(year(x) AS VARCHAR), 4, '0') || strftime(x, ':%m:%d %H:%M:%S.')
       || lpad(CAST(millisecond(x) % 1000 AS VARCHAR), 3, '0') AS local_time
FROM w
"""

GPS_OUT_OF_RANGE_SQL = """
SELECT * FROM (
  SELECT assetId, latitude, longitude,
         concat_ws(',',
           CASE WHEN latitude IS NOT NULL AND (latitude < -90 OR latitude > 90)
                THEN 'latitude_range' END,
           CASE WHEN longitude IS NOT NULL AND (longitude < -180 OR longitude > 180)
                THEN 'longitude_range' END,
           CASE WHEN (latitude IS NULL) <> (longitude IS NULL) THEN 'half_missing' END
         ) AS problems
  FROM asset_exif) WHERE problems <> ''
"""

_GPS_TEXT = """
CASE WHEN {x} IS NOT NULL THEN
  CAST(round(abs({x}) * 6e9)::BIGINT // 6000000000 AS VARCHAR) || ',' ||
  CAST((round(abs({x}) * 6e9)::BIGINT % 6000000000) // 100000000 AS VARCHAR) || '.' ||
  coalesce(nullif(rtrim(lpad(CAST(round(abs({x}) * 6e9)::BIGINT % 100000000 AS VARCHAR), 8, '0'),
                        '0'), ''), '0') ||
  CASE WHEN {x} >= 0 THEN '{pos}' ELSE '{neg}' END
END"""

XMP_GPS_SQL = ("WITH " + SELECTED_ASSETS_CTE
               + "SELECT SourceFile, "
               + _GPS_TEXT.format(x="GPSLatitude", pos="N", neg="S") + " AS GPSLatitude, "
               + _GPS_TEXT.format(x="GPSLongitude", pos="E", neg="W") + " AS GPSLongitude "
               + "FROM records WHERE GPSLatitude IS NOT NULL OR GPSLongitude IS NOT NULL")

XMP_DATES_SQL = ("WITH " + SELECTED_ASSETS_CTE + f""", o AS ({UTC_OFFSETS_SQL}),
d AS (
  SELECT r.SourceFile, o.offset_minutes AS m,
         timezone('UTC', r.dateTimeOriginal) + to_minutes(coalesce(o.offset_minutes, 0)) AS x
  FROM records r LEFT JOIN o ON o.assetId = r.id
  WHERE r.dateTimeOriginal IS NOT NULL
), t AS (
  SELECT SourceFile,
         lpad(CAST(year(x) AS VARCHAR), 4, '0') || strftime(x, '-%m-%dT%H:%M:%S.')
         || lpad(CAST(millisecond(x) % 1000 AS VARCHAR), 3, '0')
         || CASE WHEN m > 0 THEN '+' || o_text WHEN m < 0 THEN o_text ELSE '' END AS v
  FROM (SELECT *, CASE WHEN m < 0 THEN '-' ELSE '' END
                  || lpad(CAST(abs(m) // 60 AS VARCHAR), 2, '0') || ':'
                  || lpad(CAST(abs(m) % 60 AS VARCHAR), 2, '0') AS o_text FROM d)
)
SELECT SourceFile, v AS DateTimeOriginal, v AS DateCreated FROM t
""")

EXPORT_RECORDS_SQL = ("WITH " + SELECTED_ASSETS_CTE + f""", o AS ({UTC_OFFSETS_SQL}),
d AS (
  SELECT r.*, o.offset_minutes AS m, o.offset_text,
         timezone('UTC', r.dateTimeOriginal) + to_minutes(coalesce(o.offset_minutes, 0)) AS x
  FROM records r LEFT JOIN o ON o.assetId = r.id
)
SELECT SourceFile, Description, Description AS ImageDescription,
       CASE WHEN x IS NOT NULL THEN
         lpad(CAST(year(x) AS VARCHAR), 4, '0') || strftime(x, ':%m:%d %H:%M:%S.')
         || lpad(CAST(millisecond(x) % 1000 AS VARCHAR), 3, '0')
         || CASE WHEN m > 0 THEN '+' || offset_text WHEN m < 0 THEN offset_text ELSE '' END
       END AS DateTimeOriginal,
       offset_text AS "XMP:OffsetTimeOriginal",
       GPSLatitude, GPSLongitude, Rating, TagsList
FROM d
""")

EXPORT_STATS_PER_OWNER_SQL = ("WITH " + SELECTED_ASSETS_CTE + """
SELECT ownerId, count(*) AS assets,
       count(*) FILTER (WHERE has_payload) AS records,
       count(*) FILTER (WHERE sidecarPath IS NOT NULL) AS known,
       count(*) FILTER (WHERE has_payload AND dateTimeOriginal IS NOT NULL) AS with_date,
       count(*) FILTER (WHERE has_payload AND (GPSLatitude IS NOT NULL OR GPSLongitude IS NOT NULL))
         AS with_gps,
       count(*) FILTER (WHERE has_payload AND TagsList IS NOT NULL) AS with_tags
FROM rec GROUP BY ownerId
""")
