"""Metadata that the catalog lacks: coordinates from photos taken nearby in time, and lost values from sidecars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xmpforge.functions.sqltext import lit
from xmpforge.operators.records import sidecar_paths
from xmpforge.operators.selection import select_assets
from xmpforge.session import materialize

# A date in XMP form: seconds, fraction and offset or Z; the year 0 does not exist.
XMP_DATE = (r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])(\.[0-9]+)?"
            r"(Z|[+-](?:0[0-9]|1[0-4]):[0-5][0-9])?\z")


def fill_missing_gps(asset: DataFrame, asset_exif: DataFrame, within: dt.timedelta = dt.timedelta(hours=6)) -> DataFrame:
    """``(id, donorId, latitude, longitude)``: coordinates offered to live assets that have a capture time but none.

    The donor is the same owner's live asset with valid coordinates captured
    nearest in time, at most ``within`` apart; of equally near ones the
    earlier, then the one with the smallest id.

    Assets are first merged by owner and instant. The instants are searched in
    periods of length ``within``, and each period also gets its neighbours'
    nearest donor. So an owner of a third of all photos is split by time, and
    thousands of photos with one instant are one row.
    """
    span = within // dt.timedelta(microseconds=1)
    has_place = "latitude between -90 and 90 and longitude between -180 and 180"
    photos = (select_assets(asset).select("id", "ownerId").where("ownerId is not null")
              .join(asset_exif.where("dateTimeOriginal is not null").withColumnRenamed("assetId", "id"), "id")
              .selectExpr("id", "ownerId", "unix_micros(timestamp(dateTimeOriginal)) as at", "latitude", "longitude"))
    asking = photos.where("latitude is null and longitude is null")
    instants = materialize(photos.groupBy("ownerId", "at").agg(
        F.expr(f"min(if({has_place}, struct(id as donorId, latitude, longitude), null)) as donor"),
        F.expr("max(latitude is null and longitude is null) as asks"))
        .where("asks or donor is not null")
        .selectExpr("ownerId", f"floor(at / {span}) as period", "at", "if(donor is null, null, struct(at, donor)) as donor", "asks"),
        "instants")
    edges = instants.where("donor is not null").groupBy("ownerId", "period").agg(
        F.min("donor").alias("first"), F.max("donor").alias("last"))
    guests = edges.selectExpr("ownerId", "stack(2, period - 1, first, period + 1, last) as (period, donor)")
    rows = instants.unionByName(guests.selectExpr("ownerId", "period", "donor.at as at", "donor", "false as asks"))
    periods = Window.partitionBy("ownerId", "period")
    nearest = (rows.withColumn("before", F.last("donor", ignorenulls=True).over(periods.orderBy("at")))
               .withColumn("after", F.last("donor", ignorenulls=True).over(periods.orderBy(F.desc("at"))))
               .where("asks")
               .selectExpr("ownerId", "at", "if(after is null or at - before.at <= after.at - at, before, after) as found")
               .where(f"abs(found.at - at) <= {span}"))
    return asking.select("id", "ownerId", "at").join(nearest, ["ownerId", "at"]).select("id", "found.donor.*")


def restore_catalog_metadata(asset: DataFrame, stored_fields: DataFrame) -> DataFrame:
    """What each live asset's sidecar says, as the columns of the EXIF table and a tag list.

    ``stored_fields`` has the fields of the stored files that can be read and
    aren't empty (``sidecars.extract_sidecar_fields``). Assets that share a
    sidecar get a row each. A capture time without an offset is taken as UTC
    and leaves ``timeZone`` null, so that a later export writes the same text;
    a text that is no date in XMP form gives neither.
    """
    date = "coalesce(DateTimeOriginal, DateCreated)"
    parts = [f"regexp_extract({date}, {lit(XMP_DATE)}, {i})" for i in (1, 2, 3)]
    found = (sidecar_paths(asset).withColumnRenamed("SourceFile", "path").join(stored_fields, "path")
             .selectExpr("id", "path", "coalesce(Description, ImageDescription) as description",
                         f"{parts[0]} as clock", f"left({parts[1]}, 7) as fraction", f"{parts[2]} as offset",
                         "GPSLatitude as latitude", "GPSLongitude as longitude", "Rating as rating", "TagsList as tags"))
    zone = """case when taken is null or offset = '' then null when offset in ('Z', '+00:00', '-00:00') then 'UTC'
        else concat('UTC', left(offset, 1), int(substr(offset, 2, 2)), if(endswith(offset, ':00'), '', right(offset, 3))) end"""
    return (found.withColumn("taken", F.expr(
        "try_cast(nullif(concat(clock, fraction, if(clock = '' or offset != '', offset, 'Z')), '') as timestamp)"))
            .selectExpr("id", "path", "description", "taken as dateTimeOriginal", f"{zone} as timeZone",
                        "latitude", "longitude", "rating", "tags"))


# --- reference SQL (DuckDB dialect) ------------------------------------------------

FILL_MISSING_GPS_SQL = """WITH p AS (
  SELECT a.id, a."ownerId" AS o, epoch_us(e."dateTimeOriginal") AS t, e.latitude AS y, e.longitude AS x
  FROM asset a JOIN asset_exif e ON e."assetId" = a.id
  WHERE a."deletedAt" IS NULL AND a."originalPath" NOT IN ('', '*') AND e."dateTimeOriginal" IS NOT NULL
)
SELECT q.id, d.id AS "donorId", d.y AS latitude, d.x AS longitude
FROM p q JOIN p d ON d.o = q.o AND d.t BETWEEN q.t - 21600000000 AND q.t + 21600000000
WHERE q.y IS NULL AND q.x IS NULL AND d.y BETWEEN -90 AND 90 AND d.x BETWEEN -180 AND 180
QUALIFY row_number() OVER (PARTITION BY q.id ORDER BY abs(d.t - q.t), d.t, d.id) = 1
"""
