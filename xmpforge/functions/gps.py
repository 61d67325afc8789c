"""GPS coordinates as XMP text: degrees, decimal minutes and a hemisphere letter.

XMP writes 48.85341 as '48,51.2046N'. Minutes are rounded half up to 8
decimals by counting whole 1e-8 minutes of the absolute value, so a minute
value that rounds to 60 carries into the degrees.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from xmpforge.functions.sqltext import ident, lit

# 1e-8 minutes per degree: 60 minutes * 1e8.
UNITS_PER_DEGREE = 6_000_000_000
UNITS_PER_MINUTE = 100_000_000
GPS_TEXT_PATTERN = r"^\s*([0-9]+),([0-9]+(\.[0-9]*)?)([NSEW])\s*$"


def gps_text_sql(value: str, positive: str, negative: str) -> str:
    """Decimal degrees to 'D,M' + hemisphere letter; null stays null."""
    units = f"CAST(round(abs({value}) * 6.0E9) AS BIGINT)"
    degrees = f"({units} DIV {UNITS_PER_DEGREE})"
    whole_minutes = f"(({units} % {UNITS_PER_DEGREE}) DIV {UNITS_PER_MINUTE})"
    fraction = (f"coalesce(nullif(regexp_replace(lpad(CAST({units} % {UNITS_PER_MINUTE} "
                f"AS STRING), 8, '0'), '0+$', ''), ''), '0')")
    return (f"CASE WHEN {value} IS NOT NULL THEN concat(CAST({degrees} AS STRING), ',', "
            f"CAST({whole_minutes} AS STRING), '.', {fraction}, "
            f"CASE WHEN {value} >= 0 THEN {lit(positive)} ELSE {lit(negative)} END) END")


def gps_degrees_sql(text: str) -> str:
    """'D,M' + hemisphere back to signed decimal degrees (S and W negative)."""
    p = lit(GPS_TEXT_PATTERN)
    value = (f"(try_cast(regexp_extract({text}, {p}, 1) AS DOUBLE) "
             f"+ try_cast(regexp_extract({text}, {p}, 2) AS DOUBLE) / 60.0D)")
    hemi = f"regexp_extract({text}, {p}, 4)"
    return (f"CASE WHEN {hemi} IN ('S', 'W') THEN -{value} "
            f"WHEN {hemi} IN ('N', 'E') THEN {value} END")


def latitude_text_sql(value: str) -> str:
    return gps_text_sql(value, "N", "S")


def longitude_text_sql(value: str) -> str:
    return gps_text_sql(value, "E", "W")


# --- Column forms over column names ---------------------------------------------

def latitude_text(value: str) -> Column:
    return F.expr(latitude_text_sql(ident(value)))


def longitude_text(value: str) -> Column:
    return F.expr(longitude_text_sql(ident(value)))


def gps_degrees(text: str) -> Column:
    return F.expr(gps_degrees_sql(ident(text)))


def rounded_latitude(value: str) -> Column:
    """The degrees a sidecar holds after the latitude is written as text."""
    return F.expr(gps_degrees_sql(latitude_text_sql(ident(value))))


def rounded_longitude(value: str) -> Column:
    return F.expr(gps_degrees_sql(longitude_text_sql(ident(value))))
