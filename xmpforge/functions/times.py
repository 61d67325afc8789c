"""Capture-time expressions: zone resolution, UTC offsets and local wall clocks.

All arithmetic is on epoch microseconds and calendar dates, so results never
depend on the session time zone. Named zones go through the JVM's time-zone
rules (``from_utc_timestamp``), which carry daylight saving and historical
offsets; fixed ``UTC+h[:mm]`` forms are computed arithmetically.

Expressions are built as SQL text (the ``*_sql`` functions take SQL
expressions, usually quoted column names) and wrapped with ``F.expr``.
"""

from __future__ import annotations

import functools
import zoneinfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xmpforge.functions.sqltext import ident, lit

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000

# Fixed-offset zone notation accepted next to zone names: 'UTC', then a sign,
# one or two hour digits and optionally ':' with two minute digits.
FIXED_ZONE_PATTERN = r"^UTC([+-])([0-9]{1,2})(:([0-5][0-9]))?\z"
MAX_FIXED_HOURS = 14

# Entries of the system time-zone database that the JVM's rules provider lacks:
# a local-system alias, which names no zone, and two that it has under other names.
_NOT_JVM_ZONES = {"localtime", "Factory", "ROC"}
_JVM_NAMES = {"factory": "Etc/UTC", "roc": "Asia/Taipei"}


@functools.lru_cache(maxsize=1)
def zone_names() -> tuple[str, ...]:
    """IANA zone names known to this runtime, as the tz database spells them."""
    return tuple(sorted(z for z in zoneinfo.available_timezones()
                        if z not in _NOT_JVM_ZONES))


def zone_table(spark: SparkSession) -> DataFrame:
    """``(zone_key, zone_name)``: lower-case lookup key and canonical zone name.

    One row per zone of the tz database (about 600), so it is always safe
    to broadcast.
    """
    return spark.createDataFrame([(n.lower(), n) for n in zone_names()] + list(_JVM_NAMES.items()),
                                 "zone_key string, zone_name string")


def resolve_zones(df: DataFrame, zone_col: str = "timeZone", out: str = "zone_name") -> DataFrame:
    """Add ``out``: the canonical name of the zone named in ``zone_col``, ignoring case.

    Null when the text names no zone of the tz database. No trimming:
    ' Europe/Paris' does not resolve. A broadcast hash join, so each row
    costs one hash lookup.
    """
    zones = F.broadcast(zone_table(df.sparkSession).withColumnRenamed("zone_name", out))
    keyed = df.withColumn("zone_key", F.lower(F.col(zone_col)))
    return keyed.join(zones, "zone_key", "left").drop("zone_key")


def fixed_zone_minutes_sql(zone: str) -> str:
    """Offset in minutes of a 'UTC', 'UTC+h', 'UTC-h:mm' zone, else null."""
    parts = f"split(substring({zone}, 5, 8), ':')"
    hours = f"try_cast({parts}[0] AS INT)"
    mins = f"coalesce(try_cast(try_element_at({parts}, 2) AS INT), 0)"
    # The pattern is only tried on texts that start with 'UTC'.
    return (f"CASE WHEN {zone} = 'UTC' THEN 0 "
            f"WHEN startswith({zone}, 'UTC') AND {zone} RLIKE {lit(FIXED_ZONE_PATTERN)} "
            f"AND {hours} <= {MAX_FIXED_HOURS} "
            f"THEN (CASE WHEN substring({zone}, 4, 1) = '-' THEN -1 ELSE 1 END) "
            f"* ({hours} * 60 + {mins}) END")


def zone_resolvable_sql(zone: str, named: str) -> str:
    """True when the zone text resolves; ``named`` is the :func:`resolve_zones` column."""
    return (f"CASE WHEN {zone} IS NULL THEN NULL "
            f"ELSE ({fixed_zone_minutes_sql(zone)}) IS NOT NULL OR {named} IS NOT NULL END")


def utc_offset_minutes_sql(ts: str, zone: str, named: str) -> str:
    """Local minus UTC wall clock at instant ``ts`` in ``zone``, in whole minutes.

    ``named`` is the canonical zone name added by :func:`resolve_zones`.
    Truncated toward zero, so the seconds of old local-mean-time offsets are
    dropped (+00:09:21 gives 9). Null when the instant is null or the zone
    does not resolve.
    """
    named_minutes = (f"CAST(CAST((unix_micros(from_utc_timestamp({ts}, {named})) "
                     f"- unix_micros({ts})) / {MICROS_PER_MINUTE}.0D AS BIGINT) AS INT)")
    return (f"CASE WHEN {ts} IS NOT NULL "
            f"THEN coalesce({fixed_zone_minutes_sql(zone)}, {named_minutes}) END")


def format_offset_sql(minutes: str) -> str:
    """'HH:MM' of the absolute value, prefixed by '-' when negative, never by '+'."""
    return (f"CASE WHEN {minutes} IS NOT NULL THEN concat("
            f"CASE WHEN {minutes} < 0 THEN '-' ELSE '' END, "
            f"lpad(CAST(abs({minutes}) DIV 60 AS STRING), 2, '0'), ':', "
            f"lpad(CAST(abs({minutes}) % 60 AS STRING), 2, '0')) END")


def format_wall_clock_sql(local_micros: str) -> str:
    """'yyyy:MM:dd HH:mm:ss.SSS' of epoch micros read as a UTC wall clock.

    Built from the calendar date and integer parts, so it never depends on
    the session time zone; microseconds are truncated to milliseconds.
    """
    x = local_micros
    of_day = f"pmod({x}, {MICROS_PER_DAY})"
    days = f"CAST(({x} - {of_day}) DIV {MICROS_PER_DAY} AS INT)"

    def part(div: int, mod: int, width: int = 2) -> str:
        return f"lpad(CAST(({of_day} DIV {div}) % {mod} AS STRING), {width}, '0')"

    return (f"concat(replace(CAST(date_from_unix_date({days}) AS STRING), '-', ':'), ' ', "
            f"{part(3_600_000_000, 24)}, ':', {part(60_000_000, 60)}, ':', "
            f"{part(1_000_000, 60)}, '.', {part(1_000, 1_000, 3)})")


def local_time_sql(ts: str, offset_minutes: str) -> str:
    """Local wall-clock text of an instant shifted by an offset (0 when null)."""
    local = (f"(unix_micros({ts}) + CAST(coalesce({offset_minutes}, 0) AS BIGINT) "
             f"* {MICROS_PER_MINUTE})")
    return f"CASE WHEN {ts} IS NOT NULL THEN {format_wall_clock_sql(local)} END"


def datetime_original_sql(ts: str, offset_minutes: str) -> str:
    """Exported capture time: local wall clock plus '+HH:MM' / '-HH:MM'.

    A zero or unknown offset adds no suffix; a null instant gives null.
    """
    m = offset_minutes
    fmt = format_offset_sql(m)
    suffix = f"CASE WHEN {m} > 0 THEN concat('+', {fmt}) WHEN {m} < 0 THEN {fmt} ELSE '' END"
    return f"CASE WHEN {ts} IS NOT NULL THEN concat({local_time_sql(ts, m)}, {suffix}) END"


def xmp_date_sql(text: str) -> str:
    """'yyyy:MM:dd HH:mm:ss...' to the XMP form 'yyyy-MM-ddTHH:mm:ss...', suffix kept."""
    return (f"regexp_replace({text}, {lit('^([0-9]{4}):([0-9]{2}):([0-9]{2}) ')}, "
            f"{lit('$1-$2-$3T')})")


# --- Column forms over column names ---------------------------------------------

def utc_offset_minutes(ts: str, zone: str, named: str) -> Column:
    return F.expr(utc_offset_minutes_sql(ident(ts), ident(zone), ident(named)))


def zone_resolvable(zone: str, named: str) -> Column:
    return F.expr(zone_resolvable_sql(ident(zone), ident(named)))


def format_offset(minutes: str) -> Column:
    return F.expr(format_offset_sql(ident(minutes)))


def local_time_text(ts: str, offset_minutes: str) -> Column:
    return F.expr(local_time_sql(ident(ts), ident(offset_minutes)))


def datetime_original(ts: str, offset_minutes: str) -> Column:
    return F.expr(datetime_original_sql(ident(ts), ident(offset_minutes)))


def xmp_date(text: str) -> Column:
    return F.expr(xmp_date_sql(ident(text)))
