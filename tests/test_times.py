"""Capture-time expressions: offsets, local wall clocks and the exported form."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from xmpforge.functions import times
from xmpforge.operators import records

UTC = dt.timezone.utc

# (UTC instant, zone, DateTimeOriginal, offset text)
CASES = [
    (dt.datetime(2020, 1, 1, 12, 0, tzinfo=UTC), "UTC+5:30", "2020:01:01 17:30:00.000+05:30", "05:30"),
    (dt.datetime(2019, 12, 13, 1, 47, 22, 128999, tzinfo=UTC), "UTC-5",
     "2019:12:12 20:47:22.128-05:00", "-05:00"),
    (dt.datetime(2020, 1, 1, 12, 0, tzinfo=UTC), "Europe/London", "2020:01:01 12:00:00.000", "00:00"),
    (dt.datetime(2020, 1, 1, 12, 0, tzinfo=UTC), None, "2020:01:01 12:00:00.000", None),
    (dt.datetime(2020, 1, 1, 12, 0, tzinfo=UTC), "America/St_Johns",
     "2020:01:01 08:30:00.000-03:30", "-03:30"),
    (dt.datetime(2021, 11, 7, 5, 30, tzinfo=UTC), "America/New_York",
     "2021:11:07 01:30:00.000-04:00", "-04:00"),
    (dt.datetime(2021, 11, 7, 6, 30, tzinfo=UTC), "America/New_York",
     "2021:11:07 01:30:00.000-05:00", "-05:00"),
    (dt.datetime(1900, 1, 1, 0, 1, tzinfo=UTC), "Europe/Paris", "1900:01:01 00:10:00.000+00:09", "00:09"),
    (dt.datetime(1900, 1, 1, 0, 1, tzinfo=UTC), "UTC+1", "1900:01:01 01:01:00.000+01:00", "01:00"),
    (None, "UTC+2", None, None),
    (dt.datetime(2020, 6, 1, 12, 0, tzinfo=UTC), "america/new_york", "2020:06:01 08:00:00.000-04:00", "-04:00"),
    (dt.datetime(2020, 6, 1, 12, 0, tzinfo=UTC), "UTC+25", "2020:06:01 12:00:00.000", None),
    (dt.datetime(2020, 6, 1, 12, 0, tzinfo=UTC), " Europe/Paris", "2020:06:01 12:00:00.000", None),
    (dt.datetime(2020, 6, 1, 12, 0, tzinfo=UTC), "GMT+2", "2020:06:01 12:00:00.000", None),
    (dt.datetime(2020, 6, 1, 12, 0, tzinfo=UTC), "+02:00", "2020:06:01 12:00:00.000", None),
    (dt.datetime(2020, 6, 1, 12, 0, tzinfo=UTC), "", "2020:06:01 12:00:00.000", None),
    (dt.datetime(2020, 6, 1, 12, 0, tzinfo=UTC), "UTC-3:30", "2020:06:01 08:30:00.000-03:30", "-03:30"),
    (dt.datetime(2020, 6, 1, 12, 0, tzinfo=UTC), "UTC+0", "2020:06:01 12:00:00.000", "00:00"),
]


def _frame(spark):
    rows = [(f"a{i}", ts, tz) for i, (ts, tz, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "assetId string, dateTimeOriginal timestamp, timeZone string")


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_exported_capture_time(spark, session_zone):
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = records.with_offset(_frame(spark)).select(
            "assetId",
            times.datetime_original("dateTimeOriginal", "offset_minutes").alias("d"),
            times.format_offset("offset_minutes").alias("o"))
        got = {r["assetId"]: (r["d"], r["o"]) for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for i, (_, _, want_d, want_o) in enumerate(CASES):
        assert got[f"a{i}"] == (want_d, want_o), CASES[i]


def test_resolvable_zones(spark):
    df = spark.createDataFrame([(z,) for z in ["UTC", "utc", "Europe/berlin", "EST5EDT", "Local",
                                               "Mars/Olympus_Mons", "UTC+14", "UTC+15", "UTC-12",
                                               "UTC+5:60", "UTC+05:30", "UTC+123"]], "z string")
    resolved = times.resolve_zones(df, "z", "named")
    got = dict(resolved.select("z", times.zone_resolvable("z", "named").alias("ok")).collect())
    assert got == {"UTC": True, "utc": True, "Europe/berlin": True, "EST5EDT": True,
                   "Local": False, "Mars/Olympus_Mons": False, "UTC+14": True, "UTC+15": False,
                   "UTC-12": True, "UTC+5:60": False, "UTC+05:30": True, "UTC+123": False}


def test_xmp_date(spark):
    df = spark.createDataFrame([("1900:01:01 01:01:00.000+01:00",), ("2020:01:01 12:00:00.000",)],
                               "d string")
    got = [r[0] for r in df.select(times.xmp_date("d")).collect()]
    assert got == ["1900-01-01T01:01:00.000+01:00", "2020-01-01T12:00:00.000"]
