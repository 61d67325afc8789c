"""Inputs that once ended a job or gave malformed files; all values are made up for the test."""

from __future__ import annotations

import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from xmpforge.functions import times, xmp_reader
from xmpforge.functions.text import xml_characters
from xmpforge.operators import sidecars


def test_ratings_that_fit_no_column_are_null():
    assert [xmp_reader.rating_value(t) for t in ("5", "-1", " 3.0", "2.5", "99999999999", "inf", "", None)] == [
        5, -1, 3, None, None, None, None, None]


def test_forbidden_characters_leave_texts(spark):
    text = spark.range(1).select(xml_characters(F.lit("a\x0bb\x00\tc\n￾🎉é"))).first()[0]
    assert text == "ab\tc\n🎉é"
    assert ET.fromstring(f"<a>{text}</a>").text == text


def test_zones_of_the_database_resolve_and_line_feeds_do_not(spark):
    zones = spark.createDataFrame([("ROC",), ("Factory",), ("UTC+5",), ("UTC+5\n",)], "timeZone string")
    found = {r.timeZone: r.zone_name for r in times.resolve_zones(zones).collect()}
    assert found["ROC"] == "Asia/Taipei" and found["Factory"] == "Etc/UTC"
    matched = zones.where(F.col("timeZone").rlike(times.FIXED_ZONE_PATTERN)).collect()
    assert [r.timeZone for r in matched] == ["UTC+5"]
