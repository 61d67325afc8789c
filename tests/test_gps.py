"""GPS degrees to XMP text and back, against exact decimal arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from xmpforge.functions import gps
from xmpforge.functions.xmp_reader import gps_degrees


def reference_text(x: float, pos: str, neg: str) -> str:
    units = int((Decimal(abs(x) * 6e9)).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    d, rest = divmod(units, 6_000_000_000)
    minutes, frac = divmod(rest, 100_000_000)
    frac_text = f"{frac:08d}".rstrip("0") or "0"
    return f"{d},{minutes}.{frac_text}{pos if x >= 0 else neg}"


def test_examples(spark):
    df = spark.createDataFrame([(48.85341, 2.3488), (51.123456789, -0.25), (-33.8688, None)],
                               "lat double, lon double")
    got = df.select(gps.latitude_text("lat"), gps.longitude_text("lon")).collect()
    assert [tuple(r) for r in got] == [("48,51.2046N", "2,20.928E"),
                                       ("51,7.40740734N", "0,15.0W"),
                                       ("33,52.128S", None)]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-200, max_value=200, allow_nan=False), min_size=1, max_size=30))
def test_matches_decimal_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(gps.latitude_text("x")).collect()]
    assert got == [reference_text(v, "N", "S") for v in values]
    decoded = [r[0] for r in df.select(gps.rounded_latitude("x")).collect()]
    assert decoded == [gps_degrees(t) for t in got]
