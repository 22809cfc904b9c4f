import gzip
import math

import pytest
from pyspark.sql import functions as F

from binsight.functions import domain as dm
from binsight.functions.geo import utm_to_wgs84, wgs84_to_utm_py
from binsight.functions.timeparse import iso_instant
from binsight.operators.common import upper_median


def test_iso_instant_offsets_and_junk(spark):
    rows = [("2026-03-01T00:00:00Z",), ("2026-03-01T00:00:00+00:00",), ("2026-02-28T21:00:00-03:00",),
            ("2026-03-01T00:00:00.250Z",), ("2026-02-30T25:61:00Z",), ("n/a",), ("",), (None,), ("2026",)]
    out = spark.createDataFrame(rows, "s string").select(F.unix_micros(iso_instant(F.col("s"))).alias("u")).collect()
    base = 1772323200 * 1_000_000
    assert [r.u for r in out] == [base, base, base, base + 250_000, None, None, None, None, None]


def test_priority_thresholds(spark):
    vals = [None, 20.0, 30.0, 30.1, 60.0, 60.1, 90.0, 90.1, -1.0, 255.0]
    df = spark.createDataFrame([(v,) for v in vals], "f double")
    got = [(r.p, r.n) for r in df.select(dm.priority(F.col("f")).alias("p"),
                                         dm.needs_collection(F.col("f")).alias("n")).collect()]
    assert got == [(None, None), ("LOW", False), ("LOW", False), ("NORMAL", False), ("NORMAL", False),
                   ("NORMAL", True), ("NORMAL", True), ("HIGH", True), ("LOW", False), ("HIGH", True)]


def test_utm_round_trip(spark):
    points = [(-34.90, -56.16), (-34.75, -56.35), (-34.93, -55.98)]
    rows = [wgs84_to_utm_py(lat, lon) for lat, lon in points]
    df = spark.createDataFrame(rows, "x double, y double")
    lat, lon = utm_to_wgs84(F.col("x"), F.col("y"))
    got = df.select(lat.alias("lat"), lon.alias("lon")).collect()
    for (elat, elon), r in zip(points, got):
        assert abs(r.lat - elat) < 1e-7 and abs(r.lon - elon) < 1e-7


def test_upper_median_matches_sorted_rule(spark):
    data = {"a": [1.0, 2.0, 3.0, 4.0], "b": [5.0], "c": [2.0, 2.0, 1.0], "d": [7.0, 3.0]}
    rows = [(k, v) for k, vs in data.items() for v in vs]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.median for r in upper_median(df, ["k"], "v").collect()}
    assert got == {k: sorted(vs)[len(vs) // 2] for k, vs in data.items()}


def test_haversine_and_bearing(spark):
    from binsight.functions.geo import bearing_deg, haversine_m
    df = spark.createDataFrame([(-34.9, -56.2, -34.8, -56.2), (-34.9, -56.2, -34.9, -56.1),
                                (-34.9, -56.2, -34.9, -56.2)], "a double, b double, c double, d double")
    got = df.select(haversine_m(*[F.col(c) for c in "abcd"]).alias("m"),
                    bearing_deg(*[F.col(c) for c in "abcd"]).alias("b")).collect()
    assert abs(got[0].m - 6371000 * math.radians(0.1)) < 1e-3 and abs(got[0].b) < 1e-9
    assert abs(got[1].b - 90) < 0.1 and got[2].m == 0 and got[2].b == 0
