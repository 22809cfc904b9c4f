"""Landed files and text exports, with contents made up for the tests."""

import datetime as dt
import gzip
import json
import os

from binsight.operators import route_views
from binsight.plans import lake
from binsight.sources.exports import decoded, export_report, read_exports


def _route(route_id, date, **more):
    return json.dumps({"route_id": route_id, "circuit_id": "C1", "date": date, "baseline_distance_m": 10, **more})


def _sensor(container, at):
    return json.dumps({"container_id": container, "timestamp": at, "fill_level": 5})


def _files(spark):
    day = lambda n: dt.datetime(2026, 3, n, 5)
    pack = lambda text: gzip.compress(text.encode())
    late = _route("r1", "2026-03-01")
    rows = [
        (1, "route-results/a.gz", day(1), pack("\n".join([late, "", "{broken", late, _route("r2", "2026-03-01", extra=1)]))),
        (2, "route-results/b.gz", day(2), pack("\n".join([late, _route("r3", "2026-03-01"), _route("r4", None), '{"route_id": "cut']))),
        (3, "route-results/c.gz", day(2), b"no gzip"),
        (4, "route-results/d.gz", day(2), b""),
        (5, "sensor-readings/a.gz", day(1), pack(_sensor("a", "2026-03-01T01:00:00Z") + _sensor("b", "junk"))),
        (6, "sensor-readings/b.gz", day(2), pack(_sensor("a", "2026-03-01T02:00:00Z") + _sensor("b", None) + '{"contai')),
        (7, "other/b.gz", day(2), pack(_sensor("a", "2026-03-01T02:00:00Z"))),
    ]
    return spark.createDataFrame(rows, "file_id bigint, path string, arrived_at timestamp, body binary")


def test_nights_add_to_what_silver_holds(spark, scratch_dir):
    files = _files(spark)
    expected = {
        ("route", "2026-03-01", "2026-03-01", 2, 2), ("route", "2026-03-02", "2026-03-01", 1, 3),
        ("sensor", "2026-03-01", "2026-03-01", 2, 2), ("sensor", "2026-03-02", "2026-03-01", 1, 3), ("sensor", "2026-03-02", "2026-03-02", 1, 1)}
    counts = lambda out: {(r.stream, str(r.run_date), r.date, r.new_rows, r.day_rows) for r in lake.landed_counts(spark, out).collect()}
    at_once, by_night = os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "b")
    lake.load_landed_files(spark, files, at_once)
    assert counts(at_once) == expected
    for n in (2, 1, 2):
        lake.load_landed_files(spark, files.where(f"day(arrived_at) = {n}"), by_night)
    assert counts(by_night) == expected


def test_exports_of_any_form_give_the_same_columns(spark):
    bodies = {
        1: '﻿GID;Circuito ; X;Y;estado\r\n7;"C;1";1,5;2;\r\n\r\n8;"two\r\nlines ""x""";3\r\n'.encode(),
        2: "easting,northing,nro,turno\n1,2,9,Sábado\n".encode("latin-1"),
        3: b"gid\tcod_circuito\n1\tC1\n",
        4: b"",
    }
    rows = read_exports(spark.createDataFrame(list(bodies.items()), "file_id bigint, body binary"))
    got = {tuple(r)[:8] for r in rows.where("row_no is not null").collect()}
    assert got == {(1, 0, "7", "C;1", None, None, "1,5", "2"), (1, 1, "8", 'two\r\nlines "x"', None, None, "3", None),
                   (2, 0, "9", None, "Sábado", None, "1", "2")}
    report = {r.file_id: (r.encoding, r.separator, r.rows) for r in export_report(rows).collect()}
    assert report == {1: ("utf-8", ";", 2), 2: ("latin-1", ",", 1), 3: ("utf-8", "\t", 0), 4: ("utf-8", None, 0)}
    assert decoded(b"\xe1") == ("á", "latin-1")


def test_markers_stand_on_points_of_the_line(spark):
    # Points 111.2 m apart going north, then one long segment.
    line = [[k / 1000, 0.0] for k in range(8)] + [[None, 0.0], [0.1, 0.0]]
    routes = spark.createDataFrame([("r", line, [], 0.0, 0.0)],
        "route_id string, route_geometry array<array<double>>, stops array<struct<sequence:int,container_id:string,latitude:double,longitude:double>>, depot_lat double, depot_lon double")
    got = route_views.line_point_markers(routes).orderBy("marker").collect()
    assert [(r.marker, r.latitude, r.bearing_deg) for r in got] == [(1, 0.003, 0.0), (2, 0.006, 0.0), (3, 0.1, 0.0)]
    assert abs(got[0].distance_m - 333.585) < 0.01
