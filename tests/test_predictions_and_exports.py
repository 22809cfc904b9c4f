"""Fill predictions and the municipal preparation, on readings and files made up for the tests."""

import datetime as dt
import random
import time

import numpy as np
from binsight.operators import route_views as rv

DAY0 = dt.datetime(2026, 3, 1)


def test_fleet_total_sums_the_stops_that_circuits_skip(spark):
    routes = spark.createDataFrame(
        [("C1", "active", 800, 1000, 80, 100, ["a", "b"], 5), ("C1", "active", 100, 1000, 10, 100, ["c"], 5),
         ("C2", "active", 300, 400, 30, 40, ["d", "e"], None), ("C2", "superseded", 9, 9, 9, 9, ["d"], 9)],
        "circuit_id string, status string, total_distance_m bigint, baseline_distance_m bigint, total_duration_s bigint, baseline_duration_s bigint, stops array<string>, baseline_stops int")
    got = {r.circuit_id: r for r in rv.active_routes_comparison(routes).collect()}
    assert {c: (r.routes, r.stops, r.stops_skipped, r.distance_pct) for c, r in got.items()} == {
        "C1": (2, 3, 2, 10.0), "C2": (1, 2, None, 25.0), "__all__": (3, 5, 2, 14.3)}
