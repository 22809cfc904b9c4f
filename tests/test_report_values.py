"""Fill and fleet reports on a few readings, containers and trucks made up for the tests, with the rows they must give."""

import datetime as dt

import pytest

from binsight.plans import fill, fleet

MONDAY, TUESDAY = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
MORNING = "2026-03-02T10:00:00Z"
READINGS = [
    # One message came twice.
    (1, MORNING, "a", "2026-03-02T08:10:00Z", 10.1, 15.0, 51.0),
    (1, MORNING, "a", "2026-03-02T08:10:00Z", 10.1, 15.0, 51.0),
    (2, MORNING, "a", "2026-03-02T08:50:00Z", 10.2, 25.0, None),
    # Late on Monday by its own clock, Tuesday in UTC.
    (3, "2026-03-03T02:00:00Z", "b", "2026-03-02T22:30:00-03:00", 95.0, 50.0, 20.0),
    (4, MORNING, "b", "2026-03-02T09:00:00Z", 95.0, 50.0, 20.0),
    (5, MORNING, "c", "junk", 5.0, None, 60.0),
    # A container that is not registered, and a message without one.
    (6, MORNING, "d", "2026-03-02T08:00:00Z", 100.0, 19.9, None),
    (7, "2026-03-03T00:30:00Z", "e", "2026-03-02T23:30:00Z", None, 100.0, 50.0),
    (8, MORNING, None, "2026-03-02T08:00:00Z", 100.0, 1.0, 99.0),
]
CONTAINERS = [
    ("a", "C1", -34.9, -56.1, "east", "morning", 20.0, False),
    ("b", "C1", 0.0, -56.1, "east", "morning", 90.0, True),
    ("c", "C2", -34.8, -56.2, None, None, None, False),
    ("e", "C1", -34.9, -56.3, "east", "morning", 61.0, True),
]
TRUCKS = [("T3", "idle", "C1", None), ("T1", "idle", "C1", 1000.0), ("T2", "en_route", "C1", 500.0), ("T4", "Idle", "C1", 1.0), ("T5", "maintenance", None, 7.0)]

EXPECTED = {
    fill.circuit_day_stats: [(MONDAY, "C1", 3, 4, 35.1, 95.0, 10.2, 1, 56.7), (MONDAY, "C2", 1, 1, 5.0, 5.0, 5.0, 0, 0.0),
                             (TUESDAY, "C1", 1, 1, 95.0, 95.0, 95.0, 1, 50.0)],
    fill.zone_day_stats: [(MONDAY, "east", 3, 35.1), (MONDAY, "unknown", 2, 52.5), (TUESDAY, "east", 1, 95.0)],
    fill.shift_day_stats: [(MONDAY, "morning", 3, 35.1, 1), (MONDAY, "", 2, 52.5, 2), (TUESDAY, "morning", 1, 95.0, 1)],
    fill.day_summary: [(MONDAY, 6, 5, 42.0, 2, 2, 2, 2), (TUESDAY, 1, 1, 95.0, 1, 0, 0, 0)],
    fill.fill_hotspots: [(MONDAY, 1, "C1", 35.1, 95.0, 3, 1), (MONDAY, 2, "C2", 5.0, 5.0, 1, 0), (TUESDAY, 1, "C1", 95.0, 95.0, 1, 1)],
    fill.battery_alerts: [(MONDAY, 1, "a", "C1", 15.0), (MONDAY, 2, "d", "", 19.9)],
    fill.temperature_alerts: [(MONDAY, 1, "c", "C2", 60.0), (MONDAY, 2, "a", "C1", 51.0)],
    fill.heatmap_points: [(MONDAY, "a", -34.9, -56.1, 0.1), (MONDAY, "c", -34.8, -56.2, 0.05), (MONDAY, "e", -34.9, -56.3, 0.0)],
    fill.hourly_fill_pattern: [(MONDAY, 8, 40.1, 3, 2), (MONDAY, 9, 95.0, 1, 1), (MONDAY, 23, 0.0, 1, 1), (TUESDAY, 1, 95.0, 1, 1)],
    fill.late_reading_accounting: [(MONDAY, 6, 1, 0, 0, 5, 2.0), (TUESDAY, 2, 0, 1, 0, 1, 1.0)],
    fleet.kpis_by_shift: [("morning", 1, 3, 2, 57.0), ("sin_turno", 1, 1, 0, 0.0)],
    fleet.trucks_by_circuit: [("C1", 4, 2, 1, 0, 26501.0, ["T1", "T3"]), (None, 1, 0, 0, 1, 7.0, [])],
    fleet.qualification_report: [("C1", 3, 2, False, None), ("C2", 1, 0, False, None), ("__all__", 4, 2, False, 0)],
    fleet.fleet_kpis: [(2, 4, 2, 42.8, 50.0, 5, 1, 2)],
}


@pytest.fixture(scope="module")
def small_tables(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("reports"))
    readings = spark.createDataFrame(READINGS, "message_id long, received_at string, container_id string, timestamp string, fill_level double, battery double, temperature double")
    readings.selectExpr("* except (received_at)", "cast(received_at as timestamp) received_at").write.parquet(f"{out}/sensor_messages.parquet")
    containers = spark.createDataFrame(CONTAINERS, "container_id string, circuit_id string, latitude double, longitude double, zone string, shift string, fill_level double, needs_collection boolean")
    containers.selectExpr("* except (latitude, longitude, fill_level)", "cast(latitude as decimal(9,6)) latitude", "cast(longitude as decimal(9,6)) longitude",
                          "cast(fill_level as decimal(5,1)) fill_level", "'active' status").write.parquet(f"{out}/containers.parquet")
    spark.createDataFrame(TRUCKS, "truck_id string, status string, circuit_id string, capacity_kg double").write.parquet(f"{out}/trucks.parquet")
    return out


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_gives_exactly_these_rows(spark, small_tables, report):
    got = [tuple(r) for r in report(spark, small_tables).collect()]
    assert sorted(got, key=str) == sorted(EXPECTED[report], key=str)
