"""Published lake tables, from landing files made up for the test."""

import datetime as dt
import gzip
import json
import os
import uuid

from binsight.plans.catalog import publish_lake, table_inventory


def _files(spark, day, *bodies):
    rows = [(100 * day + k, path, dt.datetime(2026, 3, day, 5), gzip.compress(text.encode())) for k, (path, text) in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_id bigint, path string, arrived_at timestamp, body binary")


def test_tables_follow_the_lake_night_by_night(spark, scratch_dir):
    route = lambda route_id, date: json.dumps({"route_id": route_id, "circuit_id": "C1", "date": date, "total_distance_m": 7})
    reading = lambda at: json.dumps({"container_id": "a", "timestamp": at, "fill_level": 40})
    containers = spark.createDataFrame([("a", "C1", "east", "night", -34.9, -56.1)],
        "container_id string, circuit_id string, zone string, shift string, latitude double, longitude double")
    database, root = f"lake_{uuid.uuid4().hex}", os.path.join(scratch_dir, "the city's lake")
    inventory = lambda tables: {tuple(r) for r in table_inventory(spark, database, tables).collect()}
    chosen = ["route_lines", "sensor_readings", "route_results", "report_summary"]

    first = _files(spark, 1, ("route-results/a.gz", "\n".join([route("r1", "2026-03-01"), "", "{cut", route("r2", None)])),
                   ("sensor-readings/a.gz", reading("2026-03-01T01:00:00Z")))
    assert set(chosen) <= set(publish_lake(spark, first, containers, root, database))
    day_one = {("route_lines", "2026-03-01", 3, 2), ("sensor_readings", "2026-03-01", 1, 0),
               ("route_results", "2026-03-01", 1, 0), ("report_summary", "2026-03-01", 1, 0)}
    assert inventory(chosen) == day_one

    # The first route lands again, and one reading is a day late.
    second = _files(spark, 2, ("route-results/b.gz", route("r1", "2026-03-01")),
                    ("sensor-readings/b.gz", reading("2026-03-01T02:00:00Z") + reading("2026-03-02T02:00:00Z")))
    for _ in range(2):
        publish_lake(spark, second, containers, root, database)
    assert inventory(chosen) == day_one - {("sensor_readings", "2026-03-01", 1, 0)} | {
        ("sensor_readings", "2026-03-01", 2, 0), ("route_lines", "2026-03-02", 1, 0),
        ("sensor_readings", "2026-03-02", 1, 0), ("report_summary", "2026-03-02", 1, 0)}

    lines = spark.sql(f"SELECT broken_line, ROUTE_ID FROM {database}.route_lines WHERE broken_line IS NOT NULL").collect()
    assert [tuple(r) for r in lines] == [("{cut", None)]
    latest = spark.sql(f"SELECT date, total_readings FROM {database}.report_summary_latest").collect()
    assert [tuple(r) for r in latest] == [("2026-03-02", 1)]


def test_a_day_in_sql_opens_only_its_folder(spark, scratch_dir):
    database = f"lake_{uuid.uuid4().hex}"
    files = _files(spark, 3, ("sensor-readings/a.gz", "".join(
        json.dumps({"container_id": "a", "timestamp": f"2026-03-0{day}T01:00:00Z", "fill_level": 40}) for day in (1, 2, 3))))
    containers = spark.createDataFrame([], "container_id string, circuit_id string, zone string, shift string, latitude double, longitude double")
    publish_lake(spark, files, containers, os.path.join(scratch_dir, "lake"), database)
    day = spark.sql(f"SELECT * FROM {database}.sensor_readings WHERE date = '2026-03-02'")
    assert day.count() == 1
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and "1 paths" in plan
    assert spark.sql(f"SELECT * FROM {database}.route_results").count() == 0
