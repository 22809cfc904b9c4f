"""Route notices, truck positions, landed files and backfill, on rows made up for the tests."""

import gzip
import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from binsight.plans import backfill, lake
from binsight.streaming import lake_sinks, notices

START = datetime(2026, 3, 1)
RESULT = ("route_id string, circuit_id string, truck_id string, date string, optimized_stops int, total_distance_m bigint, "
          "total_duration_s bigint, solver_status string, received_at timestamp")


def at(minutes):
    return START + timedelta(minutes=minutes)


def result(route, minutes, circuit="C1", stops=3, status="SUCCESS", date="2026-03-01"):
    return (route, circuit, "T1", date, stops, 12_350, None, status, at(minutes))


def epoch(minutes):
    return int((at(minutes) - datetime(1970, 1, 1)).total_seconds())


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_each_live_driver_gets_one_notice_per_route(spark, scratch_dir, order):
    drivers = [("early", "C1", at(0), epoch(10)), ("late", "C1", at(10), epoch(60)), ("other", "C2", at(0), epoch(60)), ("none", None, at(0), epoch(60))]
    spark.createDataFrame(drivers, "connection_id string, circuit_id string, connected_at timestamp, ttl bigint").write.parquet(f"{scratch_dir}/connections.parquet")
    files = [
        [result("r1", 5), result("r1", 5), result("r1", 30), result("r2", 10)],
        [result("r1", 40), result("r3", 20, circuit=None), result("r4", 20, status="TIMEOUT", date=None)],
        [result("r1", 50, stops=4), result("r2", 12)],
    ]
    for n in order:
        spark.createDataFrame(files[n], RESULT).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/route_results.parquet")
        got = notices.run_route_notices(spark, scratch_dir, f"{scratch_dir}/out")
    got = notices.run_route_notices(spark, scratch_dir, f"{scratch_dir}/out")
    assert sorted((r.route_id, r.connection_id, r.sent_at, r.stops, r.distance_km, r.duration_min) for r in got.collect()) == [
        ("r1", "early", at(5), 3, 12.4, None), ("r1", "late", at(50), 4, 12.4, None), ("r2", "late", at(10), 3, 12.4, None), ("r4", "late", at(20), 3, 12.4, None)]


def landed(spark):
    pack = lambda text: gzip.compress(text.encode())
    reading = json.dumps({"container_id": "a", "timestamp": None, "fill_level": "NaN", "battery": "5d", "temperature": " 7.5e0"})
    route = json.dumps({"route_id": "r", "circuit_id": "C", "date": "2026-03-01"})
    bodies = [("sensor-readings/1", pack(reading * 2)), ("sensor-readings/2", pack(reading + '{"cont')), ("sensor-readings/3", pack(" \n")), ("sensor-readings/4", b"junk"),
              ("route-results/5", pack(f"{route}\n\n{route}\n5\n{{")), ("route-results/6", pack("\n")), ("route-results/7", None), ("route-results/8", pack(route)), ("x/9", b"")]
    return spark.createDataFrame([(int(p[-1]), p, START, b) for p, b in bodies], "file_id bigint, path string, arrived_at timestamp, body binary")


def test_every_landed_file_has_an_outcome(spark, scratch_dir):
    lake.load_landed_files(spark, landed(spark), scratch_dir)
    assert sorted(map(tuple, lake.stored_file_report(spark, scratch_dir).collect())) == [
        (1, "sensor", "complete", 2, 0), (2, "sensor", "damaged", 1, 1), (3, "sensor", "empty", 0, 0), (4, "sensor", "unreadable", 0, 0),
        (5, "route", "damaged", 2, 2), (6, "route", "empty", 0, 0), (7, "route", "empty", 0, 0), (8, "route", "complete", 1, 0)]
    readings = spark.read.parquet(f"{scratch_dir}/sensor")
    assert {(r.fill_level, r.battery, r.temperature) for r in readings.collect()} == {(None, None, 7.5)}


def test_backfilled_routes_are_read_back_whole(spark, tables, scratch_dir):
    routes, files = spark.read.parquet(f"{tables}/routes.parquet"), landed(spark)
    report = lambda **more: sorted(map(tuple, backfill.backfill_routes(spark, routes, files, scratch_dir, **more).collect()))
    dry = report(dry_run=True)
    assert dry == report() == report()
    records = backfill.route_backfill_records(routes)
    stored = spark.read.schema(lake.SILVER_ROUTES_SCHEMA).parquet(f"{scratch_dir}/route_results")
    columns = lake.ROUTE_COLUMNS
    text = lambda frame: frame.select(*[F.col(c).cast("string").alias(c) for c in columns])
    assert text(records).exceptAll(text(stored)).count() == 0 and stored.count() == records.distinct().count() + 1
    assert sum(r[2] for r in dry) == records.count() and sum(r[1] for r in dry) == 1


def test_audit_counts_what_the_lake_holds(spark, scratch_dir):
    rows = [(n, at(m), "a", None, 1.0, 1.0, 1.0, None, None) for n, m in ((1, 5), (1, 5), (2, 59), (3, 60), (4, 200))]
    messages = spark.createDataFrame(rows, "message_id bigint, received_at timestamp, container_id string, timestamp string, fill_level double, "
                                           "battery double, temperature double, latitude double, longitude double")
    for part in (messages.where("message_id > 1"), messages.where("message_id = 1").limit(1), messages.where("message_id < 3")):
        part.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/sensor_messages.parquet")
        found = lake_sinks.sensor_lake(spark, scratch_dir, f"{scratch_dir}/out")
    audit = lake_sinks.landing_audit(spark.read.parquet(f"{scratch_dir}/sensor_messages.parquet"), found)
    assert sorted(map(tuple, audit.collect())) == [(at(0), 5, 3, 2), (at(60), 1, 0, 1), (at(180), 1, 0, 1)]
