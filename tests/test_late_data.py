"""Late files, restarts and runs of older dates must not lose or repeat rows."""

import datetime as dt
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F
from binsight.plans import lake
from binsight.streaming import lake_sinks, state


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_streams_take_files_in_any_order(spark, tables, scratch_dir, scheme):
    messages = spark.read.parquet(f"{tables}/sensor_messages.parquet")
    containers = spark.read.parquet(f"{tables}/containers.parquet")
    middle = messages.select(F.percentile_approx(F.unix_seconds("received_at"), 0.5)).first()[0]
    landing = f"{scratch_dir}/landing/sensor_messages.parquet"
    late = F.unix_seconds("received_at") > middle
    lake_dir, state_dir = f"{scheme}{scratch_dir}/lake", f"{scheme}{scratch_dir}/state"
    for part in (late, ~late, late):  # the newer half comes first, and once more at the end
        messages.where(part).coalesce(2).write.mode("append").parquet(landing)
        landed = lake_sinks.sensor_lake(spark, f"{scheme}{scratch_dir}/landing", lake_dir)
        current = state.run_state_upsert(spark, f"{scheme}{scratch_dir}/landing", containers, state_dir)
    distinct = messages.select("message_id").distinct().count()
    assert landed.count() == landed.select("message_id").distinct().count() == distinct
    once = state.apply_reading_state(containers, state.reading_changes(state.reading_events(messages.dropDuplicates(["message_id"]), containers)))
    assert current.exceptAll(once).count() == once.exceptAll(current).count() == 0


def _file(spark, number: int, day: int, events: list[tuple[str, int]]):
    body = gzip.compress("".join(json.dumps({"container_id": c, "timestamp": f"2026-03-{d:02}T10:00:00Z", "fill_level": 5}) for c, d in events).encode())
    return number, f"sensors/year=2026/month=03/day={day:02}/hour=12/{number}.gz", dt.datetime(2026, 3, day, 12), body


def test_late_readings_join_their_day_and_reruns_replace_their_own(spark, scratch_dir):
    schema = "batch_id bigint, path string, arrived_at timestamp, body binary"
    first = spark.createDataFrame([_file(spark, 1, 1, [("A", 1), ("B", 1)])], schema)
    second = spark.createDataFrame([_file(spark, 2, 2, [("C", 2), ("D", 1)])], schema)
    path = os.path.join(scratch_dir, "silver")
    for day in (first, second, first, second):
        silver = lake.load_sensor_silver(spark, day, path)
    assert sorted((r.container_id, r.date) for r in silver.collect()) == [
        ("A", "2026-03-01"), ("B", "2026-03-01"), ("C", "2026-03-02"), ("D", "2026-03-01")]


def test_trend_of_an_older_date_keeps_newer_days(spark, tables, scratch_dir):
    results = spark.read.parquet(f"{tables}/route_results.parquet")
    path = os.path.join(scratch_dir, "trend")
    whole = sorted(map(tuple, lake.merge_trend(spark, results, path, "2026-03-28").collect()))
    again = sorted(map(tuple, lake.merge_trend(spark, results, path, "2026-03-15").collect()))
    assert whole == again and whole
