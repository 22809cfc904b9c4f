"""The stored container state: events in any order, restarts, late registration and repeated batches."""

import os
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from binsight.streaming import quarantine, state
from binsight.streaming.common import land, new_messages
from binsight.streaming.versioned import VersionedTable

MESSAGE = ("message_id bigint, received_at timestamp, container_id string, timestamp string, fill_level double, "
           "battery double, temperature double, latitude double, longitude double")
CONTAINER = ("container_id string, fill_level decimal(5,1), priority string, needs_collection boolean, battery decimal(5,1), "
             "temperature decimal(5,1), fill_updated_at string, last_emptied_at string")
START = datetime(2026, 3, 1)


def at(hours):
    return START + timedelta(hours=hours)


def message(number, hours, container, fill, battery=50.0, text=None):
    return (number, at(hours), container, text, fill, battery, 20.0, None, None)


def land_files(spark, folder, *files):
    for rows in files:
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(f"{folder}/sensor_messages.parquet")


@pytest.fixture()
def containers(spark):
    rows = [("a", None, "LOW", False, None, None, None, None), ("b", Decimal(12), "LOW", False, None, None, "2026-02-01T00:00:00Z", None)]
    return spark.createDataFrame(rows, CONTAINER)


def test_versions_alternate_and_batches_can_run_again(spark, scratch_dir):
    table = VersionedTable(spark, scratch_dir, "key string, n bigint")
    add = lambda key: lambda before: before.union(spark.createDataFrame([(key, 1)], "key string, n bigint")).groupBy("key").agg(F.sum("n").alias("n"))
    rows = lambda: {r.key: r.n for r in table.read().collect()}
    assert rows() == {}
    for batch, key in ((0, "x"), (1, "x"), (1, "x"), (2, "y"), (2, "y"), (3, "x")):
        table.replace(batch, add(key))
    assert rows() == {"x": 3, "y": 1}
    os.remove(next(os.path.join(scratch_dir, c, "_SUCCESS") for c in os.listdir(scratch_dir)
                   if spark.read.parquet(os.path.join(scratch_dir, c)).first().version == 3))
    assert rows() == {"x": 2, "y": 1}  # a copy that was not finished does not count


def test_a_batch_reads_only_its_own_arrival_hours(spark, scratch_dir):
    lake = f"{scratch_dir}/lake"
    rows = spark.createDataFrame([message(n, n, "a", 1.0) for n in range(5)], MESSAGE)
    land(new_messages(rows, 0, lake).select("message_id", "year", "month", "day", "hour"), 0, lake)
    with open(f"{lake}/year=2026/month=3/day=1/hour=4/batch=0/broken.parquet", "w") as file:
        file.write("Made up for the test: reading this file fails.")
    again = spark.createDataFrame([message(2, 2, "a", 1.0), message(3, 3, "a", 1.0), message(9, 2, "a", 1.0)], MESSAGE)
    assert [r.message_id for r in new_messages(again, 1, lake).collect()] == [9]


def test_an_emptying_counts_over_a_reading_of_the_same_time(spark, containers, scratch_dir):
    land_files(spark, scratch_dir, [message(1, 1, "a", 95.0), message(2, 3, "a", 70.0)], [message(3, 2, "b", 95.0)])
    actions = [(1, at(3), "container_emptied", "a"), (2, at(1), "container_emptied", "b"), (3, at(9), "ping", "b"), (4, at(9), "container_emptied", "zz")]
    spark.createDataFrame(actions, "action_id bigint, received_at timestamp, action string, container_id string").write.parquet(f"{scratch_dir}/driver_actions.parquet")
    for _ in range(2):  # the second run finds nothing new
        got = {r.container_id: r for r in state.run_operational_stream(spark, scratch_dir, containers, f"{scratch_dir}/out").collect()}
        assert (got["a"].fill_level, got["a"].last_event, got["a"].updated_at) == (0, "emptied", at(3))
        assert (got["b"].fill_level, got["b"].last_event, got["b"].priority, got["b"].last_emptied_at) == (95, "reading", "HIGH", at(1))
    assert state.event_state(spark, f"{scratch_dir}/out").read().count() == 2


def test_waiting_readings_are_applied_once(spark, containers, scratch_dir):
    early = [message(1, 1, "a", 40.0), message(2, 2, "b", 50.0), message(3, 2, None, 50.0), message(4, 2, "a", None), message(5, 3, "zz", 1.0)]
    land_files(spark, scratch_dir, early)
    registered = [[("b", at(0))], [("b", at(0)), ("a", at(5))]]
    out = f"{scratch_dir}/out"

    def run(known):
        table = spark.createDataFrame(known, "container_id string, registered_at timestamp")
        rows = {r.message_id: (r.reason, r.released_at) for r in quarantine.run_quarantine_replay(spark, scratch_dir, table, out).collect()}
        return rows, {r.container_id: (r.fill_level, r.readings_applied) for r in state.container_state(spark, containers, out).collect()}

    rows, current = run(registered[0])
    assert rows == {1: ("unknown_container", None), 3: ("missing_container", None), 4: ("missing_fill", None), 5: ("unknown_container", None)}
    assert current == {"a": (None, 0), "b": (50, 1)}
    # The container appears: its message is applied with the next batch, also when copies of old messages land again.
    land_files(spark, scratch_dir, [message(6, 6, "a", 30.0, text="2026-02-01T00:00:00Z"), early[0], early[1]])
    for _ in range(2):
        rows, current = run(registered[1])
        assert rows[1] == ("unknown_container", at(5)) and rows[5][1] is None and set(rows) == {1, 3, 4, 5}
        assert current == {"a": (40, 2), "b": (50, 1)}


def test_messages_meet_the_registered_containers_once(spark, scratch_dir, monkeypatch):
    land_files(spark, scratch_dir, [message(1, 1, "a", 40.0), message(2, 2, "b", 50.0)])
    plans, merge = [], quarantine.reading_changes
    monkeypatch.setattr(quarantine, "reading_changes", lambda rows: plans.append(rows._jdf.queryExecution().optimizedPlan().toString()) or merge(rows))
    table = spark.createDataFrame([("a", at(0)), ("b", at(9))], "container_id string, registered_at timestamp")
    assert [r.message_id for r in quarantine.run_quarantine_replay(spark, scratch_dir, table, f"{scratch_dir}/out").collect()] == [2]
    assert len(plans) == 1 and "LeftSemi" not in plans[0] and "latitude" not in plans[0]
