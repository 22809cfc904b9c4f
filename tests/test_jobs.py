"""Brute-force, law and round-trip checks of jobs without reference SQL."""

import os

import numpy as np
from pyspark.sql import functions as F
from binsight.plans import lake
from binsight.streaming import state


def test_trend_merge_is_idempotent_and_order_free(spark, tables, scratch_dir):
    results = spark.read.parquet(os.path.join(tables, "route_results.parquet"))
    a, b = os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "b")
    for d in ("2026-03-20", "2026-03-25", "2026-03-30"):
        lake.merge_trend(spark, results.where(F.col("date") <= d), a, d)
    cols = ["circuit_id", "date", "routes", "avg_distance_pct", "saved_km"]
    once = sorted(map(tuple, lake.merge_trend(spark, results, b, "2026-03-30").select(*cols).collect()))
    again = sorted(map(tuple, lake.merge_trend(spark, results, b, "2026-03-30").select(*cols).collect()))
    first = sorted(map(tuple, lake.read_partitioned(spark, a, lake.TREND_SCHEMA).select(*cols).collect()))
    assert first == once == again and len(once) > 0


def _split_landing(spark, tables, folder, name, cut_col):
    df = spark.read.parquet(os.path.join(tables, f"{name}.parquet"))
    pdf = df.toPandas()
    pdf = pdf.sort_values(cut_col, kind="stable")
    half = len(pdf) // 2
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    parts = [pdf.iloc[:half], pdf.iloc[half:]]
    return df.schema, parts, target


def test_state_stream_restart_equals_batch(spark, tables, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    schema, parts, target = _split_landing(spark, tables, landing, "sensor_messages", "received_at")
    containers = spark.read.parquet(os.path.join(tables, "containers.parquet"))
    out = os.path.join(scratch_dir, "state")
    spark.createDataFrame(parts[0], schema).write.parquet(os.path.join(target, "part=0"))
    state.run_state_upsert(spark, landing, containers, out)
    spark.createDataFrame(parts[1], schema).write.parquet(os.path.join(target, "part=1"))
    streamed = state.run_state_upsert(spark, landing, containers, out)
    messages = spark.read.parquet(os.path.join(tables, "sensor_messages.parquet")).distinct()
    batch = state.apply_reading_state(containers, state.reading_changes(state.reading_events(messages, containers)))
    cols = streamed.columns
    assert sorted(map(tuple, streamed.select(*cols).collect())) == sorted(map(tuple, batch.select(*cols).collect()))


def test_lake_sink_lands_each_message_once(spark, tables, scratch_dir):
    from binsight.streaming import lake_sinks
    out = lake_sinks.sensor_lake(spark, tables, scratch_dir)
    again = lake_sinks.sensor_lake(spark, tables, scratch_dir)
    src = spark.read.parquet(os.path.join(tables, "sensor_messages.parquet"))
    n = src.select("message_id").distinct().count()
    assert out.count() == n == again.count() == out.select("message_id").distinct().count()
