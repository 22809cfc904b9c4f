"""Streaming lake sinks: every message lands in the lake partitioned by its
arrival hour, independently of the operational path (own checkpoint)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binsight.streaming.common import ARRIVAL_PARTITIONS, land, new_messages, run_to_end, stream_table, with_arrival_partitions


def _start(stream: DataFrame, handle, checkpoint: str, available_now: bool, interval: str):
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_sensor_lake_sink(spark: SparkSession, source_dir: str, lake_path: str, checkpoint: str,
                           available_now: bool = True, interval: str = "300 seconds"):
    """Land sensor messages once per message_id, partitioned by arrival hour,
    in whatever order their files come."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        land(new_messages(batch, batch_id, lake_path), batch_id, lake_path)

    return _start(stream_table(spark, source_dir, "sensor_messages"), handle, checkpoint, available_now, interval)


def start_route_lake_sink(spark: SparkSession, source_dir: str, lake_path: str, checkpoint: str,
                          available_now: bool = True, interval: str = "900 seconds"):
    """Land route summaries exactly once each (repeats in the input stay
    repeated), partitioned by arrival hour; micro-batches every 15 minutes."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        land(with_arrival_partitions(batch, "received_at"), batch_id, lake_path)

    return _start(stream_table(spark, source_dir, "route_results"), handle, checkpoint, available_now, interval)


def read_lake(spark: SparkSession, lake_path: str, columns: list[str]) -> DataFrame:
    """The landed rows."""
    return spark.read.parquet(lake_path).select(*columns)


def sensor_lake(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    lake, ckpt = os.path.join(out_dir, "lake"), os.path.join(out_dir, "checkpoint")
    run_to_end(start_sensor_lake_sink(spark, source_dir, lake, ckpt))
    cols = ["message_id", "received_at", "container_id", "timestamp", "fill_level", "battery", "temperature",
            "latitude", "longitude"] + ARRIVAL_PARTITIONS
    return read_lake(spark, lake, cols)


def landing_audit(messages: DataFrame, lake: DataFrame) -> DataFrame:
    """Per arrival hour, what was received, how many copies that had, and what the lake holds."""
    received = messages.groupBy(F.date_trunc("hour", "received_at").alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("received"), (F.count(F.lit(1)) - F.count_distinct("message_id")).alias("copies_dropped"))
    hour = F.make_timestamp(*[F.col(c) for c in ARRIVAL_PARTITIONS], F.lit(0), F.lit(0))
    landed = lake.groupBy(hour.alias("arrival_hour")).agg(F.count(F.lit(1)).alias("landed"))
    return received.join(landed, "arrival_hour", "left").select("arrival_hour", "received", "copies_dropped", F.coalesce("landed", F.lit(0)).alias("landed"))


def route_lake(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    lake, ckpt = os.path.join(out_dir, "lake"), os.path.join(out_dir, "checkpoint")
    run_to_end(start_route_lake_sink(spark, source_dir, lake, ckpt))
    cols = ["route_id", "circuit_id", "truck_id", "date", "created_at", "baseline_distance_m", "total_distance_m",
            "baseline_duration_s", "total_duration_s", "baseline_stops", "optimized_stops", "stops_skipped",
            "distance_improvement_pct", "duration_improvement_pct", "solver", "solver_status", "received_at"]
    return read_lake(spark, lake, cols + ARRIVAL_PARTITIONS)
