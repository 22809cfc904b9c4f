"""Notices of new routes to the drivers who are connected at that moment.

A route summary can land several times. Copies differ only in their arrival, so
a route arrives with its earliest copy. Each batch looks up the dates of its own
routes among what arrived before, joins those that are new with the connections
live at their arrival, and writes one message per pair as JSON text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binsight.session import path_exists
from binsight.streaming.common import run_to_end, stream_table

NOTICE_SCHEMA = ("route_id string, connection_id string, circuit_id string, truck_id string, sent_at timestamp, "
                 "stops int, distance_km double, duration_min double")
#: Messages keep microseconds, as arrival times have them.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def arrivals(routes: DataFrame) -> DataFrame:
    """Each distinct route once, with its key and its earliest arrival as sent_at."""
    content = [c for c in routes.columns if c != "received_at"]
    once = routes.groupBy(*content).agg(F.min("received_at").alias("sent_at"))
    return once.withColumn("route_key", F.sha2(F.to_json(F.struct(*content)), 256))


def notices(arrived: DataFrame, connections: DataFrame) -> DataFrame:
    """One row per route and connection of its circuit that is live when the route arrives."""
    drivers = connections.select("connection_id", F.col("circuit_id").alias("_circuit"), "connected_at", "ttl")
    live = ((F.col("circuit_id") == F.col("_circuit")) & (F.col("connected_at") <= F.col("sent_at"))
            & (F.unix_micros("sent_at") < F.col("ttl") * 1_000_000))
    return arrived.join(drivers, live).select(
        "route_key", "route_id", "connection_id", "circuit_id", "truck_id", "sent_at", F.col("optimized_stops").alias("stops"),
        F.round(F.col("total_distance_m") / 1000, 1).alias("distance_km"), F.round(F.col("total_duration_s") / 60, 1).alias("duration_min"))


def start_route_notices(spark: SparkSession, source_dir: str, connections_dir: str, out_dir: str, available_now: bool = True,
                        interval: str = "10 seconds", max_files: int | None = None):
    """Stream route summaries into messages below ``out_dir``.

    The connections table is read anew for each batch. A batch that is run again
    overwrites its own messages.
    """
    known, outbox = os.path.join(out_dir, "arrived"), os.path.join(out_dir, "messages")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = arrivals(batch).persist()
        if path_exists(spark, known):
            # Copies of a route share its date, so only the batch's dates are read.
            dates = [r[0] for r in batch.select(F.coalesce("date", F.lit("")).alias("date")).distinct().collect()]
            before = spark.read.schema("route_key string, sent_at timestamp, day string, batch bigint").parquet(known)
            before = before.where((F.col("batch") != batch_id) & F.coalesce("day", F.lit("")).isin(dates)).groupBy(
                F.col("route_key").alias("_key")).agg(F.min("sent_at").alias("_first"))
            new = new.join(before, F.col("route_key") == F.col("_key"), "left").where("_first is null or sent_at < _first").drop("_key", "_first")
        connections = spark.read.parquet(os.path.join(connections_dir, "connections.parquet"))
        notices(new, connections).write.mode("overwrite").option("timestampFormat", TIME_FORMAT).json(os.path.join(outbox, f"batch={batch_id}"))
        (new.select("route_key", "sent_at", F.col("date").alias("day"), F.lit(batch_id).cast("bigint").alias("batch"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(known))

    writer = stream_table(spark, source_dir, "route_results", max_files).writeStream.foreachBatch(handle)
    writer = writer.option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def sent_notices(spark: SparkSession, out_dir: str) -> DataFrame:
    """All messages that count.

    If an earlier copy of a route lands after a later one, the earlier one's
    messages replace those of the later one.
    """
    sent = spark.read.schema(f"route_key string, {NOTICE_SCHEMA}").option("timestampFormat", TIME_FORMAT).json(os.path.join(out_dir, "messages"))
    first = spark.read.schema("route_key string, sent_at timestamp").parquet(os.path.join(out_dir, "arrived")).groupBy("route_key").agg(
        F.min("sent_at").alias("sent_at"))
    return sent.join(first, ["route_key", "sent_at"], "left_semi").select(*[c.split()[0] for c in NOTICE_SCHEMA.split(", ")])


def run_route_notices(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    run_to_end(start_route_notices(spark, tables_dir, tables_dir, out_dir))
    return sent_notices(spark, out_dir)
