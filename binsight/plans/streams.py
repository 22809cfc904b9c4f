"""Streaming jobs run to completion over the tables as landing folders
(``availableNow``); each run uses its own checkpointed output folder, and a
later run on the same folder resumes where the previous one stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from binsight.operators.driver_actions import apply_emptied, emptied_outcomes
from binsight.session import job_folder
from binsight.sources.tables import read_table
from binsight.streaming import lake_sinks, notices, state


def lake_sensor_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake_sinks.sensor_lake(spark, tables_dir, job_folder(spark, "sensor_lake"))


def stream_landing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all messages and compare each arrival hour of the lake with what was received."""
    lake = lake_sinks.sensor_lake(spark, tables_dir, job_folder(spark, "landing_audit"))
    return lake_sinks.landing_audit(read_table(spark, tables_dir, "sensor_messages"), lake)


def live_route_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One message for each driver connection that is live when a route of its circuit arrives."""
    return notices.run_route_notices(spark, tables_dir, job_folder(spark, "route_notices"))


def route_results_stream_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake_sinks.route_lake(spark, tables_dir, job_folder(spark, "route_lake"))


def container_state_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state.run_state_upsert(spark, tables_dir, read_table(spark, tables_dir, "containers"),
                                  job_folder(spark, "container_state"))


def readings_series_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state.run_series_append(spark, tables_dir, read_table(spark, tables_dir, "containers"),
                                   job_folder(spark, "readings_series"))


def operational_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state.run_operational_stream(spark, tables_dir, read_table(spark, tables_dir, "containers"),
                                        job_folder(spark, "operational_state"))


def emptied_events_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome of every action; the containers' state after them is stored beside it."""
    containers, out = read_table(spark, tables_dir, "containers"), job_folder(spark, "emptied_events")
    outcomes = emptied_outcomes(read_table(spark, tables_dir, "driver_actions"), read_table(spark, tables_dir, "connections"), containers)
    outcomes.write.parquet(f"{out}/outcomes")
    outcomes = spark.read.schema(outcomes.schema).parquet(f"{out}/outcomes")
    apply_emptied(containers, outcomes).write.parquet(f"{out}/containers")
    return outcomes
