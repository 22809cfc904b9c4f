"""Container state that loses no reading to late registration.

A message of a container that is not registered yet waits in a stored table.
The first micro-batch that finds the container registered applies its messages
together with the new ones, and they stop waiting in the same batch. Everything
a batch stores is keyed on the batch, so running it again changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binsight.functions.timeparse import event_time
from binsight.session import path_exists
from binsight.streaming.common import new_messages, remember, run_to_end, stream_table
from binsight.streaming.state import merge_reading_changes, reading_changes, reading_state
from binsight.streaming.versioned import VersionedTable

WAITING_SCHEMA = ("message_id bigint, received_at timestamp, container_id string, timestamp string, "
                  "fill_level double, battery double, temperature double")
WAITING_COLUMNS = [c.split()[0] for c in WAITING_SCHEMA.split(", ")]


def judged(messages: DataFrame, registered: DataFrame) -> DataFrame:
    """``messages`` with the reason to hold them back, null for those that can be applied on arrival."""
    known = registered.select(F.col("container_id").alias("_known"), "registered_at")
    rows = messages.join(known, F.col("container_id") == F.col("_known"), "left")
    reason = (F.when(F.col("container_id").isNull(), "missing_container")
              .when(F.col("fill_level").isNull(), "missing_fill")
              .when(F.col("registered_at").isNull() | (F.col("received_at") < F.col("registered_at")), "unknown_container"))
    return rows.withColumn("reason", reason).drop("_known", "registered_at")


def start_state_with_quarantine(spark: SparkSession, source_dir: str, registrations: Callable[[], DataFrame], out_dir: str,
                                available_now: bool = True, interval: str = "10 seconds", max_files: int | None = None):
    """Stream sensor messages into the container state table below ``out_dir``.

    ``registrations`` gives (container_id, registered_at) as they are when a
    batch runs, so containers may appear while the stream goes on.
    """
    quarantine, released, seen = (os.path.join(out_dir, n) for n in ("quarantine", "released", "seen"))
    state, waiting = reading_state(spark, out_dir), VersionedTable(spark, os.path.join(out_dir, "waiting"), WAITING_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        registered = registrations().groupBy("container_id").agg(F.min("registered_at").alias("registered_at"))
        # Judged once and kept: every later step is a filter and needs no join with all messages.
        messages = judged(new_messages(batch, batch_id, seen), registered).persist()
        store = lambda rows, folder: rows.write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))
        store(messages.where("reason is not null").select("message_id", "container_id", "received_at", "reason"), quarantine)

        unknown = messages.where("reason = 'unknown_container'")
        held = waiting.before(batch_id).unionByName(unknown.select(*WAITING_COLUMNS))
        free = held.join(registered, "container_id")
        store(free.select("message_id", F.greatest("registered_at", "received_at").alias("released_at")), released)
        applied = messages.where("reason is null").select(*WAITING_COLUMNS).unionByName(free.select(*WAITING_COLUMNS))
        changes = reading_changes(applied.withColumn("event_ts", event_time(F.col("timestamp"), F.col("received_at"))))
        state.replace(batch_id, lambda before: merge_reading_changes(before.unionByName(changes)))
        waiting.replace(batch_id, lambda before: held.join(registered, "container_id", "left_anti"))
        remember(messages, batch_id, seen)
        messages.unpersist()

    messages = stream_table(spark, source_dir, "sensor_messages", max_files).select(*WAITING_COLUMNS)
    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def quarantined_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every message that was held back, why, and when it was applied after all."""
    read = lambda name, schema: (spark.read.schema(schema).parquet(os.path.join(out_dir, name))
                                 if path_exists(spark, os.path.join(out_dir, name)) else spark.createDataFrame([], schema))
    held = read("quarantine", "message_id bigint, container_id string, received_at timestamp, reason string")
    freed = read("released", "message_id bigint, released_at timestamp").select("message_id", "released_at")
    return held.join(freed, "message_id", "left").select("message_id", "container_id", "received_at", "reason", "released_at")


def run_quarantine_replay(spark: SparkSession, source_dir: str, registrations: DataFrame, out_dir: str) -> DataFrame:
    """Stream all messages of ``source_dir`` and list those that had to wait."""
    run_to_end(start_state_with_quarantine(spark, source_dir, lambda: registrations, out_dir))
    return quarantined_messages(spark, out_dir)
