"""Keyed container state maintained from streams.

Each micro-batch is reduced natively to one change row per key (partial
aggregation absorbs a flooding sensor) and merged into a stored table with one
row per container. Merging is "latest wins", so the outcome does not depend on
how the input was cut into micro-batches and equals a batch run over the same
rows; a batch that is run again after a failure starts from the same state.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from binsight.functions import domain as dm
from binsight.functions.timeparse import event_time, iso_instant
from binsight.session import path_exists
from binsight.streaming.common import new_messages, remember, run_to_end, stream_table
from binsight.streaming.versioned import VersionedTable

RETENTION_DAYS = 30


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))


def _read_log(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def _known(containers: DataFrame) -> DataFrame:
    return containers.select("container_id").distinct()


def reading_events(messages: DataFrame, containers: DataFrame) -> DataFrame:
    """Valid readings (known container, fill present) with their event time."""
    rows = messages.where(F.col("container_id").isNotNull() & F.col("fill_level").isNotNull())
    rows = rows.join(_known(containers), "container_id", "left_semi")
    return rows.withColumn("event_ts", event_time(F.col("timestamp"), F.col("received_at")))


def quarantine_messages(messages: DataFrame, containers: DataFrame) -> DataFrame:
    known = _known(containers).withColumnRenamed("container_id", "_k")
    rows = messages.join(known, messages["container_id"] == known["_k"], "left")
    reason = (F.when(F.col("container_id").isNull(), "missing_container")
              .when(F.col("fill_level").isNull(), "missing_fill")
              .when(F.col("_k").isNull(), "unknown_container"))
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_k")


# -- Sensor readings -> container state -------------------------------------

CHANGE_SCHEMA = ("container_id string, last struct<event_ts:timestamp,received_at:timestamp,message_id:bigint,"
                 "fill_level:double>, bat struct<k:struct<event_ts:timestamp,received_at:timestamp,"
                 "message_id:bigint>,v:double>, tmp struct<k:struct<event_ts:timestamp,received_at:timestamp,"
                 "message_id:bigint>,v:double>, applied bigint")


def _order() -> Column:
    return F.struct("event_ts", "received_at", "message_id")


def reading_changes(events: DataFrame) -> DataFrame:
    """Per container: last reading, last non-null battery / temperature, count."""
    def last_of(value: str) -> Column:
        return F.max_by(F.struct(_order().alias("k"), F.col(value).alias("v")),
                        F.when(F.col(value).isNotNull(), _order()))
    return events.groupBy("container_id").agg(
        F.max(F.struct("event_ts", "received_at", "message_id", "fill_level")).alias("last"),
        last_of("battery").alias("bat"), last_of("temperature").alias("tmp"),
        F.count(F.lit(1)).alias("applied"))


def merge_reading_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy("container_id").agg(
        F.max("last").alias("last"), F.max_by("bat", F.col("bat.k")).alias("bat"),
        F.max_by("tmp", F.col("tmp.k")).alias("tmp"), F.sum("applied").alias("applied"))


def apply_reading_state(containers: DataFrame, changes: DataFrame) -> DataFrame:
    """``containers`` with the merged ``changes``, which have at most one row per container."""
    out = containers.join(changes, "container_id", "left")
    fill = F.round(F.col("last.fill_level"), 1)
    has = F.col("last").isNotNull()

    def dec(v: Column) -> Column:
        return F.round(v, 1).cast("decimal(5,1)")

    return out.select(
        "container_id",
        F.when(has, dec(F.col("last.fill_level"))).otherwise(F.col("fill_level").cast("decimal(5,1)")).alias("fill_level"),
        F.when(has, dm.priority(fill)).otherwise(F.col("priority")).alias("priority"),
        F.when(has, dm.needs_collection(fill)).otherwise(F.col("needs_collection")).alias("needs_collection"),
        F.coalesce(dec(F.col("bat.v")), F.col("battery").cast("decimal(5,1)")).alias("battery"),
        F.coalesce(dec(F.col("tmp.v")), F.col("temperature").cast("decimal(5,1)")).alias("temperature"),
        F.when(has, F.col("last.event_ts")).otherwise(iso_instant(F.col("fill_updated_at"))).alias("fill_updated_at"),
        F.coalesce(F.col("applied"), F.lit(0)).alias("readings_applied"))


def start_state_upsert(spark: SparkSession, source_dir: str, containers: DataFrame, out_dir: str,
                       available_now: bool = True, interval: str = "10 seconds"):
    """Stream sensor messages into the container state table; invalid and
    unknown-container messages go to the quarantine folder."""
    messages = stream_table(spark, source_dir, "sensor_messages")
    quarantine, seen = (os.path.join(out_dir, n) for n in ("quarantine", "seen"))
    state = reading_state(spark, out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Three sinks read the same new messages: keep them once instead of finding them again.
        fresh = new_messages(batch, batch_id, seen).persist()
        once = fresh.select(*batch.columns)
        changes = reading_changes(reading_events(once, containers))
        state.replace(batch_id, lambda before: merge_reading_changes(before.unionByName(changes)))
        _write_batch(quarantine_messages(once, containers), quarantine, batch_id)
        remember(fresh, batch_id, seen)
        fresh.unpersist()

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def reading_state(spark: SparkSession, out_dir: str) -> VersionedTable:
    return VersionedTable(spark, os.path.join(out_dir, "state"), CHANGE_SCHEMA)


def container_state(spark: SparkSession, containers: DataFrame, out_dir: str) -> DataFrame:
    return apply_reading_state(containers, reading_state(spark, out_dir).read())


def run_state_upsert(spark: SparkSession, source_dir: str, containers: DataFrame, out_dir: str) -> DataFrame:
    run_to_end(start_state_upsert(spark, source_dir, containers, out_dir))
    return container_state(spark, containers, out_dir)


# -- Readings time series -----------------------------------------------------

SERIES_SCHEMA = ("container_id string, event_ts timestamp, w struct<received_at:timestamp,message_id:bigint,"
                 "fill_level:double>")


def series_changes(events: DataFrame) -> DataFrame:
    """One row per (container, event instant): the latest write wins."""
    return events.groupBy("container_id", "event_ts").agg(
        F.max(F.struct("received_at", "message_id", "fill_level")).alias("w"))


def series_table(changes: DataFrame, as_of: Column) -> DataFrame:
    """The series without the rows that have expired at ``as_of``."""
    rows = changes.groupBy("container_id", "event_ts").agg(F.max("w").alias("w"))
    out = rows.select(
        "container_id", F.col("event_ts").alias("event_time"),
        F.round(F.col("w.fill_level"), 1).cast("decimal(5,1)").alias("fill_level"),
        dm.priority(F.round(F.col("w.fill_level"), 1)).alias("priority"),
        F.col("w.message_id").alias("message_id"), F.col("w.received_at").alias("received_at"),
        (F.col("w.received_at") + F.make_interval(days=F.lit(RETENTION_DAYS))).alias("expires_at"))
    return out.where(F.col("expires_at") > as_of)


def start_series_append(spark: SparkSession, source_dir: str, containers: DataFrame, out_dir: str,
                        available_now: bool = True, interval: str = "10 seconds"):
    messages = stream_table(spark, source_dir, "sensor_messages")
    log, arrivals = os.path.join(out_dir, "changes"), os.path.join(out_dir, "arrivals")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(series_changes(reading_events(batch, containers)), log, batch_id)
        _write_batch(batch.agg(F.max("received_at").alias("latest")), arrivals, batch_id)

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def run_series_append(spark: SparkSession, source_dir: str, containers: DataFrame, out_dir: str,
                      as_of: Column | None = None) -> DataFrame:
    """The series at ``as_of``, by default the latest arrival of any message, valid or not."""
    run_to_end(start_series_append(spark, source_dir, containers, out_dir))
    if as_of is None:
        as_of = _read_log(spark, os.path.join(out_dir, "arrivals"), "latest timestamp").select(F.max("latest")).scalar()
    return series_table(_read_log(spark, os.path.join(out_dir, "changes"), SERIES_SCHEMA), as_of)


# -- Readings and emptied actions -> operational state -----------------------

EVENT_SCHEMA = ("container_id string, last struct<t:timestamp,kind:int,received_at:timestamp,id:bigint,"
                "fill_level:double>, emptied timestamp")
#: Of two events at one time, the emptying counts.
READING, EMPTIED = 0, 1


def unified_events(messages: DataFrame, actions: DataFrame, containers: DataFrame) -> DataFrame:
    """Readings and emptyings of known containers as one event stream."""
    r = reading_events(messages, containers).select(
        "container_id", F.col("event_ts").alias("t"), F.lit(READING).alias("kind"), "received_at",
        F.col("message_id").alias("id"), "fill_level")
    e = emptied_actions(actions).join(_known(containers), "container_id", "left_semi").select(
        "container_id", F.col("received_at").alias("t"), F.lit(EMPTIED).alias("kind"), "received_at",
        F.col("action_id").alias("id"), F.lit(None).cast("double").alias("fill_level"))
    return r.unionByName(e)


def emptied_actions(actions: DataFrame) -> DataFrame:
    return actions.where((F.col("action") == "container_emptied") & F.col("container_id").isNotNull()
                         & (F.col("container_id") != ""))


def event_changes(events: DataFrame) -> DataFrame:
    return events.groupBy("container_id").agg(
        F.max(F.struct("t", "kind", "received_at", "id", "fill_level")).alias("last"),
        F.max(F.when(F.col("kind") == EMPTIED, F.col("t"))).alias("emptied"))


def merge_event_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy("container_id").agg(F.max("last").alias("last"), F.max("emptied").alias("emptied"))


def event_state(spark: SparkSession, out_dir: str) -> VersionedTable:
    return VersionedTable(spark, os.path.join(out_dir, "state"), EVENT_SCHEMA)


def operational_state(containers: DataFrame, changes: DataFrame) -> DataFrame:
    """``containers`` with the merged ``changes``, which have at most one row per container."""
    out = containers.join(changes, "container_id", "left")
    has = F.col("last").isNotNull()
    reading = F.col("last.kind") == READING
    fill = F.when(reading, F.round(F.col("last.fill_level"), 1)).otherwise(F.lit(0.0))
    return out.select(
        "container_id",
        F.when(has, fill.cast("decimal(5,1)")).otherwise(F.col("fill_level").cast("decimal(5,1)")).alias("fill_level"),
        F.when(has, dm.priority(fill)).otherwise(F.col("priority")).alias("priority"),
        F.when(has, dm.needs_collection(fill)).otherwise(F.col("needs_collection")).alias("needs_collection"),
        F.when(has, F.col("last.t")).otherwise(iso_instant(F.col("fill_updated_at"))).alias("updated_at"),
        F.coalesce(F.col("emptied"), iso_instant(F.col("last_emptied_at"))).alias("last_emptied_at"),
        F.when(~has, "none").when(reading, "reading").otherwise("emptied").alias("last_event"))


def start_operational_stream(spark: SparkSession, source_dir: str, containers: DataFrame, out_dir: str,
                             available_now: bool = True, interval: str = "10 seconds"):
    messages = stream_table(spark, source_dir, "sensor_messages").select(
        "message_id", "received_at", "container_id", "timestamp", "fill_level")
    actions = stream_table(spark, source_dir, "driver_actions")
    tagged = messages.select(F.lit("reading").alias("_src"), "*", F.lit(None).cast("bigint").alias("action_id"),
                             F.lit(None).cast("string").alias("action"))
    tagged = tagged.unionByName(actions.select(
        F.lit("action").alias("_src"), F.lit(None).cast("bigint").alias("message_id"), "received_at",
        "container_id", F.lit(None).cast("string").alias("timestamp"),
        F.lit(None).cast("double").alias("fill_level"), "action_id", "action"))
    state, quarantine = event_state(spark, out_dir), os.path.join(out_dir, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        msgs = batch.where(F.col("_src") == "reading").drop("_src", "action_id", "action")
        acts = batch.where(F.col("_src") == "action").select("action_id", "received_at", "container_id", "action")
        changes = event_changes(unified_events(msgs, acts, containers))
        state.replace(batch_id, lambda before: merge_event_changes(before.unionByName(changes)))
        known = _known(containers).withColumnRenamed("container_id", "_k")
        bad_acts = acts.join(known, acts["container_id"] == known["_k"], "left").where(
            (F.coalesce(F.col("action"), F.lit("")) != "container_emptied") | F.col("_k").isNull()).drop("_k")
        _write_batch(quarantine_messages(msgs, containers).select(
            F.lit("reading").alias("source"), F.col("message_id").alias("id"), "container_id", "reason"),
            quarantine, batch_id)
        _write_batch(bad_acts.select(F.lit("action").alias("source"), F.col("action_id").alias("id"),
                                     "container_id", F.lit("rejected_action").alias("reason")),
                     os.path.join(out_dir, "quarantine_actions"), batch_id)
        batch.unpersist()

    writer = tagged.writeStream.foreachBatch(handle).option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def run_operational_stream(spark: SparkSession, source_dir: str, containers: DataFrame, out_dir: str) -> DataFrame:
    run_to_end(start_operational_stream(spark, source_dir, containers, out_dir))
    return operational_state(containers, event_state(spark, out_dir).read())
