"""Shared pieces of the streaming jobs: file sources over a landing folder
and run helpers."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from binsight.session import path_exists

ARRIVAL_PARTITIONS = ["year", "month", "day", "hour"]


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` landing in ``folder``
    (``<name>.parquet`` files or a ``<name>.parquet`` directory of parts).
    The schema is fixed from the table, never inferred per micro-batch."""
    path = os.path.join(folder, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path_exists(spark, path, folder=True):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; surface failures."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def with_arrival_partitions(df: DataFrame, ts: str) -> DataFrame:
    return df.select("*", F.year(ts).alias("year"), F.month(ts).alias("month"),
                     F.dayofmonth(ts).alias("day"), F.hour(ts).alias("hour"))


def _number(parts: list[str]) -> Column:
    """Arrival partitions as one number, such as 20260301 for a day."""
    return reduce(lambda number, part: number * 100 + F.col(part), parts[1:], F.col(parts[0]))


def new_messages(batch: DataFrame, batch_id: int, landed_path: str) -> DataFrame:
    """The messages of a micro-batch that no earlier batch brought, once each.

    ``landed_path`` holds what earlier batches landed, by arrival hour or day
    and batch. Copies of a message share their arrival time, so only the hours
    that this batch touches are read, however late its files came. A batch that
    is run again does not see its own first try.
    """
    fresh = with_arrival_partitions(batch.dropDuplicates(["message_id"]), "received_at")
    if not path_exists(batch.sparkSession, landed_path):
        return fresh
    # As plain numbers, the batch's days and hours select partitions before anything is read.
    day, hour = _number(ARRIVAL_PARTITIONS[:3]), _number(ARRIVAL_PARTITIONS)
    hours = [r[0] for r in with_arrival_partitions(batch.select("received_at"), "received_at").select(hour).distinct().collect()]
    landed = batch.sparkSession.read.schema(
        "message_id bigint, year int, month int, day int, hour int, batch bigint").parquet(landed_path)
    earlier = landed.where((F.col("batch") != batch_id) & day.isin(list({h // 100 for h in hours})) & hour.isin(hours))
    return fresh.join(earlier.select("message_id"), "message_id", "left_anti")


def remember(messages: DataFrame, batch_id: int, path: str) -> None:
    """Keep the ids of ``messages`` for ``new_messages``, by arrival day."""
    land(messages.select("message_id", *ARRIVAL_PARTITIONS), batch_id, path, ARRIVAL_PARTITIONS[:3])


def land(rows: DataFrame, batch_id: int, path: str, by: list[str] = ARRIVAL_PARTITIONS) -> None:
    """Write a micro-batch by arrival hour and batch; writing it again replaces it.

    Rows are rebalanced: a task writes many small hours, and a large hour is
    written by many tasks.
    """
    (rows.withColumn("batch", F.lit(batch_id).cast("bigint")).hint("rebalance", *by)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by, "batch").parquet(path))
