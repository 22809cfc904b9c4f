"""Sensor readings: de-duplication, event time and per container-day statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binsight.functions.numeric import EXACT
from binsight.functions.timeparse import event_time, iso_instant

READING_COLUMNS = ["message_id", "received_at", "container_id", "timestamp", "fill_level",
                   "battery", "temperature", "latitude", "longitude"]


def unique_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """One row per message_id (redelivered identical copies collapse).

    Rows sharing a message_id are identical copies, so a row-level DISTINCT
    over the projected columns (which include message_id) is the same as
    keeping one row per message_id, and it runs as a hash aggregate with
    map-side removal of local copies. The shuffle hashes the message id along
    with the row, which spreads evenly even when one container floods the feed.
    """
    cols = list(dict.fromkeys(["message_id", *columns])) if columns else READING_COLUMNS
    return messages.select(*cols).distinct()


def with_event_time(readings: DataFrame, fallback_to_arrival: bool = True) -> DataFrame:
    """Add ``event_ts`` (device time honouring its offset) and its UTC ``date``.

    With ``fallback_to_arrival`` an unreadable device time falls back to
    received_at; otherwise such rows get a null event_ts.
    """
    ts = (event_time(F.col("timestamp"), F.col("received_at")) if fallback_to_arrival
          else iso_instant(F.col("timestamp")))
    return readings.withColumn("event_ts", ts).withColumn("date", F.to_date("event_ts"))


def container_dimension(containers: DataFrame) -> DataFrame:
    """The container attributes reports attach, with the missing-value defaults."""
    return containers.select(
        "container_id",
        F.coalesce("circuit_id", F.lit("")).alias("circuit_id"),
        F.coalesce("zone", F.lit("unknown")).alias("zone"),
        F.coalesce("shift", F.lit("")).alias("shift"),
        F.coalesce(F.col("latitude").cast("double"), F.lit(0.0)).alias("latitude"),
        F.coalesce(F.col("longitude").cast("double"), F.lit(0.0)).alias("longitude"),
    )


def container_day_stats(messages: DataFrame, containers: DataFrame) -> DataFrame:
    """Per (date, container): reading count and fill / battery / temperature
    statistics rounded to 1 decimal, with circuit, zone, shift and position.

    Aggregation runs before the join, so the dimension join sees one row per
    container-day (no skew from a flooding sensor) and Spark may broadcast the
    dimension when its measured size allows.
    """
    readings = with_event_time(unique_messages(
        messages.where(F.col("container_id").isNotNull()),
        "received_at", "container_id", "timestamp", "fill_level", "battery", "temperature"))

    return with_dimension(statistics(partial_sums(readings, "date", "container_id")), containers)


#: What a group of readings keeps so that groups can be merged later.
PARTIAL_SUMS = ("readings bigint, fill_sum decimal(38,8), fill_count bigint, fill_max double, fill_min double, "
                "battery_sum decimal(38,8), battery_count bigint, battery_min double, "
                "temperature_sum decimal(38,8), temperature_count bigint, temperature_max double")


def partial_sums(readings: DataFrame, *keys: str) -> DataFrame:
    """Exact sums, counts and extremes of the readings per ``keys``."""
    exact = lambda name: F.coalesce(F.sum(F.col(name).cast(EXACT)), F.lit(0)).cast("decimal(38,8)")
    return readings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"),
        exact("fill_level").alias("fill_sum"), F.count("fill_level").alias("fill_count"),
        F.max("fill_level").alias("fill_max"), F.min("fill_level").alias("fill_min"),
        exact("battery").alias("battery_sum"), F.count("battery").alias("battery_count"), F.min("battery").alias("battery_min"),
        exact("temperature").alias("temperature_sum"), F.count("temperature").alias("temperature_count"),
        F.max("temperature").alias("temperature_max"))


def merged_sums(partials: DataFrame, *keys: str) -> DataFrame:
    """``partials`` of several groups as those of their union."""
    def merged(name: str) -> Column:
        how = F.max if name.endswith("_max") else F.min if name.endswith("_min") else F.sum
        return how(name).cast("decimal(38,8)" if name.endswith("_sum") else "double" if how is not F.sum else "bigint").alias(name)
    return partials.groupBy(*keys).agg(*[merged(c.split()[0]) for c in PARTIAL_SUMS.split(", ")])


def statistics(partials: DataFrame) -> DataFrame:
    """Fill, battery and temperature statistics rounded to 1 decimal, 0 where nothing was measured; other columns stay."""
    mean = lambda name: F.coalesce(F.round(F.try_divide(f"{name}_sum", f"{name}_count"), 1).cast("double"), F.lit(0.0))
    rounded = lambda name: F.coalesce(F.round(name, 1), F.lit(0.0))
    sums = {c.split()[0] for c in PARTIAL_SUMS.split(", ")} - {"readings"}
    return partials.select(
        *[c for c in partials.columns if c not in sums],
        mean("fill").alias("avg_fill"), rounded("fill_max").alias("max_fill"), rounded("fill_min").alias("min_fill"),
        mean("battery").alias("avg_battery"), rounded("battery_min").alias("min_battery"),
        mean("temperature").alias("avg_temp"), rounded("temperature_max").alias("max_temp"))


def with_dimension(stats: DataFrame, containers: DataFrame) -> DataFrame:
    """Container-day ``stats`` with circuit, zone, shift and position."""
    dim = container_dimension(containers)
    joined = stats.join(dim, "container_id", "left")
    return joined.select(
        "date", "container_id",
        F.coalesce("circuit_id", F.lit("")).alias("circuit_id"),
        F.coalesce("zone", F.lit("unknown")).alias("zone"),
        F.coalesce("shift", F.lit("")).alias("shift"),
        F.coalesce("latitude", F.lit(0.0)).alias("latitude"),
        F.coalesce("longitude", F.lit(0.0)).alias("longitude"),
        "readings", "avg_fill", "max_fill", "min_fill", "avg_battery", "min_battery",
        "avg_temp", "max_temp",
    )
