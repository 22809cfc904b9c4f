"""Daily fill reports built on container-day statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binsight.functions.numeric import rounded_avg
from binsight.functions.timeparse import iso_instant
from binsight.operators.common import top_k_per_group, upper_median
from binsight.operators.readings import unique_messages, with_event_time

OVERFLOW_ABOVE = 90.0
UNDERUSED_BELOW = 10.0
LOW_BATTERY_BELOW = 20.0
HOT_ABOVE = 50.0


def circuit_day_stats(cds: DataFrame) -> DataFrame:
    """Per (date, circuit): reporting containers, readings, mean / max / upper
    median of container mean fills, overflow count and mean battery."""
    rows = cds.where(F.col("circuit_id") != "")
    keys = ["date", "circuit_id"]
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("containers_reporting"),
        F.sum("readings").alias("readings"),
        rounded_avg(F.col("avg_fill")).alias("avg_fill"),
        F.max("avg_fill").alias("max_fill"),
        F.count_if(F.col("max_fill") > OVERFLOW_ABOVE).alias("overflow_count"),
        rounded_avg(F.col("avg_battery")).alias("avg_battery"),
    )
    med = upper_median(rows, keys, "avg_fill", "median_fill")
    return agg.join(med, keys, "left").select(
        "date", "circuit_id", "containers_reporting", "readings", "avg_fill", "max_fill",
        "median_fill", "overflow_count", "avg_battery")


def zone_day_stats(cds: DataFrame) -> DataFrame:
    return cds.groupBy("date", "zone").agg(
        F.count(F.lit(1)).alias("containers"),
        rounded_avg(F.col("avg_fill")).alias("avg_fill"))


def shift_day_stats(cds: DataFrame) -> DataFrame:
    return cds.groupBy("date", "shift").agg(
        F.count(F.lit(1)).alias("containers"),
        rounded_avg(F.col("avg_fill")).alias("avg_fill"),
        F.count_distinct("circuit_id").alias("circuits"))


def day_summary(cds: DataFrame, *keys: str) -> DataFrame:
    """One row per date, or per ``keys``, of container-day statistics."""
    return cds.groupBy(*keys or ["date"]).agg(
        F.sum("readings").alias("total_readings"),
        F.count(F.lit(1)).alias("containers_reporting"),
        rounded_avg(F.col("avg_fill")).alias("avg_fill"),
        F.count_if(F.col("max_fill") > OVERFLOW_ABOVE).alias("overflowing"),
        F.count_if(F.col("avg_fill") < UNDERUSED_BELOW).alias("underutilized"),
        F.count_if((F.col("min_battery") > 0) & (F.col("min_battery") < LOW_BATTERY_BELOW)).alias("battery_alerts"),
        F.count_if(F.col("max_temp") > HOT_ABOVE).alias("temperature_alerts"),
    )


def fill_hotspots(circuit_stats: DataFrame, k: int = 20) -> DataFrame:
    ranked = top_k_per_group(circuit_stats, ["date"],
                             [F.col("avg_fill").desc(), F.col("circuit_id").asc()], k)
    return ranked.select("date", F.col("rank").cast("int"), "circuit_id", "avg_fill", "max_fill",
                         "containers_reporting", "overflow_count")


def battery_alerts(cds: DataFrame, k: int = 50) -> DataFrame:
    cand = cds.where((F.col("min_battery") > 0) & (F.col("min_battery") < LOW_BATTERY_BELOW))
    ranked = top_k_per_group(cand, ["date"], [F.col("min_battery").asc(), F.col("container_id").asc()], k)
    return ranked.select("date", F.col("rank").cast("int"), "container_id", "circuit_id", "min_battery")


def temperature_alerts(cds: DataFrame, k: int = 20) -> DataFrame:
    cand = cds.where(F.col("max_temp") > HOT_ABOVE)
    ranked = top_k_per_group(cand, ["date"], [F.col("max_temp").desc(), F.col("container_id").asc()], k)
    return ranked.select("date", F.col("rank").cast("int"), "container_id", "circuit_id", "max_temp")


def heatmap_points(cds: DataFrame) -> DataFrame:
    rows = cds.where((F.col("latitude") != 0) & (F.col("longitude") != 0))
    return rows.select("date", "container_id", "latitude", "longitude",
                       F.round(F.col("avg_fill").cast("decimal(10,1)") / 100, 2).cast("double").alias("intensity"))


def hourly_fill_pattern(messages: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Mean fill, readings and distinct reporting containers per UTC (date, hour).

    Only readings whose device time parses count. The distinct count is exact
    by default; ``approximate`` switches to HyperLogLog++ with relative
    standard deviation ``rsd`` for long histories.
    """
    rows = with_event_time(unique_messages(
        messages.where(F.col("container_id").isNotNull()),
        "received_at", "container_id", "timestamp", "fill_level"), fallback_to_arrival=False)
    rows = rows.where(F.col("event_ts").isNotNull()).withColumn("hour_of_day", F.hour("event_ts"))
    distinct = (F.approx_count_distinct("container_id", rsd) if approximate
                else F.count_distinct("container_id"))
    return rows.groupBy("date", "hour_of_day").agg(
        rounded_avg(F.col("fill_level")).alias("avg_fill"),
        F.count(F.lit(1)).alias("readings"),
        distinct.alias("containers"))


def top_full_readings(messages: DataFrame, k: int = 10, threshold: float = 90.0) -> DataFrame:
    """Per arrival day, the containers with the most readings at or above ``threshold``."""
    lake = unique_messages(messages, "received_at", "container_id", "fill_level").withColumn(
        "day", F.to_date("received_at"))
    totals = lake.groupBy("day").agg(F.count(F.lit(1)).alias("total_readings"))
    full = (lake.where(F.col("container_id").isNotNull() & (F.col("fill_level") >= threshold))
                .groupBy("day", "container_id").agg(F.count(F.lit(1)).alias("full_readings")))
    ranked = top_k_per_group(full, ["day"], [F.col("full_readings").desc(), F.col("container_id").asc()], k)
    return ranked.join(totals, "day").select(
        "day", F.col("rank").cast("int"), "container_id", "full_readings", "total_readings")


def late_reading_accounting(messages: DataFrame) -> DataFrame:
    """Per arrival day: messages whose event day is before / after the arrival day."""
    rows = unique_messages(messages, "received_at", "timestamp").select(
        F.to_date("received_at").alias("arrival_date"), "received_at",
        iso_instant(F.col("timestamp")).alias("event_ts"))
    ev_date = F.to_date("event_ts")
    agg = rows.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("event_ts").isNull()).alias("unparsed"),
        F.count_if(ev_date < F.col("arrival_date")).alias("event_earlier"),
        F.count_if(ev_date > F.col("arrival_date")).alias("event_later"),
        F.max((F.unix_micros("received_at") - F.unix_micros("event_ts")) / F.lit(3.6e9)).alias("max_lag_hours"),
    )
    return agg.select("arrival_date", "messages", "unparsed", "event_earlier", "event_later",
                      (F.col("messages") - F.col("unparsed") - F.col("event_earlier") - F.col("event_later")).alias("same_day"),
                      "max_lag_hours")
