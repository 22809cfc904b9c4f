"""Daily fill report jobs over the sensor feed and the container table.

Each function takes a session and the folder holding the tables and returns
the report as a DataFrame (lazy; nothing is collected).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from binsight.operators import fill_reports as fr
from binsight.operators.readings import container_day_stats as _container_day_stats
from binsight.sources.tables import read_table


def _cds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _container_day_stats(read_table(spark, tables_dir, "sensor_messages"),
                                read_table(spark, tables_dir, "containers"))


def container_day_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per container and day: reading count, fill / battery / temperature statistics."""
    return _cds(spark, tables_dir)


def circuit_day_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per circuit and day: mean, max and upper median fill, overflow count, battery."""
    return fr.circuit_day_stats(_cds(spark, tables_dir))


def zone_day_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.zone_day_stats(_cds(spark, tables_dir))


def shift_day_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.shift_day_stats(_cds(spark, tables_dir))


def day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.day_summary(_cds(spark, tables_dir))


def fill_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 fullest circuits of each day."""
    return fr.fill_hotspots(fr.circuit_day_stats(_cds(spark, tables_dir)))


def battery_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.battery_alerts(_cds(spark, tables_dir))


def temperature_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.temperature_alerts(_cds(spark, tables_dir))


def heatmap_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.heatmap_points(_cds(spark, tables_dir))


def hourly_fill_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.hourly_fill_pattern(read_table(spark, tables_dir, "sensor_messages"))


def hourly_pattern_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly pattern with a HyperLogLog++ distinct-container estimate."""
    return fr.hourly_fill_pattern(read_table(spark, tables_dir, "sensor_messages"), approximate=True)


def top_full_readings_adhoc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.top_full_readings(read_table(spark, tables_dir, "sensor_messages"))


def late_reading_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.late_reading_accounting(read_table(spark, tables_dir, "sensor_messages"))
