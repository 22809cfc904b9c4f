"""Reports on the service that containers get."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from binsight.operators import service_quality as sq
from binsight.operators.readings import unique_messages
from binsight.plans.streams import emptied_events_apply
from binsight.sources.tables import read_table
from binsight.streaming.state import reading_events


def _readings(spark, tables_dir) -> DataFrame:
    messages = unique_messages(read_table(spark, tables_dir, "sensor_messages"),
                               "received_at", "container_id", "timestamp", "fill_level")
    return reading_events(messages, read_table(spark, tables_dir, "containers"))


def overflow_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sq.overflow_episodes(_readings(spark, tables_dir), read_table(spark, tables_dir, "containers"))


def emptying_fill_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sq.emptying_fill_check(emptied_events_apply(spark, tables_dir), _readings(spark, tables_dir))


def schedule_compliance_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sq.schedule_compliance_daily(read_table(spark, tables_dir, "driver_actions"),
                                        emptied_events_apply(spark, tables_dir), read_table(spark, tables_dir, "containers"))
