"""Daily fill reports kept up to date from Silver readings.

Each arrival day leaves one row of exact sums per container and date. Reports
are merged from these rows, so a late reading costs its own date's rows and
never another scan of the feed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from binsight.operators import fill_reports as fr
from binsight.operators.readings import PARTIAL_SUMS, merged_sums, partial_sums, statistics, with_dimension
from binsight.plans.lake import load_landed_files
from binsight.session import job_folder
from binsight.sources.sinks import write_partitioned
from binsight.sources.tables import read_table


def _partials(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(f"container_id string, {PARTIAL_SUMS}, date string, arrived string").parquet(os.path.join(root, "day_partials"))


def refresh_day_reports(spark: SparkSession, files: DataFrame, containers: DataFrame, root: str) -> dict[str, T.StructType]:
    """Load the landing ``files`` of whole arrival days and report every date they touch anew.

    Below ``root``, ``reports/<name>`` holds each report by date and
    ``reports/revisions`` how every arrival day changed a date's summary.
    Loading a day again replaces what it brought; days can come in any order.
    Returns the columns of each report.
    """
    load_landed_files(spark, files, root)
    days = [r[0] for r in files.select(F.date_format("arrived_at", "yyyy-MM-dd")).distinct().collect()]
    silver = spark.read.schema("container_id string, fill_level double, battery double, temperature double, date string, arrived string").parquet(
        os.path.join(root, "sensor"))
    write_partitioned(partial_sums(silver.where(F.col("arrived").isin(days)), "date", "arrived", "container_id"),
                      os.path.join(root, "day_partials"), ["date", "arrived"])

    # Plain dates select partitions before anything is read.
    touched = [r[0] for r in _partials(spark, root).where(F.col("arrived").isin(days)).select("date").distinct().collect()]
    partials = _partials(spark, root).where(F.col("date").isin(touched))
    stats = with_dimension(statistics(merged_sums(partials, "date", "container_id")), containers)
    circuits = fr.circuit_day_stats(stats)
    reports = {
        "by_container": stats, "by_circuit": circuits, "by_zone": fr.zone_day_stats(stats), "by_shift": fr.shift_day_stats(stats),
        "summary": fr.day_summary(stats), "hotspots": fr.fill_hotspots(circuits), "revisions": summary_revisions(partials),
    }
    for name, report in reports.items():
        write_partitioned(report, os.path.join(root, "reports", name), ["date"])
    return {name: report.schema for name, report in reports.items()}


def summary_revisions(partials: DataFrame) -> DataFrame:
    """The summary of each date after every arrival day (run_date) that added readings to it."""
    runs = partials.select("date", F.col("arrived").alias("run")).distinct()
    runs = runs.withColumn("revision", F.row_number().over(Window.partitionBy("date").orderBy("run")))
    # A date has few arrival days, so its rows are repeated a few times only.
    so_far = partials.join(runs, "date").where("arrived <= run")
    stats = statistics(merged_sums(so_far, "date", "run", "revision", "container_id"))
    return fr.day_summary(stats, "date", "run", "revision").withColumn("run_date", F.col("run").cast("date")).drop("run")


REVISION_SCHEMA = ("run_date date, date string, revision int, total_readings bigint, containers_reporting bigint, avg_fill double, "
                   "overflowing bigint, underutilized bigint, battery_alerts bigint, temperature_alerts bigint")


def stored_revisions(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(REVISION_SCHEMA).parquet(os.path.join(root, "reports", "revisions")).select(
        *[c.split()[0] for c in REVISION_SCHEMA.split(", ")])


def day_report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report all landed days and show how late readings changed each date's summary."""
    root = job_folder(spark, "day_reports")
    refresh_day_reports(spark, read_table(spark, tables_dir, "lake_files"), read_table(spark, tables_dir, "containers"), root)
    return stored_revisions(spark, root)
