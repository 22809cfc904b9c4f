"""Land operational routes in the lake as route summaries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binsight.operators.route_views import backfill_counts_by_date, route_backfill_records
from binsight.plans.lake import ROUTE_COLUMNS, first_landing, landed_route_results
from binsight.session import job_folder
from binsight.sources.sinks import write_partitioned
from binsight.sources.tables import read_table


def write_landing_files(records: DataFrame, landing: str) -> None:
    """Write ``records`` as gzip files with one JSON object per line, below the arrival hour of now."""
    now = F.current_timestamp()
    line = F.to_json(F.struct(*ROUTE_COLUMNS), {"ignoreNullFields": "false"}).alias("value")
    hour = [f(now).alias(name) for name, f in (("year", F.year), ("month", F.month), ("day", F.dayofmonth), ("hour", F.hour))]
    records.select(line, *hour).write.mode("append").partitionBy("year", "month", "day", "hour").option("compression", "gzip").text(
        os.path.join(landing, "route-results"))


def landing_files(spark: SparkSession, landing: str) -> DataFrame:
    """The files below ``landing`` as rows of the landing table."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.gz").load(landing)
    return files.select(F.xxhash64("path").alias("file_id"), F.regexp_extract("path", "(route-results/.*)", 1).alias("path"),
                        F.col("modificationTime").alias("arrived_at"), F.col("content").alias("body"))


def backfill_routes(spark: SparkSession, routes: DataFrame, files: DataFrame, out_dir: str, status: str = "all", dry_run: bool = False) -> DataFrame:
    """Land the summaries of ``routes`` beside ``files`` and load all into Silver routes; report each date's rows.

    A summary that had landed before adds nothing. A dry run gives the same
    report and writes nothing.
    """
    records = route_backfill_records(routes, status)
    before = landed_route_results(files)
    if dry_run:
        after = first_landing(before.unionByName(records.select(*ROUTE_COLUMNS, F.lit(None).cast("string").alias("arrived"))))
    else:
        landing, silver = os.path.join(out_dir, "landing"), os.path.join(out_dir, "route_results")
        write_landing_files(records, landing)
        loaded = landed_route_results(files.select("file_id", "path", "arrived_at", "body").unionByName(landing_files(spark, landing)))
        write_partitioned(loaded.select(*ROUTE_COLUMNS), silver, ["date"])
        after = spark.read.schema("date string").parquet(silver)
    per_date = lambda rows, name: backfill_counts_by_date(rows).withColumnRenamed("count", name)
    counts = per_date(after, "stored_after").join(per_date(before, "stored_before"), "date", "left").join(per_date(records, "backfilled"), "date", "left")
    return counts.select("date", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("stored_before", "backfilled", "stored_after")])


def route_backfill_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all operational routes and report per date what they added."""
    return backfill_routes(spark, read_table(spark, tables_dir, "routes"), read_table(spark, tables_dir, "lake_files"), job_folder(spark, "route_backfill"))
