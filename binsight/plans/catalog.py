"""The lake as SQL tables: landed lines, typed rows and daily reports."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from binsight.plans.day_reports import refresh_day_reports
from binsight.plans.lake import ROUTE_COLUMNS, SILVER_ROUTES_SCHEMA, landed_stream
from binsight.session import job_folder
from binsight.sources.bronze import NUMERIC_FIELDS, TEXT_FIELDS, landed_objects, text_lines
from binsight.sources.catalog import BROKEN, create_database, publish_folder, publish_json_lines, publish_latest
from binsight.sources.tables import read_table

SENSOR_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("position", T.IntegerType()),
    *[T.StructField(c, T.StringType()) for c in TEXT_FIELDS], *[T.StructField(c, T.DoubleType()) for c in NUMERIC_FIELDS],
    T.StructField("date", T.StringType()), T.StructField("arrived", T.StringType()),
])


def publish_lake(spark: SparkSession, files: DataFrame, containers: DataFrame, root: str, database: str) -> list[str]:
    """Load the landing ``files`` of whole arrival days below ``root`` and publish what it holds in ``database``.

    - ``route_lines``: every landed line of route summaries as text, broken ones too, by arrival day
    - ``sensor_readings``: typed readings by date
    - ``route_landings``: typed route summaries by date, once for each day they arrived; view ``route_results`` has each once
    - ``report_<name>``: every daily report by date; view ``report_<name>_latest`` has its newest date

    Later nights are added by calling this again. Returns the names of the tables.
    """
    reports = refresh_day_reports(spark, files, containers, root)
    lines = landed_objects(landed_stream(files, "route-results/"), ["arrived"], ["line"], text_lines).where("line is not null")
    (lines.select("line", "arrived").hint("rebalance", "arrived").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip").partitionBy("arrived").text(os.path.join(root, "route_lines")))

    create_database(spark, database, os.path.join(root, "database"))
    publish_json_lines(spark, database, "route_lines", os.path.join(root, "route_lines"), ROUTE_COLUMNS, ["arrived"])
    publish_folder(spark, database, "sensor_readings", os.path.join(root, "sensor"), SENSOR_SCHEMA, ["date", "arrived"])
    publish_folder(spark, database, "route_landings", os.path.join(root, "route"),
                   T.StructType([*SILVER_ROUTES_SCHEMA, T.StructField("arrived", T.StringType())]), ["date", "arrived"])
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.route_results AS SELECT DISTINCT {', '.join(ROUTE_COLUMNS)} FROM `{database}`.route_landings")
    for name, schema in reports.items():
        by_text = T.StructType([T.StructField(f.name, T.StringType() if f.name == "date" else f.dataType) for f in schema])
        publish_folder(spark, database, f"report_{name}", os.path.join(root, "reports", name), by_text, ["date"])
        publish_latest(spark, database, f"report_{name}")
    return ["route_lines", "sensor_readings", "route_results", *(f"report_{name}" for name in reports)]


def table_inventory(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """Rows of each published table per day (of arrival for landed lines), and
    how many of them are of no use: broken, or without circuit or date."""
    def counts(name: str) -> DataFrame:
        day, useless = ("arrived", f"{BROKEN} IS NOT NULL OR circuit_id IS NULL OR date IS NULL") if name == "route_lines" else ("date", "false")
        return spark.sql(f"SELECT '{name}' AS table_name, {day} AS day, count(*) AS rows, count_if({useless}) AS unusable "
                         f"FROM `{database}`.`{name}` GROUP BY {day}")

    return reduce(DataFrame.unionByName, map(counts, tables))


def lake_table_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all landed files and the reports made from them as SQL tables, and count each table's rows by day."""
    database = f"lake_{uuid.uuid4().hex}"
    tables = publish_lake(spark, read_table(spark, tables_dir, "lake_files"), read_table(spark, tables_dir, "containers"),
                          job_folder(spark, "lake_catalog"), database)
    return table_inventory(spark, database, tables)
