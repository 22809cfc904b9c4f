"""Stored folders as external tables, so that analysts can ask for days in SQL.

A table only points to its folder: dropping it leaves the files alone. Its
partitions are kept in the catalogue, so a filter on them opens no other folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from binsight.session import ensure_session_defaults

BROKEN = "broken_line"


def _quoted(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, path: str) -> None:
    ensure_session_defaults(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quoted(path)}")


def publish_folder(spark: SparkSession, database: str, name: str, path: str, schema: T.StructType,
                   partitions: Sequence[str], source: str = "parquet", **options: str) -> DataFrame:
    """Make the partitioned folder at ``path`` table ``name``, or show the table the folders added since."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    settings = ", ".join(f"'{key}' '{value}'" for key, value in options.items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING {source} "
              + (f"OPTIONS ({settings}) " if settings else "")
              + f"PARTITIONED BY ({', '.join(f'`{p}`' for p in partitions)}) LOCATION {_quoted(path)}")
    spark.sql(f"ALTER TABLE `{database}`.`{name}` RECOVER PARTITIONS")
    spark.catalog.refreshTable(f"`{database}`.`{name}`")
    return spark.table(f"`{database}`.`{name}`")


def publish_json_lines(spark: SparkSession, database: str, name: str, path: str, fields: Sequence[str],
                       partitions: Sequence[str]) -> DataFrame:
    """Make a folder of JSON lines a table of text columns.

    A line that is no JSON object has its text in ``broken_line`` and no fields.
    Spark refuses queries that read this column alone. Keys match in any case.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in (*fields, BROKEN, *partitions)])
    return publish_folder(spark, database, name, path, schema, partitions, "json",
                          mode="PERMISSIVE", columnNameOfCorruptRecord=BROKEN)


def publish_latest(spark: SparkSession, database: str, name: str) -> None:
    """A view ``<name>_latest`` of the newest date in table ``name``."""
    table = f"`{database}`.`{name}`"
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}_latest` AS "
              f"SELECT * FROM {table} WHERE date = (SELECT max(date) FROM {table})")
