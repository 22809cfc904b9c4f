"""Readers for the fleet's stored tables.

Every table is one Parquet dataset named ``<name>.parquet`` inside a tables
folder. Readers project the needed columns right away so the Parquet scan
reads only those (column pruning) and predicates reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from binsight.session import ensure_session_defaults


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one table, optionally projected to ``columns``."""
    ensure_session_defaults(spark)
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
