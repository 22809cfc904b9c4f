"""Helpers that several training-data operators use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from binsight.session import job_folder

#: Blocks per group that a running total is summed in; each block is one window.
RUNNING_BLOCKS = 512


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` once to the shared folder and read it back.

    Later steps then start from files that outlive any executor.
    """
    path = job_folder(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def same(left: Column, right: Column) -> Column:
    """Equality in which null equals null."""
    return left.eqNullSafe(right)


def running_total(rows: DataFrame, group: str, order: Sequence[str | Column], value: Column, name: str,
                  block: Column | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the row's group.

    A group can hold most of the rows, so it is summed in blocks: first one
    total per block, then the blocks before each block, then within a block.
    Blocks are a hash of the order columns (a repeatable shuffle) unless
    ``block`` gives them as an expression that rises with the order.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    block = F.pmod(F.xxhash64(*order), F.lit(RUNNING_BLOCKS)) if block is None else block
    rows = rows.withColumns({"_block": block, "_value": value})
    totals = rows.groupBy(F.col(group).alias("_group"), F.col("_block").alias("_total_block")).agg(F.sum("_value").alias("_total"))
    before = Window.partitionBy("_group").orderBy("_total_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_before", F.coalesce(F.sum("_total").over(before), F.lit(0))).drop("_total")
    within = Window.partitionBy(group, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .join(totals, same(F.col(group), F.col("_group")) & (F.col("_block") == F.col("_total_block")))
        .withColumn(name, F.col("_before") + F.col("_within"))
        .drop("_block", "_value", "_group", "_total_block", "_before", "_within")
    )
