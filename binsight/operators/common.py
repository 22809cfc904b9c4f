"""Generic building blocks: top-k per group, exact upper median, modes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k inside each group by ``order`` (a total order).

    ``row_number() <= k`` lets Spark insert a partial WindowGroupLimit before
    the shuffle, so each task forwards at most k rows per group and a huge
    group never reaches one task whole.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def upper_median(df: DataFrame, keys: list[str], value: str, out: str = "median") -> DataFrame:
    """Exact upper median (1-based element floor(n/2)+1 of the sorted values)
    per group, computed from a per-value histogram.

    Rows are first counted per (keys, value) with partial aggregation, so a
    group's work is bounded by its number of distinct values, not its rows.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n_v"))
    ordered = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    hist = (hist.withColumn("_cum", F.sum("_n_v").over(ordered))
                .withColumn("_tot", F.sum("_n_v").over(whole)))
    return (hist.where(F.col("_cum") >= F.floor(F.col("_tot") / 2) + 1)
                .groupBy(*keys).agg(F.min(value).alias(out)))


def mode_per_group(df: DataFrame, keys: list[str], value: str, out: str,
                   tie_order: list[Column] | None = None) -> DataFrame:
    """Most frequent ``value`` per group; ties broken by ``tie_order``
    (default: smallest value). Counting is a partial aggregation."""
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))
    order = [F.col("_cnt").desc()] + (tie_order or [F.col(value).asc()])
    return (top_k_per_group(counts, keys, order, 1, "_r")
            .select(*keys, F.col(value).alias(out)))
