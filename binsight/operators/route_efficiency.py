"""Route efficiency: optimised plans against the static baseline tour.

A planning run is identified by (circuit, first 16 characters of created_at),
i.e. all truck routes saved in the same minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from binsight.functions.domain import short_label, zone_from_circuit
from binsight.functions.numeric import exact_pct, pct_change
from binsight.functions.timeparse import iso_instant
from binsight.operators.common import mode_per_group, top_k_per_group

RUN_PREFIX_CHARS = 16


def landed_once(route_results: DataFrame) -> DataFrame:
    """Route summaries with lake duplicates removed (equal in all columns but arrival)."""
    return route_results.drop("received_at").distinct()


def run_key(created_at: Column) -> Column:
    return F.substring(created_at, 1, RUN_PREFIX_CHARS)


def latest_run(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the newest run (largest created_at minute) within each ``keys`` group."""
    w = Window.partitionBy(*keys)
    return (df.withColumn("_run", run_key(F.col("created_at")))
              .withColumn("_last", F.max("_run").over(w))
              .where(F.col("_run") == F.col("_last")).drop("_run", "_last"))


def _km(metres: Column) -> Column:
    return F.round(metres.cast("decimal(24,3)") / 1000, 1).cast("double")


def _minutes(seconds: Column) -> Column:
    return F.round(seconds.cast("decimal(24,3)") / 60, 1).cast("double")


def latest_run_route_efficiency(route_results: DataFrame) -> DataFrame:
    """Per (date, circuit): latest run totals against the baseline, improvement
    percentages from the sums, skipped stops and savings."""
    rows = latest_run(landed_once(route_results), ["date", "circuit_id"])
    rows = rows.where(F.col("baseline_distance_m") > 0)
    agg = rows.groupBy("date", "circuit_id").agg(
        F.count(F.lit(1)).alias("trucks"),
        F.sum("total_distance_m").alias("optimized_distance_m"),
        F.max("baseline_distance_m").alias("baseline_distance_m"),
        F.sum("total_duration_s").alias("optimized_duration_s"),
        F.max("baseline_duration_s").alias("baseline_duration_s"),
        F.sum("optimized_stops").alias("optimized_stops"),
        F.max("baseline_stops").alias("baseline_stops"),
    )
    bd, od = F.col("baseline_distance_m"), F.col("optimized_distance_m")
    bt, ot = F.col("baseline_duration_s"), F.col("optimized_duration_s")
    return agg.select(
        "date", "circuit_id", zone_from_circuit(F.col("circuit_id")).alias("zone"), "trucks",
        "optimized_distance_m", "baseline_distance_m", "optimized_duration_s", "baseline_duration_s",
        "optimized_stops", "baseline_stops",
        pct_change(bd, od).alias("distance_pct"),
        pct_change(bt, ot).alias("duration_pct"),
        F.greatest(F.lit(0), F.col("baseline_stops") - F.col("optimized_stops")).cast("bigint").alias("stops_skipped"),
        _km(bd - od).alias("saved_km"),
        _minutes(bt - ot).alias("saved_min"),
    )


def circuit_shift(containers: DataFrame) -> DataFrame:
    """A circuit's shift: the most frequent container shift, ties by smallest value."""
    rows = containers.where(F.col("shift").isNotNull()).select("circuit_id", "shift")
    return mode_per_group(rows, ["circuit_id"], "shift", "circuit_shift")


def _r1(c: Column) -> Column:
    return F.round(c, 1).cast("double")


def _mean1(c: Column) -> Column:
    return F.round(F.avg(c.cast("decimal(20,4)")), 1).cast("double")


def _sum1(c: Column) -> Column:
    return F.round(F.sum(c.cast("decimal(24,4)")), 1).cast("double")


def efficiency_by_zone_and_shift(efficiency: DataFrame, containers: DataFrame) -> DataFrame:
    """Per day: efficiency grouped by zone and, separately, by circuit shift
    (one GROUPING SETS aggregation, one pass over the input)."""
    rows = (efficiency.join(circuit_shift(containers), "circuit_id", "left")
            .withColumn("circuit_shift", F.coalesce("circuit_shift", F.lit("unknown"))))
    agg = rows.groupingSets([["date", "zone"], ["date", "circuit_shift"]], "date", "zone", "circuit_shift").agg(
        F.count(F.lit(1)).alias("circuits"),
        _mean1(F.col("distance_pct")).alias("avg_distance_pct"),
        _mean1(F.col("duration_pct")).alias("avg_duration_pct"),
        _sum1(_km(F.col("baseline_distance_m"))).alias("total_baseline_km"),
        _sum1(_km(F.col("optimized_distance_m"))).alias("total_optimized_km"),
        _sum1(F.col("saved_km")).alias("total_saved_km"),
        F.grouping("zone").alias("_gz"),
    )
    return agg.select(
        "date",
        F.when(F.col("_gz") == 0, "zone").otherwise("shift").alias("grouping"),
        F.when(F.col("_gz") == 0, F.col("zone")).otherwise(F.col("circuit_shift")).alias("value"),
        "circuits", "avg_distance_pct", "avg_duration_pct", "total_baseline_km",
        "total_optimized_km", "total_saved_km")


def efficiency_summary(efficiency: DataFrame) -> DataFrame:
    return efficiency.groupBy("date").agg(
        F.count(F.lit(1)).alias("circuits"),
        _mean1(F.col("distance_pct")).alias("avg_distance_pct"),
        _mean1(F.col("duration_pct")).alias("avg_duration_pct"),
        _sum1(F.col("saved_km")).alias("total_saved_km"),
        _sum1(F.col("saved_min")).alias("total_saved_min"),
        F.sum("stops_skipped").alias("total_stops_skipped"),
    )


def top_and_bottom_circuits(efficiency: DataFrame, k: int = 15) -> DataFrame:
    cols = ["date", "circuit_id", "distance_pct", "duration_pct", "saved_km", "saved_min"]
    base = efficiency.select(*cols)
    top = top_k_per_group(base, ["date"], [F.col("distance_pct").desc(), F.col("circuit_id").asc()], k) \
        .withColumn("list", F.lit("top"))
    bottom = top_k_per_group(base, ["date"], [F.col("distance_pct").asc(), F.col("circuit_id").asc()], k) \
        .withColumn("list", F.lit("attention"))
    return top.unionByName(bottom).select(
        "date", "list", F.col("rank").cast("int"), "circuit_id",
        short_label(F.col("circuit_id")).alias("label"),
        "distance_pct", "duration_pct", "saved_km", "saved_min")


def circuit_efficiency_trend(route_results: DataFrame) -> DataFrame:
    """Per (circuit, date): mean of per-truck improvement on the latest run
    (after dropping zero baselines), baseline, optimised sum, skipped stops, routes."""
    rows = landed_once(route_results).where(F.col("baseline_distance_m") > 0)
    rows = latest_run(rows, ["circuit_id", "date"])
    agg = rows.groupBy("circuit_id", "date").agg(
        _mean1(F.col("distance_improvement_pct")).alias("avg_distance_pct"),
        _mean1(F.col("duration_improvement_pct")).alias("avg_duration_pct"),
        _km(F.max("baseline_distance_m")).alias("baseline_km"),
        _km(F.sum("total_distance_m")).alias("optimized_km"),
        F.sum("stops_skipped").cast("bigint").alias("stops_skipped"),
        F.count(F.lit(1)).alias("routes"),
    )
    saved = F.round(F.col("avg_distance_pct").cast("decimal(20,4)") / 100
                    * F.col("baseline_km").cast("decimal(20,4)"), 1).cast("double")
    return agg.select("circuit_id", "date", "avg_distance_pct", "avg_duration_pct", "baseline_km",
                      "optimized_km", saved.alias("saved_km"), "stops_skipped", "routes")


def fleet_efficiency_trend(trend: DataFrame) -> DataFrame:
    return trend.groupBy("date").agg(
        F.count(F.lit(1)).alias("circuits"),
        _mean1(F.col("avg_distance_pct")).alias("avg_distance_pct"),
        _mean1(F.col("avg_duration_pct")).alias("avg_duration_pct"),
        _sum1(F.col("baseline_km")).alias("baseline_km"),
        _sum1(F.col("optimized_km")).alias("optimized_km"),
        _sum1(F.col("saved_km")).alias("saved_km"),
        F.sum("stops_skipped").alias("stops_skipped"),
        F.sum("routes").alias("routes"),
    )


def trend_window(trend: DataFrame, as_of: Column, days: int, circuit: str | None = None) -> DataFrame:
    """Trend rows with date in [as_of - min(days, 365), as_of], optionally one circuit."""
    effective = min(int(days), 365)
    d = F.col("date").try_cast("date")
    out = trend.where((d >= F.date_sub(as_of, effective)) & (d <= as_of))
    return out.where(F.col("circuit_id") == circuit) if circuit is not None else out


def planning_outcomes_daily(route_results: DataFrame) -> DataFrame:
    rows = landed_once(route_results).withColumn("_run", F.concat_ws("|", "circuit_id", run_key(F.col("created_at"))))
    return rows.groupBy("date", "solver_status").agg(
        F.count(F.lit(1)).alias("routes"),
        F.count_distinct("_run").alias("runs"),
        F.count_distinct("circuit_id").alias("circuits"),
        F.count_if(F.col("baseline_distance_m").isNull() | (F.col("baseline_distance_m") <= 0)).alias("zero_baseline"),
        F.round(F.avg(F.col("distance_improvement_pct").cast("decimal(20,6)")), 1).cast("double").alias("avg_distance_pct"),
    )


def route_runs_by_gap(route_results: DataFrame, gap_minutes: float = 5.0) -> DataFrame:
    """Assign planning runs by time gaps (a new run when the gap to the previous
    record of the circuit exceeds ``gap_minutes``), not by clock minute."""
    rows = landed_once(route_results).select(
        "route_id", "circuit_id", F.col("created_at").alias("_text"),
        iso_instant(F.col("created_at")).alias("created_at"))
    order = Window.partitionBy("circuit_id").orderBy(F.col("created_at").asc_nulls_last(), "route_id")
    prev = F.lag("created_at").over(order)
    gap_s = F.unix_micros("created_at") - F.unix_micros(prev)
    starts = F.when(prev.isNull() | (gap_s > F.lit(int(gap_minutes * 60 * 1_000_000))), 1).otherwise(0)
    rows = rows.withColumn("_start", starts)
    rows = rows.withColumn("run_no", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    run = Window.partitionBy("circuit_id", "run_no")
    minute = run_key(F.col("_text"))
    rows = rows.withColumn("run_start", F.min("created_at").over(run)).withColumn(
        "minute_run_differs", F.min(minute).over(run) != F.max(minute).over(run))
    return rows.select("route_id", "circuit_id", "created_at", "run_no", "run_start", "minute_run_differs")


def silver_route_results(route_results: DataFrame, run_date: str | None = None) -> DataFrame:
    """Landed route summaries for the Silver table: lake duplicates dropped,
    each record in its own date, optionally only one run date."""
    rows = landed_once(route_results)
    return rows.where(F.col("date") == run_date) if run_date else rows
